-- uses: graph_ranks
SELECT crawl, id, bias, pagerank FROM graph_ranks WHERE variant = 'biased'
