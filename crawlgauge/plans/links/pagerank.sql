-- uses: graph_ranks
SELECT crawl, id, pagerank FROM graph_ranks WHERE variant = 'closed'
