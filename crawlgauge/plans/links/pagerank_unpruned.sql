-- uses: graph_ranks, page_degrees
SELECT crawl, id, pagerank, out_degree > 0 AS is_source
FROM graph_ranks JOIN page_degrees USING (crawl, id)
WHERE variant = 'unpruned'
