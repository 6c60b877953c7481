-- uses: graph_ranks
WITH steps AS (
    SELECT variant AS mode, crawl, pagerank,
           pagerank - lag(pagerank, 1, -1) OVER (PARTITION BY variant, crawl ORDER BY pagerank)
               AS step
    FROM graph_ranks WHERE variant IN ('closed', 'self')
),
levels AS (
    SELECT *, count(*) FILTER (step > 0.000001) OVER (PARTITION BY mode, crawl ORDER BY pagerank)
               AS level
    FROM steps
)
SELECT mode, crawl, level, min(pagerank) AS pagerank, count(*) AS n_vertices
FROM levels
GROUP BY mode, crawl, level
