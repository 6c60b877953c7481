-- uses: distinct_edges
WITH kept AS (
    SELECT 'closed' AS mode, e.* FROM distinct_edges e
    SEMI JOIN distinct_edges s ON s.crawl = e.crawl AND s.src = e.dst
    UNION ALL
    SELECT 'self', * FROM distinct_edges WHERE src = dst
)
SELECT *, 1 / count(*) OVER (PARTITION BY mode, crawl, src) AS weight FROM kept
