-- uses: distinct_edges, topic_rows
WITH edges AS MATERIALIZED (SELECT * FROM distinct_edges),
judged AS (
    SELECT crawl, dst, CASE
        WHEN EXISTS (FROM edges s WHERE s.crawl = e.crawl AND s.src = e.dst) THEN 'kept'
        WHEN EXISTS (FROM topic_rows t WHERE t.crawl = e.crawl AND t.url = e.dst) THEN 'topic'
        WHEN EXISTS (FROM crawl_index i WHERE i.crawl = e.crawl AND i.url = e.dst) THEN 'unselected'
        WHEN EXISTS (FROM crawl_index i WHERE i.url = e.dst) THEN 'other_crawl'
        ELSE 'unindexed' END AS found
    FROM edges e
),
statuses AS (SELECT unnest(['kept', 'topic', 'unselected', 'other_crawl', 'unindexed']) AS status)
SELECT crawl, status, count(*) FILTER (found = status) AS n_links,
       count(DISTINCT dst) FILTER (found = status) AS n_targets, n_links / count(*) AS share
FROM judged, statuses
GROUP BY crawl, status
