-- uses: prune_links
WITH RECURSIVE pairs AS (
    SELECT crawl, unnest([src, dst]) AS a, unnest([dst, src]) AS b
    FROM prune_links WHERE mode = 'closed'
),
reached(crawl, id, start) AS (
    SELECT crawl, a, a FROM pairs GROUP BY crawl, a HAVING a <= min(b)
    UNION
    SELECT crawl, b, start FROM reached JOIN pairs USING (crawl) WHERE a = id AND start < b
)
SELECT crawl, id, min(start) AS component,
       count(*) OVER (PARTITION BY crawl, min(start)) AS component_size
FROM reached
GROUP BY crawl, id
