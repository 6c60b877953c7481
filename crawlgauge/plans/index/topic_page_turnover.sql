-- uses: topic_rows
WITH crawls AS (SELECT crawl, lag(crawl) OVER (ORDER BY crawl) AS previous FROM crawl_list),
urls AS (
    SELECT url, list(DISTINCT crawl) AS seen FROM topic_rows JOIN crawls USING (crawl) GROUP BY url
),
presence AS (
    SELECT crawl, list_contains(seen, crawl) AS here, list_min(seen) = crawl AS is_first,
           coalesce(list_contains(seen, previous), false) AS there
    FROM crawls LEFT JOIN urls ON true
)
SELECT crawl,
       count(*) FILTER (here) AS n_urls,
       count(*) FILTER (is_first) AS n_new,
       count(*) FILTER (here AND there) AS n_kept,
       n_urls - n_new - n_kept AS n_returned,
       count(*) FILTER (there AND NOT here) AS n_dropped
FROM presence
GROUP BY crawl
