-- uses: topic_rows
WITH hosts AS (
    SELECT crawl, url_host_name, count(DISTINCT url) AS n_urls
    FROM topic_rows WHERE url_host_name IS NOT NULL GROUP BY ALL
)
SELECT crawl, url_host_name,
       (row_number() OVER (PARTITION BY crawl ORDER BY n_urls DESC, url_host_name))::INT
           AS position,
       n_urls, n_urls / sum(n_urls) OVER (PARTITION BY crawl) AS share
FROM hosts
QUALIFY position <= 20
