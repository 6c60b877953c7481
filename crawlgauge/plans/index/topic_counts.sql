-- uses: topic_rows
SELECT crawl, regexp_replace(crawl, '^CC-MAIN-', '') AS label, count(url) AS n_pages
FROM crawl_list LEFT JOIN topic_rows USING (crawl)
GROUP BY crawl
