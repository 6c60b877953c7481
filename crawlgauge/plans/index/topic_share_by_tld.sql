SELECT crawl, url_host_tld, count(*) AS n_rows,
       count(*) FILTER (contains(lower(url), 'covid') AND contains(lower(url), '/news/'))
           AS n_topic,
       n_topic / n_rows AS share
FROM crawl_index
WHERE subset = 'warc' AND url_host_tld IS NOT NULL
GROUP BY crawl, url_host_tld
