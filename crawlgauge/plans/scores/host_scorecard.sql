-- uses: page_profile
SELECT regexp_replace(regexp_extract(lower(url), '^https?://([^/?#]*)', 1),
                      '(?s)^.*@|:[0-9]*$', '', 'g') AS host,
       count(*) AS n_pages, count(DISTINCT crawl) AS n_crawls, avg(word_frequency)
           AS mean_frequency,
       avg(pagerank) AS mean_pagerank, max(pt_score) AS best_pt_score,
       avg((emotion IN ('sadness', 'anger', 'fear'))::INT) AS negative_share
FROM page_profile
WHERE host <> ''
GROUP BY host
