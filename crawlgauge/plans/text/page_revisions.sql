-- uses: earliest_texts
WITH pairs AS MATERIALIZED (
    SELECT crawl, url, text, lag(crawl) OVER history AS previous_crawl,
           lag(text) OVER history AS previous_text
    FROM earliest_texts
    WINDOW history AS (PARTITION BY url ORDER BY crawl)
    QUALIFY previous_crawl IS NOT NULL
),
tokens AS (
    SELECT crawl, url, unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS token, 1 AS step
    FROM pairs
    UNION ALL
    SELECT crawl, url, unnest(regexp_extract_all(previous_text, '[\p{L}\p{Nd}]+')), -1 FROM pairs
),
terms AS (SELECT crawl, url, lower(token) AS term, sum(step) AS gain FROM tokens GROUP BY ALL)
SELECT crawl, url, previous_crawl, text <> previous_text AS changed,
       coalesce(sum(gain) FILTER (gain > 0), 0)::BIGINT AS n_added,
       coalesce(sum(-gain) FILTER (gain < 0), 0)::BIGINT AS n_removed
FROM pairs LEFT JOIN terms USING (crawl, url)
GROUP BY ALL
