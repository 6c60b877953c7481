-- uses: term_figures
WITH features AS (
    SELECT *,
           greatest(n_upper, n_capital) / (1 + ln(tf)) AS casing,
           tf / (avg(tf) FILTER (NOT is_stop) OVER one_page
                 + stddev_pop(tf) FILTER (NOT is_stop) OVER one_page) AS freq,
           1 + (left_ratio + right_ratio) * tf / max(tf) OVER one_page AS rel
    FROM term_figures
    WINDOW one_page AS (PARTITION BY page)
),
scores AS (
    SELECT *, rel * ln(ln(3 + median_sentence)) / (casing + (freq + sentence_share) / rel)
               AS weight,
           weight / (tf * (1 + weight)) AS score
    FROM features
    WHERE NOT is_stop AND regexp_full_match(spelling, '\p{L}+')
),
ties AS (
    SELECT *, min(score) OVER (
        PARTITION BY page ORDER BY score RANGE BETWEEN score * 1e-9 PRECEDING AND CURRENT ROW)
            AS tie
    FROM scores
)
SELECT crawl, url, warc_filename,
       (row_number() OVER (PARTITION BY page ORDER BY tie, first_position))::INT AS position,
       spelling AS keywords, score
FROM ties
QUALIFY position <= 5
