-- uses: measured_texts
WITH figures AS (
    SELECT crawl, count(url) AS n_pages, count(*) FILTER (word_frequency > 0) AS n_mentioning,
           avg(word_frequency) AS mean_frequency, median(word_frequency) AS median_frequency,
           max(word_frequency) AS max_frequency
    FROM crawl_list LEFT JOIN measured_texts USING (crawl)
    GROUP BY crawl
)
SELECT *, round(mean_frequency - lag(mean_frequency IGNORE NULLS) OVER (ORDER BY crawl), 9)
              AS mean_change
FROM figures
