-- uses: page_keywords, word_frequency
WITH sums AS (
    SELECT crawl, lower(keywords) AS keywords, sum(f.word_frequency) AS importance
    FROM page_keywords JOIN word_frequency f USING (crawl, url)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY crawl ORDER BY round(importance, 9) DESC, keywords))::INT
              AS position
FROM sums
