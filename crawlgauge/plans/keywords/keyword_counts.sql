-- uses: page_keywords
SELECT *, (row_number() OVER (PARTITION BY crawl ORDER BY importance DESC, keywords))::INT
           AS position
FROM (
    SELECT crawl, lower(keywords) AS keywords, count(*) AS importance
    FROM page_keywords GROUP BY ALL
)
