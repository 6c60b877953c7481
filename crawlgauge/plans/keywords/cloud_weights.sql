-- uses: keyword_importance
SELECT crawl, keywords, importance,
       importance / nullif(max(importance) OVER (PARTITION BY crawl), 0) AS weight
FROM keyword_importance
QUALIFY position <= 200
