-- uses: page_keywords, keyword_importance
SELECT crawl, keywords, url, importance,
       url = min(url) OVER (PARTITION BY crawl, keywords) AS is_example
FROM (SELECT DISTINCT crawl, lower(keywords) AS keywords, url FROM page_keywords)
JOIN keyword_importance USING (crawl, keywords)
