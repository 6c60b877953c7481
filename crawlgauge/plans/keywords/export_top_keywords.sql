-- uses: keyword_importance, keyword_pages
SELECT unnest(['json', 'csv']) AS format, crawl, keywords AS name, i.importance AS value, url
FROM keyword_importance i JOIN keyword_pages USING (crawl, keywords)
WHERE position <= 50 AND is_example
