-- uses: rule_matches
SELECT topic, crawl, count(url) AS n_pages, count(DISTINCT url) AS n_urls
FROM (SELECT topic, crawl FROM topic_rules, crawl_list) LEFT JOIN rule_matches USING (topic, crawl)
GROUP BY topic, crawl
