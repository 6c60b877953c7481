-- uses: pagerank
SELECT now.crawl, now.id, now.pagerank, past.crawl AS previous_crawl,
       past.pagerank AS previous_pagerank, round(now.pagerank - past.pagerank, 9) AS rank_change
FROM pagerank now ASOF JOIN pagerank past ON now.id = past.id AND now.crawl > past.crawl
