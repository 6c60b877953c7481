-- Each index row under every tracked topic that selects it.
SELECT topic, crawl, url, warc_filename
FROM crawl_index JOIN topic_rules ON list_contains(tlds, url_host_tld)
WHERE subset = 'warc'
  AND len(list_filter(url_terms, lambda term: NOT contains(lower(url), lower(term)))) = 0
