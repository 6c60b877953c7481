-- Fetched pages of UK hosts.
SELECT * FROM crawl_index WHERE subset = 'warc' AND url_host_tld = 'uk'
