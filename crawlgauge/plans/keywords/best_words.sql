-- The keyword of each distinct topic text.
-- uses: page_keyword_scores
SELECT crawl, url, warc_filename, keywords FROM page_keyword_scores WHERE position = 1
