-- uses: page_text, best_words
SELECT crawl, url, keywords FROM page_text JOIN best_words USING (crawl, url, warc_filename)
