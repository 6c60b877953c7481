-- uses: earliest_texts, best_words
SELECT crawl, lower(keywords) AS keywords, count(*) AS n_pages, sum(word_frequency) AS importance
FROM earliest_texts JOIN crawl_list USING (crawl) JOIN best_words USING (crawl, url, warc_filename)
GROUP BY ALL
