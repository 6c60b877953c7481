-- uses: measured_texts
SELECT crawl, url, word_frequency FROM measured_texts
