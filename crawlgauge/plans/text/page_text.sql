-- uses: measured_texts
SELECT crawl, url, warc_filename, text FROM measured_texts
