-- One text per crawl and URL.
-- uses: measured_texts
SELECT * FROM measured_texts
QUALIFY row_number() OVER (PARTITION BY crawl, url ORDER BY fetch_time, warc_filename) = 1
