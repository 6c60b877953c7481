-- uses: response_records, record_links
SELECT crawl, src, dst, origin FROM response_records JOIN record_links USING (path, ordinal, src)
