-- uses: topic_rows
SELECT crawl, url, warc_filename
FROM topic_rows
WHERE ('0x' || left(md5('0:' || url), 8))::BIGINT < 0.1 * 4294967296
