-- Each topic row with the record that describes its response.
-- uses: topic_rows, parsed_records
WITH firsts AS (
    SELECT * EXCLUDE (crawl) FROM parsed_records
    WHERE coalesce(warc_type, 'response') = 'response'
    QUALIFY ordinal = min(ordinal) OVER (PARTITION BY path, target_uri)
)
SELECT crawl, url, firsts.*
FROM topic_rows JOIN firsts
  ON target_uri = url
 AND path = replace(replace(warc_filename, '/warc/', '/wat/'), 'warc.gz', 'warc.wat.gz')
WHERE warc_type IS NOT NULL AND src IS NOT NULL
