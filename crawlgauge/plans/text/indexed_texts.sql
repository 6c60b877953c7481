-- Every fetched page with what its text file holds for it.
WITH firsts AS (
    SELECT path, target_uri, arg_min(payload, ordinal) AS payload FROM wet_records GROUP BY ALL
),
located AS (
    SELECT *, replace(replace(warc_filename, '/warc/', '/wet/'), 'warc.gz', 'warc.wet.gz')
               AS wet_path
    FROM crawl_index WHERE subset = 'warc'
)
SELECT crawl, url, warc_filename, url_host_tld, fetch_time, wet_path, payload,
       try(decode(payload)) AS text,
       url_host_tld = 'uk' AND contains(lower(url), 'covid') AND contains(lower(url), '/news/')
           AS on_topic
FROM located LEFT JOIN firsts ON path = wet_path AND target_uri = url
