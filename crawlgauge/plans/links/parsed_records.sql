-- The fields of every distinct metadata record; all are null if it isn't valid JSON.
WITH documents AS (
    SELECT DISTINCT path, ordinal, crawl, target_uri,
           CASE WHEN json_valid(payload) THEN payload END -> 'Envelope' AS envelope
    FROM wat_records
),
parts AS (
    SELECT *, envelope -> 'Payload-Metadata' -> 'HTTP-Response-Metadata' AS response,
           json_transform(response -> 'HTML-Metadata', '{
               "Head": {"Base": "VARCHAR", "Link": [{"url": "VARCHAR"}],
                        "Scripts": [{"url": "VARCHAR"}]},
               "Links": [{"url": "VARCHAR"}]}') AS html
    FROM documents
)
SELECT path, ordinal, crawl, target_uri,
       envelope -> 'WARC-Header-Metadata' ->> 'WARC-Type' AS warc_type,
       envelope -> 'WARC-Header-Metadata' ->> 'WARC-Target-URI' AS src,
       response -> 'Headers' ->> 'Content-Location' AS content_location,
       html.Head.Base AS base, html.Head.Link AS head_links, html.Head.Scripts AS scripts,
       html.Links AS links
FROM parts
