-- uses: topic_rows
WITH needed AS (
    SELECT kind, url,
           replace(replace(warc_filename, '/warc/', '/' || kind || '/'),
                   'warc.gz', 'warc.' || kind || '.gz') AS path
    FROM topic_rows, unnest(['wet', 'wat']) AS kinds(kind)
)
SELECT kind, path, count(*) AS n_rows, count(DISTINCT url) AS n_urls,
       CASE WHEN kind = 'wet' AND path IN (SELECT path FROM wet_records) THEN 'records'
            WHEN kind = 'wat' AND path IN (SELECT path FROM wat_records) THEN 'records'
            WHEN path IN (SELECT path FROM archive_files) THEN 'packed'
            ELSE 'missing' END AS location
FROM needed
GROUP BY kind, path
