WITH checked AS (
    SELECT crawl,
           url_host_name IS NULL OR url_host_tld IS NULL AS missing_host,
           coalesce(string_split(url_host_name, '.')[-1] <> url_host_tld, false) AS tld_mismatch,
           warc_record_offset < 0 OR warc_record_length <= 0 AS bad_locator,
           started_at IS NULL AS unlisted_crawl,
           coalesce(fetch_time < started_at OR fetch_time >= ended_at, false) AS outside_crawl,
           row_number() OVER (PARTITION BY warc_filename, warc_record_offset) > 1 AS "copy"
    FROM crawl_index LEFT JOIN crawl_list USING (crawl)
)
SELECT crawl, rule, count(*) FILTER (failed) AS n_failed, count(*) AS n_rows
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE crawl) INTO NAME rule VALUE failed)
GROUP BY crawl, rule
