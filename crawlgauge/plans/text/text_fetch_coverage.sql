-- uses: indexed_texts
SELECT crawl, count(*) AS n_rows,
       count(*) FILTER (NOT has_file) AS n_no_file,
       count(*) FILTER (has_file AND payload IS NULL) AS n_no_record,
       count(*) FILTER (payload IS NOT NULL AND text IS NULL) AS n_bad_encoding,
       count(*) FILTER (text = '') AS n_empty,
       count(*) FILTER (text <> '') AS n_text
FROM (SELECT *, wet_path IN (SELECT path FROM wet_records) AS has_file FROM indexed_texts)
WHERE on_topic
GROUP BY crawl
