-- uses: uk_rows
SELECT crawl, url_host_name, url, warc_filename, warc_record_offset, warc_record_length,
       warc_segment,
       replace(replace(warc_filename, '/warc/', '/wet/'), 'warc.gz', 'warc.wet.gz') AS wet_path,
       replace(replace(warc_filename, '/warc/', '/wat/'), 'warc.gz', 'warc.wat.gz') AS wat_path
FROM uk_rows
WHERE regexp_matches(url, 'covid|coronavirus|epidemic|pneumonia')
