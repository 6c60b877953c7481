-- uses: response_records
SELECT crawl, url, src, content_location, base, len(head_links)::INT AS n_head_links,
       len(scripts)::INT AS n_scripts, len(links)::INT AS n_links
FROM response_records
