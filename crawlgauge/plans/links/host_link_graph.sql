-- uses: distinct_edges
WITH hosts AS (
    SELECT *, list_transform([src, dst], lambda url: regexp_replace(
        regexp_extract(lower(url), '^https?://([^/?#]*)', 1), '(?s)^.*@|:[0-9]*$', '', 'g')) AS host
    FROM distinct_edges
)
SELECT crawl, host[1] AS src_host, host[2] AS dst_host, count(*) AS n_links,
       count(DISTINCT src) AS n_pages
FROM hosts
WHERE host[1] <> '' AND host[2] <> '' AND host[1] <> host[2]
GROUP BY ALL
