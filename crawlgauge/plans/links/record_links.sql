-- The links of every response record. Each link takes two hops of RFC 3986 resolution: from the
-- page to its base, and from the base to the target.
-- uses: parsed_records
WITH RECURSIVE responses AS (
    SELECT * FROM parsed_records WHERE warc_type = 'response' AND src IS NOT NULL
),
lists AS (
    SELECT path, ordinal, src, base, unnest(['head_link', 'script', 'body']) AS origin,
           unnest([head_links, scripts, links]) AS entries
    FROM responses
),
patterns AS NOT MATERIALIZED (
    SELECT '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*@)?'
           || '([^/?#@]*\[[^/?#@\]]*|[^/?#@\[]*\][^/?#@]*)([/?#]|$)' AS invalid
),
hops(path, ordinal, src, origin, url, ahead) AS (
    SELECT path, ordinal, src, origin, src,
           [CASE WHEN NOT regexp_matches(base, invalid) THEN base ELSE '' END, entry.url]
    FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry FROM lists), patterns
    WHERE NOT regexp_matches(entry.url, invalid)
    UNION ALL
    SELECT path, ordinal, src, origin,
           CASE WHEN r.scheme <> '' THEN ahead[1]
                WHEN r.host <> '' THEN b.scheme || r.host || clean || r.query || r.fragment
                WHEN r.path <> '' THEN b.scheme || b.host || clean || r.query || r.fragment
                ELSE b.scheme || b.host || b.path || if(r.query = '', b.query, r.query)
                     || r.fragment
           END,
           ahead[2:]
    FROM (
        SELECT *, list_reduce(
            [''] || regexp_extract_all(regexp_replace(merged, '/\.\.?$', '\0/'), '/[^/]*|[^/]+'),
            lambda done, part: CASE part WHEN '/.' THEN done
                                         WHEN '/..' THEN regexp_replace(done, '/?[^/]*$', '')
                                         ELSE done || part END) AS clean
        FROM (
            SELECT *, regexp_replace(
                CASE WHEN r.host <> '' OR r.path LIKE '/%' THEN r.path
                     WHEN b.host <> '' AND b.path = '' THEN '/' || r.path
                     ELSE regexp_replace(b.path, '[^/]*$', '') || r.path END,
                '^(\.\.?(/|$))+', '') AS merged
            FROM (
                SELECT *, parts[1] AS b, parts[2] AS r
                FROM (
                    SELECT *, list_transform([url, ahead[1]], lambda text: regexp_extract(
                        text,
                        '(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$',
                        ['scheme', 'host', 'path', 'query', 'fragment'])) AS parts
                    FROM hops WHERE len(ahead) > 0
                )
            )
        )
    )
),
resolved AS (SELECT path, ordinal, origin, url FROM hops WHERE len(ahead) = 0)
SELECT path, ordinal, src, coalesce(url, src) AS dst, origin
FROM lists LEFT JOIN resolved USING (path, ordinal, origin)
WHERE entries IS NOT NULL
UNION ALL
SELECT path, ordinal, src, content_location, 'header'
FROM responses WHERE content_location IS NOT NULL
