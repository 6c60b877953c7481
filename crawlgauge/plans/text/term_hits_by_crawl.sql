WITH texts AS (
    SELECT DISTINCT crawl, path, ordinal, lower(try(decode(payload))) AS text
    FROM wet_records WHERE rec_type = 'conversion'
)
SELECT crawl, term, count(*) AS n_texts,
       count(*) FILTER (contains(text, term)) AS n_texts_hit,
       sum(len(string_split(text, term)) - 1)::BIGINT AS n_hits,
       sum(len(string_split(text, ' ')))::BIGINT AS n_pieces,
       n_hits / n_pieces AS frequency
FROM texts, unnest(['coronavirus', 'covid']) AS terms(term)
WHERE text IS NOT NULL
GROUP BY crawl, term
