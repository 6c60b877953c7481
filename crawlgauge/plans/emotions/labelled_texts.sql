-- Every UK page's text with its lead summary and that summary's emotion.
-- uses: indexed_texts, lexicon_votes
WITH summaries AS (
    SELECT *, regexp_extract_all(summary, '[\p{L}\p{Nd}]+') AS tokens
    FROM (
        SELECT crawl, url, warc_filename, on_topic,
               coalesce(array_to_string(regexp_extract_all(text, '[^ \t\r\n/]+')[:200], ' '), '')
                   AS summary
        FROM indexed_texts WHERE url_host_tld = 'uk' AND text IS NOT NULL
    )
),
winners AS (
    SELECT digest, emotion, count(*) AS votes
    FROM (SELECT digest, lower(unnest(tokens)) AS term
          FROM (SELECT DISTINCT md5(summary) AS digest, tokens FROM summaries))
    JOIN lexicon_votes USING (term)
    GROUP BY digest, emotion, place
    QUALIFY row_number() OVER (PARTITION BY digest ORDER BY votes DESC, place) = 1
)
SELECT summaries.*, emotion, coalesce(votes, 0) AS votes,
       emotion IN ('sadness', 'anger', 'fear') AS is_negative
FROM summaries LEFT JOIN winners ON digest = md5(summary)
