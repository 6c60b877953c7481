-- uses: rule_matches, indexed_texts
WITH terms AS (
    SELECT DISTINCT topic, lower(term) AS term
    FROM topic_rules, unnest(text_terms) AS entries(term) WHERE term <> ''
),
pages AS (
    SELECT DISTINCT topic, crawl, url, warc_filename, text
    FROM (SELECT DISTINCT * FROM rule_matches) JOIN indexed_texts USING (crawl, url, warc_filename)
    WHERE text IS NOT NULL
)
SELECT topic, crawl, url, warc_filename,
       coalesce(sum(len(string_split(lower(text), term)) - 1), 0)::BIGINT AS n_hits,
       n_hits / len(string_split(text, ' ')) AS word_frequency
FROM pages LEFT JOIN terms USING (topic)
GROUP BY topic, crawl, url, warc_filename, text
