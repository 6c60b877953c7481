WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start,
           word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeated
    FROM (
        SELECT doc_id, start FROM windows WHERE words IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
    ), range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, line, length(line) AS n_chars,
           len(regexp_extract_all(line, '[|»›·•]')) AS n_separators,
           CASE
               WHEN n_separators >= 2 AND n_chars <= 30 * (n_separators + 1) THEN 'navigation'
               WHEN n_chars <= 200 AND regexp_matches(lower(line),
                   'all rights reserved|accept cookies|cookie policy|enable javascript'
                   || '|licensed under|lorem ipsum|privacy policy|released under the'
                   || '|skip to content|subscribe to our newsletter|terms of service|terms of use'
                   || '|uses cookies') THEN 'boilerplate'
               WHEN NOT regexp_matches(line, '[.!?…。！？؟।]')
                   OR len(regexp_extract_all(line, '[#*$%&|<>!]')) > 0.15::DOUBLE * n_chars
                   THEN 'punctuation'
           END AS rule
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), cleaning AS (
    SELECT doc_id, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (rule = 'navigation') AS n_navigation_lines,
           count(*) FILTER (rule = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (rule = 'punctuation') AS n_punctuation_lines,
           coalesce(sum(n_chars) FILTER (rule IS NOT NULL) / sum(n_chars), 0) AS lost_share
    FROM texts LEFT JOIN lines USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND lost_share <= 0.5 AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share
FROM texts JOIN cleaning USING (doc_id) LEFT JOIN repeats USING (doc_id)
