-- The statistics of each term of each distinct topic text, with its first spelling and place.
-- uses: page_text
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, * FROM (SELECT DISTINCT * FROM page_text)
),
pieces AS (
    SELECT page, generate_subscripts(parts, 1) AS piece,
           regexp_extract_all(unnest(parts), '[\p{L}\p{Nd}]+') AS words
    FROM (SELECT page, regexp_split_to_array(text, '\n|[.!?] ') AS parts FROM pages)
),
sentences AS (
    SELECT page, words, row_number() OVER (PARTITION BY page ORDER BY piece) - 1 AS sentence,
           count(*) OVER (PARTITION BY page) AS n_sentences
    FROM pieces WHERE len(words) > 0
),
tokens AS (
    SELECT *, lower(token) AS term, regexp_full_match(token, '\p{Lu}{2,}') AS is_upper,
           row_number() OVER (PARTITION BY page ORDER BY sentence, place) AS position,
           lag(lower(token)) OVER (PARTITION BY page, sentence ORDER BY place) AS on_left,
           lead(lower(token)) OVER (PARTITION BY page, sentence ORDER BY place) AS on_right
    FROM (
        SELECT page, sentence, n_sentences, unnest(words) AS token,
               generate_subscripts(words, 1) AS place
        FROM sentences
    )
),
terms AS (
    SELECT page, term, count(*) AS tf, count(*) FILTER (is_upper) AS n_upper,
           count(*) FILTER (NOT is_upper AND place > 1 AND regexp_matches(token, '^\p{Lu}'))
               AS n_capital,
           median(DISTINCT sentence) AS median_sentence,
           count(DISTINCT sentence) / max(n_sentences) AS sentence_share,
           count(DISTINCT on_left) / greatest(count(on_left), 1) AS left_ratio,
           count(DISTINCT on_right) / greatest(count(on_right), 1) AS right_ratio,
           length(term) < 3 OR term IN (SELECT word FROM stop_words) AS is_stop,
           min(position) AS first_position, arg_min(token, position) AS spelling
    FROM tokens
    GROUP BY page, term
)
SELECT crawl, url, warc_filename, terms.* FROM pages JOIN terms USING (page)
