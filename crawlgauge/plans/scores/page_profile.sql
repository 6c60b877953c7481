-- uses: topic_rows, earliest_texts, best_words, labelled_texts, pagerank
WITH urls AS (
    SELECT crawl, url, count(DISTINCT (warc_filename, warc_record_offset)) AS n_captures
    FROM topic_rows GROUP BY crawl, url
),
labels AS (SELECT DISTINCT crawl, url, warc_filename, emotion FROM labelled_texts)
SELECT crawl, url, n_captures, t.word_frequency, r.pagerank,
       round((r.pagerank - 1) / 9 + t.word_frequency, 9) AS pt_score,
       lower(keywords) AS keywords, emotion
FROM urls
LEFT JOIN earliest_texts t USING (crawl, url)
LEFT JOIN best_words USING (crawl, url, warc_filename)
LEFT JOIN labels USING (crawl, url, warc_filename)
LEFT JOIN (SELECT * RENAME (id AS url) FROM pagerank) r USING (crawl, url)
