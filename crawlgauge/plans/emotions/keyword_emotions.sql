-- uses: labelled_texts, best_words, emotion_names
WITH counts AS (
    SELECT lower(keywords) AS keywords, emotion, place, is_negative, count(*) AS n
    FROM labelled_texts JOIN best_words USING (crawl, url, warc_filename)
    JOIN emotion_names USING (emotion)
    GROUP BY ALL
)
SELECT keywords, sum(n)::BIGINT AS n_pages, sum(if(is_negative, n, 0)) / sum(n) AS negative_share,
       first(emotion ORDER BY n DESC, place) AS top_emotion
FROM counts
GROUP BY keywords
