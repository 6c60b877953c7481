-- uses: labelled_texts
SELECT crawl, url, emotion, votes, coalesce(is_negative, false) AS is_negative
FROM labelled_texts
WHERE on_topic
