-- uses: labelled_texts, emotion_names
SELECT crawl, emotion, count(*) FILTER (contains(url, 'cornavirus')) AS n
FROM (SELECT crawl, emotion FROM crawl_list, emotion_names)
LEFT JOIN labelled_texts USING (crawl, emotion)
GROUP BY crawl, emotion
