-- uses: page_emotions, emotion_names
WITH shares AS (
    SELECT crawl, emotion, count(url) AS n, n / nullif(sum(n) OVER (PARTITION BY crawl), 0) AS share
    FROM (SELECT crawl, emotion FROM crawl_list, emotion_names)
    LEFT JOIN page_emotions USING (crawl, emotion)
    GROUP BY crawl, emotion
)
SELECT *, round(share - lag(share IGNORE NULLS) OVER (PARTITION BY emotion ORDER BY crawl), 9)
              AS share_change
FROM shares
