-- uses: keyword_importance
WITH shares AS (
    SELECT crawl, keywords,
           coalesce(importance / nullif(sum(importance) OVER (PARTITION BY crawl), 0), 0) AS share
    FROM keyword_importance JOIN crawl_list USING (crawl)
),
steps AS (
    SELECT crawl, lag(crawl) OVER (ORDER BY crawl) AS previous_crawl
    FROM shares GROUP BY crawl QUALIFY previous_crawl IS NOT NULL
),
now AS (SELECT * FROM steps JOIN shares USING (crawl)),
past AS (SELECT steps.*, keywords, share FROM steps JOIN shares ON shares.crawl = previous_crawl)
SELECT crawl, keywords, previous_crawl, coalesce(now.share, 0) AS share,
       coalesce(past.share, 0) AS previous_share,
       round(coalesce(now.share, 0) - coalesce(past.share, 0), 9) AS share_change,
       CASE WHEN past.share IS NULL THEN 'new' WHEN now.share IS NULL THEN 'gone' ELSE 'kept' END
           AS status
FROM now FULL JOIN past USING (crawl, previous_crawl, keywords)
