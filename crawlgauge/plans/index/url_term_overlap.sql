-- uses: uk_rows
WITH terms AS (SELECT unnest(['covid', 'coronavirus', 'epidemic', 'pneumonia']) AS term),
pages AS (
    SELECT crawl, url, (SELECT count(*) FROM terms WHERE contains(url, term)) AS n_held FROM uk_rows
)
SELECT crawl, term,
       count(*) FILTER (contains(url, term)) AS n_rows,
       count(*) FILTER (contains(url, term) AND n_held = 1) AS n_only,
       count(*) FILTER (contains(lower(url), term)) AS n_any_case,
       count(*) FILTER (contains(lower(url), term) AND contains(lower(url), '/news/')) AS n_news
FROM pages, terms
GROUP BY crawl, term
