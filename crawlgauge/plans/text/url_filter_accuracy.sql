-- uses: indexed_texts
SELECT crawl,
       count(*) FILTER (on_topic AND relevant) AS n_both,
       count(*) FILTER (on_topic AND NOT relevant) AS n_url_only,
       count(*) FILTER (NOT on_topic AND relevant) AS n_text_only,
       count(*) FILTER (NOT on_topic AND NOT relevant) AS n_neither,
       n_both / nullif(n_both + n_url_only, 0) AS url_precision,
       n_both / nullif(n_both + n_text_only, 0) AS url_recall
FROM (SELECT *, regexp_matches(lower(text), 'covid|coronavirus') AS relevant FROM indexed_texts)
WHERE url_host_tld = 'uk' AND text IS NOT NULL
GROUP BY crawl
