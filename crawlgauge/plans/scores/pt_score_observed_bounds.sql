-- uses: ranked_frequencies
WITH pages AS (
    SELECT crawl, url, max(pagerank) AS r, max(word_frequency) AS f
    FROM ranked_frequencies GROUP BY ALL
),
bounds AS (
    SELECT crawl, min(r) AS r_low, max(r) - min(r) AS r_span, min(f) AS f_low, max(f) - min(f)
               AS f_span
    FROM pages GROUP BY crawl
),
scaled AS (
    SELECT crawl, url, if(r_span < 1e-9, 0, (r - r_low) / r_span) AS r,
           if(f_span < 1e-9, 0, (f - f_low) / f_span) AS f
    FROM pages JOIN bounds USING (crawl)
)
SELECT crawl, url, round(r, 9) AS pagerank_scaled, round(f, 9) AS frequency_scaled,
       round(r + f, 9) AS pt_score
FROM scaled
