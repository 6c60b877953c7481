-- uses: ranked_frequencies
SELECT crawl, url,
       (row_number() OVER (PARTITION BY crawl ORDER BY max(pt_score) DESC, url))::INT AS position,
       max(pt_score) AS pt_score, max(pagerank) AS pagerank, max(word_frequency) AS word_frequency
FROM ranked_frequencies
GROUP BY crawl, url
QUALIFY position <= 100
