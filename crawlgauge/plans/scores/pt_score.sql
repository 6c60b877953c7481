-- uses: ranked_frequencies
SELECT crawl, url, pt_score FROM ranked_frequencies
