-- The topic rows that have both a frequency and a rank.
-- uses: word_frequency, pagerank
SELECT f.crawl, url, r.pagerank, f.word_frequency,
       round((r.pagerank - 1) / 9 + f.word_frequency, 9) AS pt_score
FROM word_frequency f JOIN pagerank r ON r.crawl = f.crawl AND id = url
