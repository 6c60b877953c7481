-- uses: labelled_texts
SELECT crawl, url, summary, tokens FROM labelled_texts WHERE on_topic
