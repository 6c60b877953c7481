-- uses: labelled_texts
SELECT crawl, url, summary, emotion FROM labelled_texts WHERE on_topic AND is_negative
