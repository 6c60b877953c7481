-- The topic rows that have a text, with its term frequency.
-- uses: indexed_texts
SELECT crawl, url, warc_filename, fetch_time, text,
       (len(string_split(lower(text), 'coronavirus')) + len(string_split(lower(text), 'covid')) - 2)
           / len(string_split(text, ' ')) AS word_frequency
FROM indexed_texts
WHERE on_topic AND text IS NOT NULL
