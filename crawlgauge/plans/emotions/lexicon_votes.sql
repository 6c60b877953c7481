-- The emotions that each term votes for.
-- uses: emotion_names
SELECT DISTINCT lower(term) AS term, emotion, place
FROM emotion_lexicon JOIN emotion_names USING (emotion)
