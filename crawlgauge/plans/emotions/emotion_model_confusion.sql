-- uses: flatten_predictions, lexicon_votes, emotion_names
WITH winners AS (
    SELECT annotation_id, emotion
    FROM (SELECT annotation_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS term
          FROM flatten_predictions)
    JOIN lexicon_votes USING (term)
    GROUP BY annotation_id, emotion, place
    QUALIFY row_number() OVER (PARTITION BY annotation_id ORDER BY count(*) DESC, place) = 1
),
outcomes AS (
    SELECT annotation_id, prediction AS label, coalesce(emotion, 'none') AS predicted
    FROM flatten_predictions LEFT JOIN winners USING (annotation_id)
    WHERE text <> ''
),
cells AS (
    SELECT emotion AS label, predicted
    FROM emotion_names, (SELECT emotion AS predicted FROM emotion_names UNION ALL SELECT 'none')
)
SELECT label, predicted, count(annotation_id) AS n,
       n / nullif(sum(n) OVER (PARTITION BY label), 0) AS share
FROM cells LEFT JOIN outcomes USING (label, predicted)
GROUP BY label, predicted
