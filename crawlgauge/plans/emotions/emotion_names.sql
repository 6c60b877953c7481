-- The six emotions, in the order that breaks ties.
SELECT unnest(['sadness', 'joy', 'anger', 'fear', 'surprise', 'love']) AS emotion,
       unnest(range(6)) AS place
