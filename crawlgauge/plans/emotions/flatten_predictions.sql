SELECT DISTINCT annotation_id, url, document[1].result AS text, pred_class[1].result AS prediction,
       pred_class[1].metadata['confidence'] AS confidence,
       len(list_zip(document, pred_class))::INT AS n_pairs
FROM emotion_annotations
WHERE len(document) + len(pred_class) > 0
