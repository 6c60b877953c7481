"""Flatten nested model annotations to one text and one label per item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgauge.operators.emotions import EMOTIONS


def first_predictions(annotations: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the first (text chunk, label) pair of each row that has one, keeping duplicates.

    Returns ``annotation_id, url, text, prediction, confidence, n_pairs`` and ``extra_cols``.
    """
    chunks = F.col("document")
    labels = F.col("pred_class")
    chunk, label = F.get(chunks, 0), F.get(labels, 0)
    n_pairs = F.greatest(F.size(chunks), F.size(labels))
    return annotations.filter(
        chunks.isNotNull() & labels.isNotNull() & (n_pairs > 0)
    ).select(
        "annotation_id",
        "url",
        chunk["result"].alias("text"),
        label["result"].alias("prediction"),
        label["metadata"]["confidence"].alias("confidence"),
        n_pairs.alias("n_pairs"),
        *extra_cols,
    )


def extract_labelled_examples(annotations: DataFrame) -> DataFrame:
    """Return distinct ``(annotation_id, text, label)`` with non-empty text and a known emotion."""
    return (
        first_predictions(annotations)
        .filter((F.col("text") != "") & F.col("prediction").isin(*EMOTIONS))
        .select("annotation_id", "text", F.col("prediction").alias("label"))
        .distinct()
    )
