"""Training example selection and prediction output for the text classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.llm.expressions import text_or_empty

MAX_EXAMPLES = 20_000


def is_held_out(n_folds: int = 4, fold: int = 2) -> Column:
    """Return whether a row is in the evaluation fold. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` using ``label_col`` as the label, excluding held-out rows."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def usable_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` per non-null ``doc_id``, ignoring labels outside [0, 1]."""
    label = F.col("label").cast("double")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.between(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.avg(label).alias("label"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(text, label)`` for a deterministic sample of up to ``max_examples`` labelled ids.

    An id with several texts uses the smallest. Identical texts are deduplicated, averaging labels.
    """
    sampled = (
        usable_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
    )


def build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted)``, predicting 1 if ``score >= threshold``."""
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
