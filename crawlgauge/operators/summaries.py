"""Page text summarisation with a pluggable model."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.text import first_n_words, replace_slashes

SUMMARY_LENGTH = 200


class SummaryModel(Protocol):
    """Interface for models that summarise a text column."""

    def summarize(self, pages: DataFrame, column: str, max_length: int) -> DataFrame:
        """Add a ``summary`` of ``column``, at most ``max_length`` words or model tokens long."""


class LeadSummaryModel:
    """Default model that takes the leading words, which usually carry a news story's main point."""

    def summarize(self, pages: DataFrame, column: str, max_length: int) -> DataFrame:
        """Add the first ``max_length`` words as ``summary``."""
        return pages.withColumn("summary", first_n_words(F.col(column), max_length))


def with_summary(
    pages: DataFrame,
    model: SummaryModel | None = None,
    max_length: int = SUMMARY_LENGTH,
) -> DataFrame:
    """Add a ``summary`` of each ``text``, replacing slashes and nulls in the model's input."""
    if max_length < 1:
        raise ValueError(f"max_length must be positive, not {max_length}")
    prepared = pages.withColumn(
        "_source", replace_slashes(F.coalesce("text", F.lit("")))
    )
    return (
        (model or LeadSummaryModel())
        .summarize(prepared, "_source", max_length)
        .drop("_source")
    )
