"""Ranking within crawl-sized groups, without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlgauge.operators.skew import broadcast_join_stats
from crawlgauge.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark limits each partition to ``k`` rows per
    group before the shuffle.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*by).orderBy(*order_by)
        numbered = df.withColumn("position", F.row_number().over(window))
    else:
        numbered = number_rows(df, by, order_by)
    return numbered.filter(F.col("position") <= k)


def number_rows(df: DataFrame, by: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    numbered = running_total(df, by, order_by, F.lit(1), "position")
    return numbered.withColumn("position", F.col("position").cast("int"))


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    Rows are split into evenly sized range partitions. Each partition is summed independently,
    then offset by the total of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*by, "_range"]
    cumulative_total = F.sum("_total").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum(value).alias("_total"))
        .select(*keys, (cumulative_total - F.col("_total")).alias("_shift"))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(output_col, F.sum(value).over(window))
        .join(offsets, keys)
        .select(*df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col))
    )


def weighted_median(
    df: DataFrame, by: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute each group's exact ``median``, weighting rows by ``weight``. Reads ``df`` twice."""
    counts = df.groupBy(*by, value).agg(F.sum(weight).alias("_n"))
    totals = df.groupBy(*by).agg(F.sum(weight).alias("_size"))
    cumulative_weight = F.col("_last")
    midpoint = F.col("_size") / 2
    return (
        broadcast_join_stats(
            running_total(counts, by, [value], F.col("_n"), "_last"), totals, by
        )
        .filter(
            (cumulative_weight - F.col("_n") <= midpoint)
            & (midpoint <= cumulative_weight)
        )
        .groupBy(*by)
        .agg(F.avg(value).alias("median"))
    )


def change_since_previous_crawl(value: str, *series_cols: str) -> Column:
    """Return ``value`` minus its previous non-null value. Expects one row per crawl and series."""
    preceding_window = (
        Window.partitionBy(*series_cols)
        .orderBy("crawl")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col(value) - F.last(value, ignorenulls=True).over(preceding_window)
