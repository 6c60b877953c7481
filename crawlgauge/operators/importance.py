"""Aggregate page keywords into weighted keywords per crawl.

``keywords`` has ``crawl, url, keywords, n_rows`` and ``frequencies`` has ``crawl, url,
word_frequency, n_rows``. In both, each row represents ``n_rows`` identical rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlgauge.functions.common import round_stable
from crawlgauge.operators.ordering import top_k
from crawlgauge.operators.skew import weighted_count, lookup, broadcast_join_stats


def by_importance() -> list[Column]:
    """Return sort keys for keywords: importance descending, with ties broken by code point."""
    return [round_stable(F.col("importance")).desc(), F.col("keywords")]


def weight_keywords(keywords: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return ``(crawl, keywords, importance, example_url)`` per crawl and lowercase keyword.

    Importance is the frequency summed over all pairs of keyword and frequency rows with the same
    URL. Computing it as the keyword row count times the URL's total avoids a many-to-many join.
    """
    totals = frequencies.groupBy("crawl", "url").agg(
        F.sum(F.col("word_frequency") * F.col("n_rows")).alias("total")
    )
    return (
        lookup(keywords.filter(F.col("keywords").isNotNull()), totals, ["crawl", "url"])
        .groupBy("crawl", F.lower("keywords").alias("keywords"))
        .agg(
            F.sum(F.col("n_rows") * F.col("total")).alias("importance"),
            F.min("url").alias("example_url"),
        )
    )


def count_keywords(keywords: DataFrame) -> DataFrame:
    """Like :func:`weight_keywords`, but use the row count as ``importance``."""
    return (
        keywords.filter(F.col("keywords").isNotNull())
        .groupBy("crawl", F.lower("keywords").alias("keywords"))
        .agg(weighted_count().alias("importance"), F.min("url").alias("example_url"))
    )


def sum_by_keyword(pages: DataFrame) -> DataFrame:
    """Return ``(crawl, keywords, n_pages, importance)``, counting rows and summing frequencies."""
    return (
        pages.filter(F.col("keywords").isNotNull())
        .groupBy("crawl", F.lower("keywords").alias("keywords"))
        .agg(F.count("*").alias("n_pages"), F.sum("word_frequency").alias("importance"))
    )


def word_cloud_weights(importance: DataFrame, max_words: int = 200) -> DataFrame:
    """Return each crawl's top keywords, with a ``weight`` relative to its maximum importance."""
    max_importance = F.max("importance").over(Window.partitionBy("crawl"))
    return top_k(importance, ["crawl"], by_importance(), max_words).select(
        "crawl",
        "keywords",
        "importance",
        F.try_divide("importance", max_importance).alias("weight"),
    )


def share_changes(importance: DataFrame) -> DataFrame:
    """Compare each keyword's share of a crawl's importance with its share in the previous crawl.

    Reads ``importance`` twice.
    """
    crawl_window = Window.orderBy("crawl")
    crawl_totals = (
        importance.groupBy("crawl")
        .agg(F.sum("importance").alias("total"))
        .withColumn("before", F.lag("crawl").over(crawl_window))
        .withColumn("after", F.lead("crawl").over(crawl_window))
    )
    share = F.coalesce(F.try_divide("importance", "total"), F.lit(0.0))
    null = F.lit(None).cast("double")
    # Emit each share twice: as the current value for its crawl and the previous value for the next.
    current = ("crawl", "before", share, null)
    previous = ("after", "crawl", null, share)
    stacked = F.stack(F.lit(2), *current, *previous).alias(
        "later", "previous_crawl", "now", "then"
    )
    pairs = (
        broadcast_join_stats(importance, crawl_totals, ["crawl"])
        .select("keywords", stacked)
        .dropna(subset=["later", "previous_crawl"])
        .groupBy(F.col("later").alias("crawl"), "keywords", "previous_crawl")
        .agg(F.max("now").alias("share"), F.max("then").alias("previous_share"))
    )
    status = (
        F.when(F.col("previous_share").isNull(), "new")
        .when(F.col("share").isNull(), "gone")
        .otherwise("kept")
    )
    change = round_stable(F.zeroifnull("share") - F.zeroifnull("previous_share"))
    return pairs.withColumns({"share_change": change, "status": status}).fillna(0.0)
