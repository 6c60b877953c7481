"""The PT score: a page's importance (PageRank) plus its relevance (term frequency)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.common import min_max_scale, round_stable
from crawlgauge.operators.skew import lookup, broadcast_join_stats

Bounds = tuple[float, float]

# Default min-max scaling bounds: the input values that map to 0 and 1.
RANK_BOUNDS = (1.0, 10.0)
FREQUENCY_BOUNDS = (0.0, 1.0)


def combined_score(
    rank_bounds: Bounds = RANK_BOUNDS, frequency_bounds: Bounds = FREQUENCY_BOUNDS
) -> Column:
    """Sum the min-max scaled ``pagerank`` and ``word_frequency``, without clamping."""
    scaled_rank = min_max_scale(F.col("pagerank"), *rank_bounds)
    return round_stable(
        scaled_rank + min_max_scale(F.col("word_frequency"), *frequency_bounds)
    )


def with_ranks(pages: DataFrame, ranks: DataFrame, how: str = "inner") -> DataFrame:
    """Add each page's ``pagerank`` by joining on crawl and URL."""
    url_ranks = ranks.select("crawl", F.col("id").alias("url"), "pagerank")
    return lookup(pages, url_ranks, ["crawl", "url"], how)


def max_frequency_per_url(frequencies: DataFrame) -> DataFrame:
    """Return the maximum ``word_frequency`` across captures for each crawl and URL."""
    return frequencies.groupBy("crawl", "url").agg(
        F.max("word_frequency").alias("word_frequency")
    )


def score_within_observed_bounds(pages: DataFrame) -> DataFrame:
    """Score pages using each crawl's min and max as scaling bounds. Reads ``pages`` twice."""
    bounds = pages.groupBy("crawl").agg(
        F.min("pagerank").alias("rank_low"),
        F.max("pagerank").alias("rank_high"),
        F.min("word_frequency").alias("frequency_low"),
        F.max("word_frequency").alias("frequency_high"),
    )
    scaled_rank = min_max_scale(
        F.col("pagerank"), F.col("rank_low"), F.col("rank_high")
    )
    scaled_frequency = min_max_scale(
        F.col("word_frequency"), F.col("frequency_low"), F.col("frequency_high")
    )
    return broadcast_join_stats(pages, bounds, ["crawl"]).select(
        "crawl",
        "url",
        round_stable(scaled_rank).alias("pagerank_scaled"),
        round_stable(scaled_frequency).alias("frequency_scaled"),
        round_stable(scaled_rank + scaled_frequency).alias("pt_score"),
    )
