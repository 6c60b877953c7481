"""Approximate distinct counts using HyperLogLog: one scan, and a shuffle of a few KB per crawl."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlgauge.plans.study import Study
from crawlgauge.sources.workspace import materialize
from crawlgauge.topic import FETCHED_SUBSET

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15
ALL_CRAWLS = "all"


def approx_distinct_pages(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate distinct URL, host and topic URL counts per crawl and across all crawls."""
    study = Study(spark, data_dir, **options)
    sketch_inputs = {
        "n_urls": F.col("url"),
        "n_hosts": F.col("url_host_name"),
        "n_topic_urls": F.when(study.topic.selects(), F.col("url")),
    }
    sketches = (
        study.tables.index.filter(F.col("subset") == FETCHED_SUBSET)
        .groupBy("crawl")
        .agg(
            F.count("*").alias("n_rows"),
            *(_hll_sketch(col).alias(name) for name, col in sketch_inputs.items())
        )
    )
    estimates = [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    ]
    sketches = materialize(sketches)
    overall = sketches.agg(F.lit(ALL_CRAWLS).alias("crawl"), *estimates)
    return sketches.groupBy("crawl").agg(*estimates).unionByName(overall)


def approx_crawl_overlap(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the union and intersection sizes of topic URLs for each pair of crawls.

    A single scan builds one sketch per crawl; only the sketches are compared pairwise.
    """
    rows = Study(spark, data_dir, **options).rows
    sketches = rows.groupBy("crawl").agg(_hll_sketch(F.col("url")).alias("sketch"))
    preceding_window = Window.orderBy("crawl").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_sketches = F.collect_list(F.struct("crawl", "sketch")).over(
        preceding_window
    )
    size_a = F.hll_sketch_estimate("sketch_a")
    size_b = F.hll_sketch_estimate("sketch")
    union_size = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch"))
    intersection_size = F.greatest(
        F.least(size_a + size_b - union_size, size_a, size_b, union_size), F.lit(0)
    )
    return (
        sketches.withColumn("earlier", preceding_sketches)
        .select("crawl", "sketch", F.inline("earlier").alias("crawl_a", "sketch_a"))
        .select(
            "crawl_a",
            F.col("crawl").alias("crawl_b"),
            union_size.alias("n_either"),
            intersection_size.alias("n_both"),
        )
    )


def _hll_sketch(col: Column) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), SKETCH_BITS)
