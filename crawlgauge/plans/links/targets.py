"""Crawl index coverage of the topic's link targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.operators import graph
from crawlgauge.operators.skew import make_bloom_prefilter, lookup, with_bloom_flag
from crawlgauge.plans.links.structure import build_edges
from crawlgauge.plans.study import Study
from crawlgauge.sources.workspace import materialize
from crawlgauge.topic import Topic

STATUSES = ("kept", "topic", "unselected", "other_crawl", "unindexed")


def link_target_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify the links dropped by pruning, to show what a wider page selection would add.

    Returns five rows for each crawl that has links, counting its distinct links and targets by
    status. Each target gets the first status that matches:

    - ``kept``: has outgoing links in this crawl, so it is in the ranked graph.
    - ``topic``: is a topic page in this crawl, but has no known outgoing links.
    - ``unselected``: is in this crawl, but is off-topic or its fetch failed.
    - ``other_crawl``: appears only in other crawls, whether or not they are in ``crawls``.
    - ``unindexed``: is not in any crawl. URLs are compared exactly.
    """
    study = Study(spark, data_dir, **options)
    vertices = graph.degrees(build_edges(study)).withColumnRenamed("id", "url")
    targets = materialize(vertices.filter(F.col("in_degree") > 0).drop("has_self_loop"))
    return _count_by_status(
        _with_status(targets, study.tables.read("crawl_index"), study.topic)
    )


def _with_status(targets: DataFrame, index: DataFrame, topic: Topic) -> DataFrame:
    # Few indexed URLs are link targets, so apply a Bloom filter at the scan. The remaining rows are
    # aggregated to one per URL, with array sizes bounded by the number of crawls.
    crawl = F.col("crawl")
    is_pruned = F.col("out_degree") == 0
    indexed_urls = materialize(
        index.transform(make_bloom_prefilter(targets.filter(is_pruned).select("url")))
        .groupBy("url")
        .agg(
            F.collect_set(crawl).alias("indexed_in"),
            F.collect_set(F.when(topic.selects(), crawl)).alias("selected_in"),
        )
    )
    status = (
        F.when(F.col("out_degree") > 0, "kept")
        .when(F.array_contains("selected_in", crawl), "topic")
        .when(F.array_contains("indexed_in", crawl), "unselected")
        .when(F.col("indexed_in").isNotNull(), "other_crawl")
        .otherwise("unindexed")
    )
    # Targets that are kept or definitely not in the index bypass the join to avoid a shuffle.
    flagged = with_bloom_flag(targets, indexed_urls.select("url"), "_likely")
    needs_lookup = is_pruned & F.coalesce("_likely", F.lit(False))
    return (
        lookup(flagged.filter(needs_lookup), indexed_urls, ["url"], "left")
        .unionByName(flagged.filter(~needs_lookup), allowMissingColumns=True)
        .withColumn("status", status)
    )


def _count_by_status(targets: DataFrame) -> DataFrame:
    status_counts = (
        F.struct(
            F.lit(status).alias("status"),
            F.sum(
                F.when(F.col("status") == status, targets.in_degree).otherwise(0)
            ).alias("n_links"),
            F.count_if(F.col("status") == status).alias("n_targets"),
        )
        for status in STATUSES
    )
    return (
        targets.groupBy("crawl")
        .agg(
            F.array(*status_counts).alias("figures"), F.sum("in_degree").alias("n_all")
        )
        .select("crawl", F.inline("figures"), "n_all")
        .withColumn("share", F.col("n_links") / F.col("n_all"))
        .drop("n_all")
    )
