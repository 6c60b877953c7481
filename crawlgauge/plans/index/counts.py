"""Jobs that compute topic page counts, top hosts and URL churn across crawls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlgauge.functions.common import string_array
from crawlgauge.operators.ordering import top_k
from crawlgauge.operators.selection import read_topics, rows_by_topic
from crawlgauge.operators.skew import weighted_count, broadcast_join_stats
from crawlgauge.plans.study import Study
from crawlgauge.sources.results import PREVIEW_ROWS
from crawlgauge.sources.workspace import materialize

# Number of hash buckets used to count a crawl's URLs. Each bucket supplies one example URL.
EXAMPLE_BUCKETS = 1024


def topic_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the topic's index rows in each selected crawl, and report a few example URLs."""
    study = Study(spark, data_dir, **options)
    by_bucket = study.rows.groupBy(
        "crawl", F.pmod(F.xxhash64("url"), EXAMPLE_BUCKETS).alias("lot")
    )
    buckets = materialize(
        by_bucket.agg(F.count("*").alias("n_rows"), F.min("url").alias("url"))
    )
    crawls = study.tables.crawl_rows
    examples = top_k(buckets, ["crawl"], ["url"], PREVIEW_ROWS).join(crawls, "crawl")
    study.store.report("topic_examples", examples.select("crawl", "url"))
    counts = buckets.groupBy("crawl").agg(weighted_count().alias("n_pages"))
    return crawls.join(counts, "crawl", "left").select(
        "crawl",
        F.regexp_replace("crawl", "^CC-MAIN-", "").alias("label"),
        F.zeroifnull("n_pages").alias("n_pages"),
    )


def multi_topic_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count rows and distinct URLs per tracked topic and selected crawl in a single scan."""
    tables = Study(spark, data_dir, **options).tables
    topics = read_topics(tables.read("topic_rules"))
    counts = (
        rows_by_topic(tables.index, topics)
        .groupBy("topic", "crawl")
        .agg(F.count("*").alias("n_pages"), F.count_distinct("url").alias("n_urls"))
    )
    topic_crawls = tables.crawl_rows.select(
        F.explode(string_array(topics)).alias("topic"), "crawl"
    )
    return topic_crawls.join(counts, ["topic", "crawl"], "left").fillna(0)


def top_topic_hosts(
    spark: SparkSession, data_dir: str, *, k: int = 20, **options
) -> DataFrame:
    """Return the top ``k`` hosts per crawl by topic URL count, with their share of the total."""
    rows = Study(spark, data_dir, **options).rows.filter(
        F.col("url_host_name").isNotNull()
    )
    host_counts = materialize(
        rows.groupBy("crawl", "url_host_name").agg(
            F.count_distinct("url").alias("n_urls")
        )
    )
    totals = host_counts.groupBy("crawl").agg(F.sum("n_urls").alias("total"))
    share = (F.col("n_urls") / F.col("total")).alias("share")
    top_hosts = top_k(host_counts, ["crawl"], [F.desc("n_urls"), "url_host_name"], k)
    return broadcast_join_stats(top_hosts, totals, ["crawl"]).select(
        "crawl", "url_host_name", "position", "n_urls", share
    )


def topic_page_turnover(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count new, retained, returning and dropped topic URLs between consecutive crawls."""
    study = Study(spark, data_dir, **options)
    crawl_window = Window.orderBy("crawl")
    crawls = study.tables.crawl_rows.select(
        "crawl", F.row_number().over(crawl_window).alias("place")
    )
    # Captures are deduplicated first, so this window has at most one row per URL and crawl.
    gap = F.col("place") - F.lag("place").over(
        Window.partitionBy("url").orderBy("place")
    )
    counts = (
        study.rows.join(crawls, "crawl")
        .select("url", "place")
        .distinct()
        .withColumn("gap", gap)
        .groupBy("place")
        .agg(
            F.count("*").alias("n_urls"),
            F.count_if(F.col("gap").isNull()).alias("n_new"),
            F.count_if(F.col("gap") == 1).alias("n_kept"),
            F.count_if(F.col("gap") > 1).alias("n_returned"),
        )
    )
    prev_n_urls = F.lag("n_urls", default=0).over(crawl_window)
    return (
        crawls.join(counts, "place", "left")
        .fillna(0)
        .withColumn("n_dropped", prev_n_urls - F.col("n_kept"))
        .drop("place")
    )
