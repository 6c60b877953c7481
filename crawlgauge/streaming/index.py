"""Streaming aggregations over the crawl index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.common import utc_day
from crawlgauge.operators.selection import CAPTURE_KEY, topic_rows
from crawlgauge.plans.study import Study
from crawlgauge.sources.batch_table import BatchTable, latest_by, sum_by
from crawlgauge.streaming.feed import Feed, deduplicate_stream


def follow_topic_counts(
    spark: SparkSession, data_dir: str, *, feed: Feed, **options
) -> DataFrame:
    """Maintain the total row count, topic row count and latest topic fetch time per crawl."""
    study = Study(spark, data_dir, **options)
    job_dir = study.store.path("live/topic_counts")
    schema = "crawl string, n_rows bigint, n_pages bigint, last_topic_fetch timestamp"
    table = BatchTable(spark, f"{job_dir}/counts", schema, latest_by("crawl"))
    topic_fetch_time = F.when(study.topic.selects(), F.col("fetch_time"))
    counts_df = (
        feed.read(study.tables, "crawl_index")
        .groupBy("crawl")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(topic_fetch_time).alias("n_pages"),
            F.max(topic_fetch_time).alias("last_topic_fetch"),
        )
    )
    feed.run(counts_df, job_dir, table.commit)
    return table.read()


def follow_daily_captures(
    spark: SparkSession, data_dir: str, *, feed: Feed, **options
) -> DataFrame:
    """Maintain the topic's capture count and total bytes per UTC fetch date.

    Redelivered rows are deduplicated, and late rows update the stored totals for their fetch date.
    """
    study = Study(spark, data_dir, **options)
    job_dir = study.store.path("live/daily_captures")
    schema = "day date, n_captures bigint, n_bytes bigint"
    table = BatchTable(spark, f"{job_dir}/days", schema, sum_by("day"))

    def process_batch(batch_id: int, captures_df: DataFrame) -> None:
        agg_exprs = F.count("*").alias("n_captures"), F.sum("warc_record_length").alias(
            "n_bytes"
        )
        table.commit(batch_id, captures_df.groupBy("day").agg(*agg_exprs))

    topic_df = topic_rows(feed.read(study.tables, "crawl_index"), study.topic).select(
        *CAPTURE_KEY, "warc_record_length", utc_day(F.col("fetch_time")).alias("day")
    )
    feed.run(deduplicate_stream(topic_df), job_dir, process_batch)
    return table.read()
