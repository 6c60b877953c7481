"""Streaming word frequencies and inlink counts, updated incrementally from WET and WAT records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.text import decode_text
from crawlgauge.operators.fetch import extract_response_metadata
from crawlgauge.operators.graph import vertex_key
from crawlgauge.operators.links import extract_links
from crawlgauge.operators.selection import PAGE_KEY
from crawlgauge.plans.study import Study
from crawlgauge.sources.batch_table import BatchTable, latest_by, sum_by
from crawlgauge.sources.workspace import cached, materialize
from crawlgauge.streaming.feed import Feed, deduplicate_stream
from crawlgauge.streaming.pages import PagesByFile

RECORD_KEY = ["path", "url"]


def follow_word_frequency(
    spark: SparkSession, data_dir: str, *, feed: Feed, **options
) -> DataFrame:
    """Incrementally update word frequencies for topic pages from a stream of WET records.

    Each page uses its record with the lowest ordinal, regardless of arrival order. If that record
    can't be decoded, the page has no frequency. Undecodable records are written to a separate
    quarantine table.
    """
    study = Study(spark, data_dir, **options)
    output_dir = study.store.path("live/word_frequency")
    frequency_table = BatchTable(
        spark,
        f"{output_dir}/frequencies",
        "crawl string, url string, warc_filename string, ordinal int, word_frequency double",
        _select_first_records,
    )
    quarantine_table = BatchTable(
        spark,
        f"{output_dir}/undecodable",
        "path string, ordinal int, url string, payload binary",
        latest_by("path", "ordinal"),
    )
    pages_by_file = PagesByFile(study.rows)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        with cached(batch_df) as records_df:
            matched_df = materialize(
                records_df.distinct().join(pages_by_file.of(records_df), RECORD_KEY)
            )
        frequency_table.commit(batch_id, _select_first_records(matched_df))
        quarantine_table.commit(
            batch_id, matched_df.filter(F.col("payload").isNotNull())
        )

    record_frequencies_df = (
        feed.read(study.tables, "wet_records")
        .filter(study.may_want_record)
        .withColumn("text", decode_text(F.col("payload")))
        .select(
            "path",
            "ordinal",
            F.col("target_uri").alias("url"),
            study.frequency.alias("word_frequency"),
            F.when(F.col("text").isNull(), F.col("payload")).alias("payload"),
        )
    )
    feed.run(record_frequencies_df, output_dir, process_batch)
    return frequency_table.read().filter(F.col("word_frequency").isNotNull())


def follow_inlink_counts(
    spark: SparkSession, data_dir: str, *, feed: Feed, **options
) -> DataFrame:
    """Incrementally count the distinct pages linking to each URL per crawl, excluding self-links."""
    study = Study(spark, data_dir, **options)
    output_dir = study.store.path("live/inlink_counts")
    schema = "crawl string, dst string, n_sources bigint"
    counts_table = BatchTable(
        spark, f"{output_dir}/counts", schema, sum_by("crawl", "dst")
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        edges_by_target = batch_df.filter(~F.col("is_loop")).groupBy("crawl", "dst")
        counts_table.commit(
            batch_id, edges_by_target.agg(F.count("*").alias("n_sources"))
        )

    pages_df = extract_response_metadata(feed.read(study.tables, "wat_records"))
    links_df = extract_links(pages_df.withColumn("source", vertex_key("src")), "source")
    is_loop = (F.col("src") == F.col("dst")).alias("is_loop")
    edges_df = links_df.select("crawl", "dst", "source", is_loop)
    feed.run(deduplicate_stream(edges_df), output_dir, process_batch)
    return counts_table.read()


def _select_first_records(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAGE_KEY).agg(
        F.min("ordinal").alias("ordinal"),
        F.min_by("word_frequency", "ordinal").alias("word_frequency"),
    )
