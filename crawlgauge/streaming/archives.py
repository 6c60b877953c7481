"""Streaming ingestion and analysis of archive files. Each path is expected to arrive only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.operators import fetch
from crawlgauge.operators.importance import sum_by_keyword
from crawlgauge.operators.skew import filter_by_keys
from crawlgauge.plans.study import Study
from crawlgauge.sources.archives import read_records
from crawlgauge.sources.batch_table import BatchTable, sum_by
from crawlgauge.sources.workspace import cached
from crawlgauge.streaming.feed import Feed
from crawlgauge.streaming.pages import PagesByFile

_RECORD_COLUMNS = (
    "path string, crawl string, ordinal int, rec_type string, target_uri string,"
    " content_type string, payload binary"
)
_FILE_STATS_COLUMNS = (
    "path string, crawl string, n_records bigint, n_targets bigint, payload_bytes bigint,"
    " damaged boolean"
)


def ingest_archives(
    spark: SparkSession, data_dir: str, *, feed: Feed, **options
) -> DataFrame:
    """Append the records of incoming archives to a table and return per-file statistics.

    Corrupt files are logged in a quarantine table with the reason. Records that precede the
    corruption are still ingested.
    """
    study = Study(spark, data_dir, **options)
    job_dir = study.store.path("live/archive_ingest")
    records_table = BatchTable(spark, f"{job_dir}/records", _RECORD_COLUMNS)
    file_stats_table = BatchTable(spark, f"{job_dir}/accounts", _FILE_STATS_COLUMNS)
    quarantine_table = BatchTable(
        spark,
        f"{job_dir}/quarantine",
        "path string, crawl string, ordinal int, damage string",
    )
    is_corrupt = F.col("damage").isNotNull()

    def process_batch(batch_id: int, files_df: DataFrame) -> None:
        with cached(read_records(files_df)) as records_df:
            records_table.commit(batch_id, records_df.filter(~is_corrupt))
            quarantine_table.commit(
                batch_id, records_df.filter(is_corrupt).hint("rebalance")
            )
            file_stats_df = records_df.groupBy("path", "crawl").agg(
                F.count_if(~is_corrupt).alias("n_records"),
                F.count_distinct("target_uri").alias("n_targets"),
                F.zeroifnull(F.sum(F.octet_length("payload"))).alias("payload_bytes"),
                F.bool_or(is_corrupt).alias("damaged"),
            )
            file_stats_table.commit(batch_id, file_stats_df)

    archives_df = feed.read(study.tables, "archive_files").select(
        "path", "crawl", "content"
    )
    feed.run(archives_df, job_dir, process_batch)
    return file_stats_table.read()


def follow_keyword_importance(
    spark: SparkSession, data_dir: str, *, feed: Feed, **options
) -> DataFrame:
    """Incrementally update keyword importance per crawl as text archives arrive.

    A page's text never spans files, so each file's contribution can be added to the stored totals.
    """
    study = Study(spark, data_dir, **options)
    job_dir = study.store.path("live/keyword_importance")
    schema = "crawl string, keywords string, n_pages bigint, importance double"
    table = BatchTable(
        spark, f"{job_dir}/importance", schema, sum_by("crawl", "keywords")
    )
    pages_by_file = PagesByFile(study.rows)
    frequency = study.frequency

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        with cached(batch_df) as files_df:
            pages_df = pages_by_file.of(files_df)
            records_df = read_records(
                filter_by_keys(files_df, pages_df.select("path").distinct())
            )
            candidates_df = fetch.prefilter_text_records(
                records_df.drop("damage"), pages_df
            )
            metrics_df = fetch.measure_texts(
                candidates_df, study.with_keyword, word_frequency=frequency
            )
            table.commit(
                batch_id,
                sum_by_keyword(fetch.kept(fetch.fetch_text(pages_df, metrics_df))),
            )

    feed.run(
        feed.read(study.tables, "archive_files").select("path", "content"),
        job_dir,
        process_batch,
    )
    return table.read()
