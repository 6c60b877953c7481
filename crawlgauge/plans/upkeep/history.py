"""Maintain one history row per topic URL, handling late-arriving and redelivered crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.operators.selection import CAPTURE_KEY
from crawlgauge.plans.study import Study
from crawlgauge.sources.batch_table import BatchTable

_CAPTURE_COLUMNS = "warc_filename string, warc_record_offset int, url string, crawl string, fetch_time timestamp"
_PAGE_COLUMNS = (
    "url string, crawls array<string>, n_captures bigint, last_fetch_time timestamp,"
    " last_warc_filename string"
)


def merge_page_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge the selected crawls' topic rows into the page history in the output directory."""
    study = Study(spark, data_dir, **options)
    history = PageHistory(spark, study.store.path("page_history"))
    history.merge(study.rows)
    return history.read()


class PageHistory:
    """Tracks when and how often each URL was captured.

    Counts alone can't distinguish new captures from duplicates, so a separate table logs every
    capture seen so far. Each batch appends its new captures to that log, and only those are merged
    into a new version of the history table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.captures = BatchTable(spark, f"{folder}/captures", _CAPTURE_COLUMNS)
        self.pages = BatchTable(
            spark, f"{folder}/pages", _PAGE_COLUMNS, _merge_histories, snapshot_every=0
        )

    def read(self) -> DataFrame:
        """Read the latest committed version of the history table."""
        return self.pages.read().select(
            "url",
            F.array_min("crawls").alias("first_crawl"),
            F.array_max("crawls").alias("last_crawl"),
            F.size("crawls").cast("long").alias("n_crawls"),
            "n_captures",
            "last_fetch_time",
            "last_warc_filename",
        )

    def merge(self, index_df: DataFrame) -> None:
        """Upsert index rows into the history table by URL."""
        batch_id = self.captures.last_batch + 1
        incoming_df = index_df.select(
            *CAPTURE_KEY, "url", "crawl", "fetch_time"
        ).distinct()
        new_captures_df = incoming_df.join(
            self.captures.read(), list(CAPTURE_KEY), "left_anti"
        )
        self.captures.commit(batch_id, new_captures_df)

        # Also picks up captures from an earlier merge that stopped before writing the history.
        unmerged_df = self.captures.read(after_batch=self.pages.last_batch).select(
            "url",
            F.array("crawl").alias("crawls"),
            F.lit(1).alias("n_captures"),
            F.col("fetch_time").alias("last_fetch_time"),
            F.col("warc_filename").alias("last_warc_filename"),
        )
        self.pages.commit(batch_id, unmerged_df)


def _merge_histories(histories: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_fetch_time", "last_warc_filename"))
    return (
        histories.select("*", F.posexplode("crawls").alias("place", "crawl"))
        .groupBy("url")
        .agg(
            F.sort_array(F.collect_set("crawl")).alias("crawls"),
            F.sum(F.when(F.col("place") == 0, F.col("n_captures"))).alias("n_captures"),
            latest["last_fetch_time"].alias("last_fetch_time"),
            latest["last_warc_filename"].alias("last_warc_filename"),
        )
    )
