"""Source, trigger and state store configuration for streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.sources.schemas import SCHEMAS
from crawlgauge.sources.tables import CrawlTables

# Without a watermark, state outgrows the heap, so default to the disk-backed RocksDB state store.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """The input of a streaming job.

    Attributes:
        source: a directory to watch for Parquet files, or any streaming DataFrame.
        files_per_batch: maximum files read from that directory per micro-batch. Defaults to all
            new files.
        interval: processing-time trigger interval (e.g. ``"10 minutes"``) for a long-running job.
            By default a job processes the available data, stops, and returns its table.
        state_partitions: number of state store partitions, fixed permanently on the first run.
            Each adds a commit per micro-batch. Defaults to the session's shuffle partitions.
    """

    source: str | DataFrame
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, tables: CrawlTables, table_name: str) -> DataFrame:
        """Stream an input table with its declared schema, filtered to the selected crawls."""
        stream_df = self.source
        if not isinstance(stream_df, DataFrame):
            reader = tables.spark.readStream.schema(SCHEMAS[table_name])
            if self.files_per_batch:
                reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
            stream_df = reader.parquet(self.source)
        return tables.chosen(stream_df) if "crawl" in stream_df.columns else stream_df

    def run(
        self, df: DataFrame, job_dir: str, commit: Callable[[int, DataFrame], None]
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``commit``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, batch_id: commit(batch_id, batch_df))
            .option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(**trigger)
        )
        with _stream_settings(df.sparkSession, self.state_partitions):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config, which a streaming query copies at startup."""
    overrides = {
        key: spark.conf.get(key, value) for key, value in STATE_DEFAULTS.items()
    }
    if state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
