"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here depends on an executor's memory or disk, so losing executors loses no finished step.
"""

import gc
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum rows per Parquet page, which is the granularity at which filters can skip data.
PAGE_ROWS = 500


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crawlgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/crawlgauge-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but have Spark delete this step's shuffle files immediately.

    This limits a multi-step job's disk usage to that of its largest step, not the sum of all steps.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # A DataFrame captures this setting when it is created.
        cleanup_enabled_df = rows.select("*")
    return materialize(cleanup_enabled_df)


@contextmanager
def stored(spark: SparkSession, parts: Iterable[DataFrame]) -> Iterator[DataFrame]:
    """Write one or more ``parts`` sequentially to a temporary Parquet table and yield it.

    The table's directory is deleted when the context exits.
    """
    temp_dir = new_temp_path(spark)
    try:
        for part_df in parts:
            with _shuffle_cleanup_enabled(spark):
                writer = (
                    part_df.select("*")
                    .write.mode("append")
                    .option("compression", "zstd")
                )
                writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
                    temp_dir
                )
            release_unused(spark)
        yield spark.read.schema(part_df.schema).parquet(temp_dir)
    finally:
        file_system, path = resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


def stored_sorted(
    rows: DataFrame, sort_column: str
) -> AbstractContextManager[DataFrame]:
    """Like ``stored``, but sort each partition so range filters on ``sort_column`` skip data."""
    return stored(rows.sparkSession, [rows.sortWithinPartitions(sort_column)])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up unreferenced broadcasts and checkpoints."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)
