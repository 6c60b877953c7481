"""A Parquet table with atomic, idempotent commits keyed by batch ID."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlgauge.sources.folders import find_files

BATCH_COLUMN = "_batch"

MergeFunction = Callable[[DataFrame], DataFrame]


def latest_by(*keys: str) -> MergeFunction:
    """Return a merge function for upserts that keeps the row from the latest batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, BATCH_COLUMN)]
        return df.groupBy(*keys).agg(
            *(F.max_by(name, BATCH_COLUMN).alias(name) for name in value_cols)
        )

    return merge


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function for running totals that sums the value columns for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, BATCH_COLUMN)]
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))

    return merge


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per batch, committed once Spark writes its ``_SUCCESS`` marker.

    Committed directories are immutable, so the table stays readable after an interruption at any
    point, and the cost of a commit scales with the batch size rather than the table size.

    Attributes:
        merge: Reduces rows from multiple batches to one per key. If None, rows are appended.
        snapshot_every: With ``merge``, a full snapshot is written instead of a batch that would
            make readers merge more than this many directories. Older ones are then ignored.
    """

    spark: SparkSession
    path: str
    columns: str
    merge: MergeFunction | None = None
    snapshot_every: int = 16

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or -1 if there is none."""
        return max(map(_parse_batch_id, self._current_folders()), default=-1)

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it has already been committed."""
        batch_dirs = self._current_folders()
        if batch_dirs and batch_id <= _parse_batch_id(batch_dirs[-1]):
            # A replayed micro-batch must still be evaluated for the streaming state to advance.
            df.write.format("noop").mode("append").save()
            return
        batch_type = "changes"
        df = df.select(StructType.fromDDL(self.columns).names)
        if self.merge and len(batch_dirs) >= self.snapshot_every:
            batch_type = "snapshot"
            df = self.merge(
                self._load(batch_dirs).unionByName(
                    df.withColumn(BATCH_COLUMN, F.lit(batch_id))
                )
            )
        (
            df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path}/{batch_id:010d}-{batch_type}", mode="overwrite")
        )

    def read(self, after_batch: int = -1) -> DataFrame:
        """Read the current table, or only the rows written by batches after ``after_batch``."""
        batch_dirs = [
            name
            for name in self._current_folders()
            if _parse_batch_id(name) > after_batch
        ]
        df = self._load(batch_dirs)
        is_merged = len(batch_dirs) == 1 and batch_dirs[0].endswith("snapshot")
        return (df if is_merged or not self.merge else self.merge(df)).drop(
            BATCH_COLUMN
        )

    def _current_folders(self) -> list[str]:
        """List the committed batch directories, starting from the latest snapshot."""
        markers = find_files(self.spark, self.path, "*/_SUCCESS")
        batch_dirs = sorted(marker.partition("/")[0] for marker in markers)
        latest_snapshot = max(
            (name for name in batch_dirs if name.endswith("snapshot")), default=""
        )
        return [name for name in batch_dirs if name >= latest_snapshot]

    def _load(self, batch_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.columns}, {BATCH_COLUMN} bigint")
        df = reader.parquet(*(f"{self.path}/{name}" for name in batch_dirs))
        return df if batch_dirs else df.limit(0)


def _parse_batch_id(folder: str) -> int:
    return int(folder.partition("-")[0])
