"""Result storage: one directory per dataset, partitioned by ``crawl``."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlgauge.sources.folders import find_files, write_text
from crawlgauge.sources.tables import collect_small

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 10

# RFC 4180 without a header, preserving whitespace and line breaks inside values.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Dataset:
    """An output dataset definition: directory name, columns (excluding ``crawl``) and format."""

    name: str
    columns: str
    format: str = "parquet"
    options: Mapping[str, str] = field(
        default_factory=lambda: {"compression": "snappy"}
    )

    @property
    def schema(self) -> StructType:
        """The declared schema, with ``crawl`` as the first column."""
        return StructType.fromDDL(f"crawl string, {self.columns}")


@dataclass(frozen=True)
class ResultStore:
    """Reads and writes results in the output directory shared by jobs and downstream users."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of a dataset or table."""
        return f"{self.root}/{name}"

    def new_version(self, name: str) -> str:
        """Return a timestamped path for a new version of a model or report."""
        return self.path(f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}")

    def read(self, dataset: Dataset, crawls: Sequence[str] | None = None) -> DataFrame:
        """Read a dataset, optionally limited to the partitions for ``crawls``."""
        schema = dataset.schema
        reader = (
            self.spark.read.schema(schema)
            .format(dataset.format)
            .options(**dataset.options)
        )
        df = reader.load(self.path(dataset.name)).select(schema.names)
        return df if crawls is None else df.filter(F.col("crawl").isin(list(crawls)))

    def replace(
        self, dataset: Dataset, df: DataFrame, crawls: Iterable[str] | None
    ) -> None:
        """Overwrite the partitions for ``crawls`` (None for all) with ``df``, keeping the others.

        A target partition with no rows in ``df`` is cleared. ``crawls`` is only iterated when
        the dataset has partitions that are missing from ``df``.
        """
        path = self.path(dataset.name)
        existing_files = self._first_files(path)
        # Rebalance so a small crawl is written as one file and a large one is split across tasks.
        df = df.select(dataset.schema.names).hint("rebalance", "crawl")
        writer = _create_writer(dataset, df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("crawl").save(path)

        # File names are unique per write, so an unchanged name means the partition got no rows.
        if unchanged_files := existing_files and existing_files & self._first_files(
            path
        ):
            target_crawls = None if crawls is None else set(crawls)
            for partition_dir, _ in sorted(unchanged_files):
                if (
                    target_crawls is None
                    or unquote(partition_dir.removeprefix("crawl=")) in target_crawls
                ):
                    _create_writer(dataset, df.drop("crawl").limit(0)).save(
                        f"{path}/{partition_dir}"
                    )

    def report(self, name: str, metrics: DataFrame | Sequence[Mapping]) -> None:
        """Log a small set of run metrics and write them as JSON Lines under ``reports/<name>``."""
        if isinstance(metrics, DataFrame):
            metrics = [
                row.asDict(recursive=True) for row in collect_small(metrics, name)
            ]
        lines = sorted(
            json.dumps(row, ensure_ascii=False, default=str) + "\n" for row in metrics
        )
        logger.info("%s:\n%s", name, "".join(lines))
        write_text(
            self.spark, self.new_version(f"reports/{name}") + ".jsonl", "".join(lines)
        )

    def report_table(self, name: str, df: DataFrame) -> None:
        """Write a report of any size as Parquet under ``reports/<name>``."""
        path = self.new_version(f"reports/{name}")
        df.hint("rebalance").write.parquet(path)
        logger.info("%s: see %s", name, path)

    def _first_files(self, path: str) -> set[tuple[str, str | None]]:
        return {
            (
                partition_dir,
                next(find_files(self.spark, f"{path}/{partition_dir}", "part-*"), None),
            )
            for partition_dir in find_files(self.spark, path, "crawl=*")
        }


def _create_writer(dataset: Dataset, df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").format(dataset.format).options(**dataset.options)
