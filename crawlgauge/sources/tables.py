"""Read the input tables in a data directory using their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlgauge.functions.common import string_array
from crawlgauge.sources.archives import list_archive_folder
from crawlgauge.sources.schemas import SCHEMAS

# Row limit for collecting reports and reference data (crawl names, word lists, rules).
MAX_SMALL_ROWS_SETTING = "spark.crawlgauge.maxSmallRows"
DEFAULT_MAX_SMALL_ROWS = 1_000_000


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it exceeds the row limit.

    Intended for data whose row count doesn't grow with crawl size.
    """
    limit = int(
        df.sparkSession.conf.get(MAX_SMALL_ROWS_SETTING, str(DEFAULT_MAX_SMALL_ROWS))
    )
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{description} has over {limit} rows; see {MAX_SMALL_ROWS_SETTING}"
        )
    return rows


def create_values_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a short list of string literals."""
    return spark.sql("SELECT 1").select(F.explode(string_array(values)).alias(column))


def validate_schema(df: DataFrame, expected_ddl: str) -> None:
    """Raise :class:`SchemaMismatchError` listing any missing or mistyped columns."""
    # Timestamps without a time zone are read as UTC.
    actual_types = {
        name: dtype.replace("timestamp_ntz", "timestamp") for name, dtype in df.dtypes
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(expected_ddl)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def write_partitioned_index(index_df: DataFrame, output_dir: str) -> None:
    """Write an index partitioned by ``crawl`` and ``subset``, using dynamic partition overwrite.

    Rows are sorted by TLD so that topic scans can skip the row groups of other domains.
    """
    (
        index_df.hint("rebalance", "crawl", "subset")
        .sortWithinPartitions("crawl", "subset", "url_host_tld")
        .write.partitionBy("crawl", "subset")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(output_dir, mode="overwrite")
    )


@dataclass(frozen=True)
class CrawlTables:
    """Reads the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory.

    Attributes:
        crawls: Limits the index and the crawl list to these crawls. Defaults to all crawls.
        index_dir: An index partitioned by ``crawl=/subset=``, used instead of ``crawl_index``.
        archive_dir: A directory of compressed archives, used instead of ``archive_files``.
        records_dir: Overrides ``data_dir`` for ``wet_records`` and ``wat_records``.
    """

    spark: SparkSession
    data_dir: str
    crawls: Sequence[str] | None = None
    index_dir: str | None = None
    archive_dir: str | None = None
    records_dir: str | None = None

    def path(self, name: str) -> str:
        """Return the path of a table."""
        if name == "crawl_index" and self.index_dir:
            return self.index_dir
        if name.endswith("_records") and self.records_dir:
            return f"{self.records_dir}/{name}.parquet"
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a full table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def chosen(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected crawls."""
        return (
            df
            if self.crawls is None
            else df.filter(F.col("crawl").isin(list(self.crawls)))
        )

    def check(self, name: str) -> None:
        """Validate a table's Parquet schema against its declared schema, raising on a mismatch."""
        validate_schema(self.spark.read.parquet(self.path(name)), SCHEMAS[name])

    @cached_property
    def index(self) -> DataFrame:
        """The index for the selected crawls, with one row per capture."""
        return self.chosen(self.read("crawl_index"))

    @cached_property
    def crawl_rows(self) -> DataFrame:
        """:attr:`studied_crawls` as a ``crawl`` column, so reports can include empty crawls."""
        if self.crawls is not None:
            return create_values_df(self.spark, "crawl", self.studied_crawls)
        return self.read("crawl_list").select("crawl")

    def archives(self, crawls: Sequence[str] | None = None) -> DataFrame:
        """Return the archive files for ``crawls`` (None for all) as input for archive readers."""
        if self.archive_dir:
            files_df = list_archive_folder(self.spark, self.archive_dir, crawls)
        else:
            files_df = self.read("archive_files").select("path", "crawl", "content")
        return (
            files_df
            if crawls is None
            else files_df.filter(F.col("crawl").isin(list(crawls)))
        )

    @cached_property
    def studied_crawls(self) -> list[str]:
        """The selected crawls in chronological order, defaulting to the full crawl list."""
        if self.crawls is not None:
            return sorted(set(self.crawls))
        rows = collect_small(self.crawl_rows, "crawl_list")
        return sorted(row.crawl for row in rows)
