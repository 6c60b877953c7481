"""Lookup of page text and metadata records in record tables or archive files."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgauge.operators.fetch import find_unusable_files
from crawlgauge.sources.archives import extract_crawl_name
from crawlgauge.sources.workspace import materialize


class FileScope(NamedTuple):
    """The crawls, path range and suffix that let a scan skip files without opening them.

    A file belongs to either the crawl of the row that references it or the crawl in its path. If
    any path has no crawl name, ``crawls`` is None and all crawls are scanned.
    """

    crawls: list[str] | None
    first: str | None
    last: str | None
    suffix: str

    @classmethod
    def of(cls, requested_files: DataFrame, expected_suffix: str) -> "FileScope":
        """Compute the scope that covers the given ``(crawl, path)`` rows."""
        path = F.col("path")
        crawls, all_have_crawl, min_path, max_path, all_have_suffix = (
            requested_files.agg(
                F.array_union(
                    F.collect_set("crawl"), F.collect_set(extract_crawl_name(path))
                ),
                F.count(extract_crawl_name(path)) == F.count("*"),
                F.min(path),
                F.max(path),
                F.bool_and(path.endswith(expected_suffix)),
            ).first()
        )
        suffix = expected_suffix if all_have_suffix else ""
        return cls(
            sorted(crawls) if all_have_crawl else None, min_path, max_path, suffix
        )

    def narrow(self, files: DataFrame) -> DataFrame:
        """Filter to the rows whose ``path`` and ``crawl`` are in scope."""
        path = F.col("path")
        files = files.filter(
            path.between(self.first, self.last) & path.endswith(self.suffix)
        )
        return (
            files
            if self.crawls is None
            else files.filter(F.col("crawl").isin(self.crawls))
        )


@dataclass
class RecordSource:
    """Candidate ``records`` for a set of pages, read from the files listed in ``paths``.

    Records read from archives have a ``damage`` column and include one row per corrupt file. If
    ``required`` paths are given, they must all exist and be intact.
    """

    records: DataFrame
    paths: DataFrame
    required: DataFrame | None = None

    def __post_init__(self) -> None:
        self._unpacked = self.records if "damage" in self.records.columns else None

    def read(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` as the records are read. It must preserve any ``damage`` column.

        Results from archives are materialized so that ``files`` does not decompress them again.
        Results containing the full text are never materialized.
        """
        result = transform(self.records)
        if self._unpacked is not None and "text" not in result.columns:
            self._unpacked = result = materialize(result)
        if self.required is not None and (
            bad_file := find_unusable_files(self.required, self.files).first()
        ):
            raise OSError(f"can't use {bad_file.path}: {bad_file.problem}")
        return result.drop("damage")

    @property
    def files(self) -> DataFrame:
        """The available files as ``(path, damage)`` rows."""
        if self._unpacked is None:
            return self.paths.withColumn("damage", F.lit(None).cast("string"))
        return self.paths.join(
            self._unpacked.select("path", "damage").dropna(), "path", "left"
        )
