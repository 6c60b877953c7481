"""Read gzipped WARC, WET and WAT files as DataFrames.

The readers take a DataFrame of files with a ``path`` and either the file's bytes (``content``) or
the directory the path is relative to (``root``). Files in a directory are streamed by the task that
reads them, so files filtered out beforehand are never opened. Gzip is not splittable, so the unit
of parallelism is the file. A corrupt file never fails a job.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlgauge.sources import warc
from crawlgauge.sources.folders import get_arrow_filesystem
from crawlgauge.sources.workspace import materialize

BATCH_ROWS = 4096
BATCH_BYTES = 16 << 20

# Crawl files are stored under crawl-data/<crawl>/segments/<segment>/. The entries at each level
# are repartitioned across the cluster before the next level is listed.
DISTRIBUTED_LISTING_DEPTH = 4

CRAWL_NAME_PATTERN = r"CC-MAIN-\d{4}-\d{2}"

_FILE_COLUMNS = ("content", "root")
_SLICE_COLUMNS = "path string, offset int, url string, rec_type string, target_uri string, payload binary"


def extract_crawl_name(path: Column) -> Column:
    """Extract the crawl name from a path, or return null if there is none."""
    return F.regexp_substr(path, F.lit(CRAWL_NAME_PATTERN))


def list_archive_folder(
    spark: SparkSession, root: str, crawls: Sequence[str] | None = None
) -> DataFrame:
    """List ``(path, crawl, root)`` for all ``.gz`` files under a directory or URI, even empty ones.

    If ``crawls`` is given, paths that contain another crawl's name are skipped.
    """
    crawl_name = extract_crawl_name(F.col("path"))
    crawl_filter = (
        F.lit(True)
        if crawls is None
        else crawl_name.isNull() | crawl_name.isin(list(crawls))
    )

    def expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_children(entry: dict) -> Iterator[dict]:
            if entry["is_file"]:
                yield entry
                return
            file_system, base_path = get_arrow_filesystem(root)
            selector = fs.FileSelector(
                f"{base_path}/{entry['path']}", recursive=recursive
            )
            for child in file_system.get_file_info(selector):
                yield {
                    "path": child.path[len(base_path) :].lstrip("/"),
                    "is_file": child.is_file,
                }

        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        return _flat_map(
            repartitioned_df,
            list_children,
            StructType.fromDDL("path string, is_file boolean"),
        )

    entries_df = spark.range(1).select(
        F.lit("").alias("path"), F.lit(False).alias("is_file")
    )
    for level in range(DISTRIBUTED_LISTING_DEPTH + 1):
        entries_df = expand_directories(
            entries_df, recursive=level == DISTRIBUTED_LISTING_DEPTH
        ).where(crawl_filter)
    files_df = entries_df.where(F.col("is_file") & F.col("path").endswith(".gz"))
    crawl = F.coalesce(crawl_name, F.lit("unknown"))
    return materialize(
        files_df.select("path", crawl.alias("crawl"), F.lit(root).alias("root"))
    )


def read_records(files_df: DataFrame, with_headers: bool = False) -> DataFrame:
    """Parse archive files into one row per record, keeping the file metadata columns.

    Adds ``ordinal, rec_type, target_uri, content_type, payload, damage`` and, optionally, a
    ``headers`` map keyed by lowercased name. Parsing stops at a file's first corrupt gzip member,
    which yields a row with only its ordinal and the error in ``damage``.
    """

    def parse_records(file: dict) -> Iterator[dict]:
        ordinal = 0
        with _open(file) as stream:
            try:
                for headers, payload in warc.records(stream):
                    yield file | {
                        "ordinal": ordinal,
                        "rec_type": headers.get("warc-type"),
                        "target_uri": headers.get("warc-target-uri"),
                        "content_type": headers.get("content-type"),
                        "payload": payload,
                        "headers": headers,
                    }
                    ordinal += 1
            except warc.CorruptArchiveError as error:
                yield file | {"ordinal": ordinal, "damage": str(error)}

    record_ddl = (
        "ordinal int, rec_type string, target_uri string, content_type string, payload binary,"
        " damage string"
    )
    if with_headers:
        record_ddl += ", headers map<string, string>"
    return _read_files(files_df, parse_records, record_ddl)


def read_slices(files_df: DataFrame) -> DataFrame:
    """Read individual records by byte range, without decompressing the rest of the file.

    ``files_df`` must also have ``slices``, an array of ``(offset, length, url)``. Returns one row
    per slice with ``path, offset, url`` and ``rec_type, target_uri, payload``. The last three are
    null unless the slice is within the file's bounds and is exactly one valid gzip member.
    """

    def read_file_slices(file: dict) -> Iterator[dict]:
        with _open(file, buffered=False) as stream:
            file_size = stream.size()
            for file_slice in file["slices"]:
                offset, length = file_slice["offset"], file_slice["length"]
                in_bounds = offset >= 0 and 0 < length <= file_size - offset
                record = (
                    _parse_single_record(stream.read_at(length, offset))
                    if in_bounds
                    else {}
                )
                yield {"path": file["path"]} | file_slice | record

    return _flat_map(
        _repartition_files(files_df),
        read_file_slices,
        StructType.fromDDL(_SLICE_COLUMNS),
    )


def parse_slice_bytes(slices_df: DataFrame) -> DataFrame:
    """Parse prefetched ``(path, offset, url, bytes)`` rows. Output matches :func:`read_slices`."""
    return _flat_map(
        slices_df,
        lambda row: [row | _parse_single_record(row.pop("bytes") or b"")],
        StructType.fromDDL(_SLICE_COLUMNS),
    )


def read_lines(files_df: DataFrame) -> DataFrame:
    """Read each file's raw lines as ``(path, line_number, line, damage)``, numbered from 1.

    A corrupt file yields all lines from the gzip members before the corruption, followed by a row
    with only the next line number and the error.
    """
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    lines = F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n)?"), 1)
    line_number = F.col("n_before") + F.zeroifnull("position") + 1
    return (
        _read_line_blocks(files_df)
        .select(
            "path",
            "n_before",
            "damage",
            F.posexplode_outer(lines).alias("position", "line"),
        )
        .select("path", line_number.alias("line_number"), "line", "damage")
    )


def count_lines(files_df: DataFrame) -> DataFrame:
    """Count the lines in each file, returning ``(path, n_lines, damage)``.

    Lines end at CRLF, LF or CR. The count is null for corrupt files.
    """

    def count_file_lines(file: dict) -> Iterator[dict]:
        with _open(file) as stream:
            try:
                blocks = warc.iter_line_blocks(warc.iter_unverified_chunks(stream))
                yield file | {"n_lines": sum(map(warc.count_lines, blocks))}
            except warc.CorruptArchiveError as error:
                yield file | {"damage": str(error)}

    counts_df = _read_files(files_df, count_file_lines, "n_lines bigint, damage string")
    return counts_df.select("path", "n_lines", "damage")


def _read_line_blocks(files_df: DataFrame) -> DataFrame:
    def decompress_blocks(file: dict) -> Iterator[dict]:
        line_offset = 0
        with _open(file) as stream:
            try:
                for block in warc.iter_line_blocks(warc.iter_gzip_members(stream)):
                    yield file | {"n_before": line_offset, "payload": block}
                    line_offset += warc.count_lines(block)
            except warc.CorruptArchiveError as error:
                yield file | {"n_before": line_offset, "damage": str(error)}

    return _read_files(
        files_df, decompress_blocks, "n_before bigint, payload binary, damage string"
    )


def _parse_single_record(compressed: bytes) -> dict:
    try:
        (headers, payload), *extra_records = warc.records(io.BytesIO(compressed))
    except warc.CorruptArchiveError:
        return {}
    if extra_records:
        return {}
    return {
        "rec_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "payload": payload,
    }


def _open(file: dict, buffered: bool = True) -> BinaryIO:
    """Open a file and pop ``content`` or ``root`` from ``file``, leaving passthrough columns."""
    if "content" in file:
        return pa.BufferReader(file.pop("content"))
    file_system, base_path = get_arrow_filesystem(file.pop("root"))
    full_path = f"{base_path}/{file['path']}"
    if buffered:
        return file_system.open_input_stream(
            full_path, compression=None, buffer_size=BATCH_BYTES
        )
    return file_system.open_input_file(full_path)


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing evenly, since its tiny rows make Spark underestimate the work."""
    if "content" in files_df.columns:
        return files_df
    return files_df.repartition(
        4 * files_df.sparkSession.sparkContext.defaultParallelism
    )


def _read_files(
    files_df: DataFrame,
    read_file: Callable[[dict], Iterable[dict]],
    added_columns_ddl: str,
) -> DataFrame:
    passthrough_fields = [
        field for field in files_df.schema if field.name not in _FILE_COLUMNS
    ]
    schema = StructType(
        passthrough_fields + StructType.fromDDL(added_columns_ddl).fields
    )
    return _flat_map(_repartition_files(files_df), read_file, schema)


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Flat-map rows one at a time, keeping Arrow batch size bounded regardless of file size."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row_index in range(batch.num_rows):
                for row in func(batch.slice(row_index, 1).to_pylist()[0]):
                    buffer.append(row)
                    buffered_bytes += len(row.get("payload", b""))
                    if len(buffer) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)
