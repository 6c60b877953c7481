"""Enrich pages with their text, metadata or original response.

``pages`` are rows of :func:`crawlgauge.operators.selection.distinct_pages`, and ``records`` have
``path, ordinal, target_uri, payload``. Records are measured or parsed map-side, so only the results
are shuffled. A fetch then keeps every page and adds the ``path`` it looked up and a
``drop_reason``, which is null on success.

Both sides are deduplicated to one row per file and URL before the join, so neither duplicates nor a
URL that dominates a file can cause join key skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.text import decode_text
from crawlgauge.functions.urls import sibling_path
from crawlgauge.functions.wat import parse_wat
from crawlgauge.operators.skew import make_bloom_prefilter, lookup, with_bloom_flag
from crawlgauge.sources.archives import parse_slice_bytes, read_slices
from crawlgauge.sources.workspace import materialize

NO_FILE = "no_file"
DAMAGED_FILE = "damaged_file"
NO_RECORD = "no_record"
BAD_ENCODING = "bad_encoding"
INVALID_JSON = "invalid_json"
INCOMPLETE_ENVELOPE = "incomplete_envelope"
NO_RESPONSE = "no_response"

# Approximate maximum number of byte ranges that a task reads from a file in one batch.
SLICES_PER_READ = 20_000
MAX_BROADCAST_BYTES = 64 << 20
FILE_BLOCK_BYTES = 64 << 10

# Adds columns derived from the nullable ``text`` column. Must preserve every row.
TextStep = Callable[[DataFrame], DataFrame]

# Prunes data that a job doesn't need from the nullable ``wat`` column. Must preserve every row.
MetadataStep = Callable[[DataFrame], DataFrame]

_RECORD_KEY = ("path", "url", "ordinal")


def prefilter_text_records(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop nearly all WET records not in ``pages``, without a shuffle."""
    wet_file = sibling_path(F.col("warc_filename"), "wet").alias("path")
    keys = pages.select(wet_file, F.col("url").alias("target_uri"))
    flagged = with_bloom_flag(records, keys, "_asked")
    is_damaged = (
        F.col("damage").isNotNull() if "damage" in records.columns else F.lit(False)
    )
    return flagged.filter(F.col("_asked") | is_damaged).drop("_asked")


def measure_texts(
    records: DataFrame, *steps: TextStep, **measures: Column
) -> DataFrame:
    """Decode each record's ``text``, replacing it with any ``measures`` and ``steps`` output."""
    texts = _decode_records(records).withColumns(
        {"_decodes": F.col("text").isNotNull(), **measures}
    )
    for step in steps:
        texts = step(texts)
    return texts.drop("text") if steps or measures else texts


def fetch_text(pages: DataFrame, measured: DataFrame) -> DataFrame:
    """Join each page to the first :func:`measure_texts` row for its URL in its WET file."""
    value_cols = measured.drop(*_RECORD_KEY).columns
    first_records = measured.groupBy("path", "url").agg(
        *(F.min_by(name, "ordinal").alias(name) for name in value_cols)
    )
    is_decoded = F.col("_decodes")
    reason = F.when(is_decoded.isNull(), NO_RECORD).when(~is_decoded, BAD_ENCODING)
    return (
        _join_first_records(pages, first_records, "wet")
        .withColumn("drop_reason", reason)
        .drop("_decodes")
    )


def parse_metadata(records: DataFrame) -> DataFrame:
    """Replace each WAT record's payload with a ``wat`` struct of its parsed fields."""
    return (
        _decode_records(records)
        .withColumn("wat", parse_wat(F.col("text")))
        .drop("text")
    )


def fetch_metadata(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add the :func:`parse_metadata` fields of each page's response record in its WAT file.

    Other record types, such as requests, are skipped. An unparseable record is not skipped, since
    it may be the response, so the page is marked as dropped.
    """
    wat = F.col("wat")
    may_be_response = wat["warc_type"].isNull() | (wat["warc_type"] == "response")
    first_records = (
        parsed.withColumn("ordinal", F.when(may_be_response, F.col("ordinal")))
        .groupBy("path", "url")
        .agg(
            F.min_by("wat", "ordinal").alias("wat"),
            F.count("ordinal").alias("_candidates"),
        )
    )
    reason = (
        F.when(F.col("_candidates").isNull(), NO_RECORD)
        .when(F.col("_candidates") == 0, NO_RESPONSE)
        .when(wat.isNull(), INVALID_JSON)
        .when(wat["warc_type"].isNull() | wat["src"].isNull(), INCOMPLETE_ENVELOPE)
    )
    fetched = _join_first_records(pages, first_records, "wat")
    return fetched.select(*pages.columns, "path", "wat.*", reason.alias("drop_reason"))


def extract_response_metadata(records: DataFrame) -> DataFrame:
    """Return ``crawl`` and the parsed fields of every WAT record that describes a response."""
    parsed = records.select(
        "crawl", F.inline(F.array(parse_wat(decode_text(F.col("payload")))))
    )
    return parsed.filter((F.col("warc_type") == "response") & F.col("src").isNotNull())


def kept(fetched: DataFrame) -> DataFrame:
    """Return the pages that were fetched successfully."""
    return fetched.filter(F.col("drop_reason").isNull()).drop("path", "drop_reason")


def with_file_failure_reasons(fetched: DataFrame, files: DataFrame) -> DataFrame:
    """Distinguish missing or damaged files from missing records, using each file's ``damage``."""
    reason = F.col("drop_reason")
    refined_reason = (
        F.when((reason == NO_RECORD) & F.col("_at_hand").isNull(), NO_FILE)
        .when((reason == NO_RECORD) & F.col("damage").isNotNull(), DAMAGED_FILE)
        .otherwise(reason)
    )
    joined = lookup(
        fetched, files.withColumn("_at_hand", F.lit(True)), ["path"], "left"
    )
    return joined.withColumn("drop_reason", refined_reason).drop("_at_hand", "damage")


def find_unusable_files(requested: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``(path, problem)`` for the ``requested`` paths whose file is missing or damaged."""
    available = files.withColumn("_at_hand", F.lit(True))
    problem = F.when(F.col("_at_hand"), F.col("damage")).otherwise("missing")
    joined = requested.select("path").distinct().join(available, "path", "left")
    return joined.select("path", problem.alias("problem")).dropna()


def fetch_responses(index_rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Read the captures in ``index_rows`` by byte range from the WARC files that are available.

    Returns one ``warc_filename, warc_record_offset, url, found, payload`` row per capture.
    ``found`` means the range is exactly the response for that URL; otherwise ``payload`` is null.
    """
    slices = materialize(
        index_rows.select(
            F.col("warc_filename").alias("path"),
            F.col("warc_record_offset").alias("offset"),
            F.col("warc_record_length").alias("length"),
            "url",
        )
        .join(archives.select("path"), "path", "left_semi")
        .distinct()
    )
    # Packed files are much larger than the range requests, so never shuffle whole files.
    size_bytes = (
        slices.agg(F.sum(F.octet_length("path") + F.octet_length("url"))).first()[0]
        or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        records = read_slices(
            archives.join(F.broadcast(_group_range_reads(slices)), "path")
        )
    elif "content" in archives.columns:
        records = parse_slice_bytes(_extract_byte_ranges(slices, archives))
    else:
        records = read_slices(archives.join(_group_range_reads(slices), "path"))
    found = F.col("rec_type").eqNullSafe("response") & F.col("target_uri").eqNullSafe(
        F.col("url")
    )
    return records.select(
        F.col("path").alias("warc_filename"),
        F.col("offset").alias("warc_record_offset"),
        "url",
        found.alias("found"),
        F.when(found, F.col("payload")).alias("payload"),
    )


def _group_range_reads(slices: DataFrame) -> DataFrame:
    files = slices.groupBy("path").agg(
        F.ceil(F.count("*") / SLICES_PER_READ).alias("n_reads")
    )
    return (
        lookup(slices, files, ["path"])
        .groupBy("path", F.pmod(F.xxhash64("offset"), "n_reads"))
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "length", "url"))).alias(
                "slices"
            )
        )
        .select("path", "slices")
    )


def _extract_byte_ranges(slices: DataFrame, archives: DataFrame) -> DataFrame:
    """Add each slice's ``bytes``, or null. Unneeded blocks are filtered out before the shuffle."""

    def get_block_ids(start: Column, end: Column) -> Column:
        first, last = (F.floor(pos / FILE_BLOCK_BYTES) for pos in (start, end - 1))
        return F.when((start >= 0) & (start < end), F.sequence(first, last))

    def slice_bytes(column: str, start: Column, end: Column) -> Column:
        return F.substring(column, (start + 1).cast("int"), (end - start).cast("int"))

    def extract_block(block_id: Column) -> Column:
        data = slice_bytes(
            "content", block_id * FILE_BLOCK_BYTES, (block_id + 1) * FILE_BLOCK_BYTES
        )
        return F.struct(block_id.alias("block"), data.alias("data"))

    offset = F.col("offset").cast("long")
    length = F.col("length")
    requests = slices.withColumn(
        "block", F.explode_outer(get_block_ids(offset, offset + length))
    )
    all_blocks = F.transform(
        get_block_ids(F.lit(0), F.octet_length("content")), extract_block
    )
    blocks = (
        archives.transform(make_bloom_prefilter(slices.select("path")))
        .select("path", F.inline(all_blocks))
        .transform(make_bloom_prefilter(requests.select("path", "block")))
    )
    start = offset - F.col("block") * FILE_BLOCK_BYTES
    chunk = slice_bytes("data", F.greatest(start, F.lit(0)), start + length).alias(
        "piece"
    )
    chunks = F.sort_array(F.collect_list(F.struct("block", chunk)))["piece"]
    return (
        lookup(requests, blocks, ["path", "block"], "left")
        .groupBy(slices.columns)
        .agg(
            F.aggregate(chunks, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "bytes"
            )
        )
        .withColumn("bytes", F.when(F.octet_length("bytes") == length, F.col("bytes")))
    )


def _decode_records(records: DataFrame) -> DataFrame:
    text = decode_text(F.col("payload")).alias("text")
    damage_cols = ["damage"] if "damage" in records.columns else []
    return records.select(
        "path", F.col("target_uri").alias("url"), "ordinal", text, *damage_cols
    )


def _join_first_records(
    pages: DataFrame, first_records: DataFrame, kind: str
) -> DataFrame:
    # Force a sort-merge join: compressed files understate text size and could trigger a broadcast.
    pages_with_path = pages.withColumn(
        "path", sibling_path(F.col("warc_filename"), kind)
    )
    return pages_with_path.join(first_records.hint("merge"), ["path", "url"], "left")
