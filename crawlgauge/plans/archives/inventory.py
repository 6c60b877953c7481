"""Jobs that inspect archive contents and list the archives a topic requires."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.urls import SIBLING_KINDS, sibling_path
from crawlgauge.operators.fetch import fetch_responses
from crawlgauge.plans.study import Study
from crawlgauge.sources.archives import count_lines, read_lines, read_records
from crawlgauge.sources.results import PREVIEW_ROWS
from crawlgauge.sources.workspace import materialize


def archive_records(
    spark: SparkSession, data_dir: str, *, details: bool = False, **options
) -> DataFrame:
    """List archive records, flagging the point at which a file is corrupt.

    If ``details`` is set, also include the ``headers``, ``payload`` and ``damage`` columns.
    """
    records = read_records(
        _get_selected_files(Study(spark, data_dir, **options)), with_headers=details
    )
    return records.select(
        "path",
        "ordinal",
        "rec_type",
        "target_uri",
        "content_type",
        *_payload_digest(),
        F.col("damage").isNotNull().alias("damaged"),
        *(["headers", "payload", "damage"] if details else []),
    )


def archive_lines(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read archives as raw text lines, including record headers, for exploration.

    Lines are numbered. A corrupt file ends with a row whose ``damage`` column describes the error.
    """
    return read_lines(_get_selected_files(Study(spark, data_dir, **options)))


def archive_line_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the raw lines in each archive.

    Reports unreadable files and a preview of the lines. Use :func:`archive_lines` to get all lines.
    """
    study = Study(spark, data_dir, **options)
    files = _get_selected_files(study)
    study.store.report("archive_preview", read_lines(files).limit(PREVIEW_ROWS))
    counts = materialize(count_lines(files))
    study.store.report_table(
        "unreadable_files", counts.select("path", "damage").dropna()
    )
    return counts.drop("damage")


def fetch_warc_responses(
    spark: SparkSession, data_dir: str, *, details: bool = False, **options
) -> DataFrame:
    """Fetch the original HTTP responses for the topic's domains from WARC files by byte offset.

    If ``details`` is set, also include each response's ``payload``.
    """
    study = Study(spark, data_dir, **options)
    captures = study.tables.index.filter(study.topic.in_domains())
    required_files = captures.select("crawl", F.col("warc_filename").alias("path"))
    responses = fetch_responses(
        captures, study.archives_around(required_files, ".warc.gz")
    )
    return responses.select(
        *responses.drop("payload").columns,
        *_payload_digest(),
        *(["payload"] if details else []),
    )


def archive_fetch_plan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the WET and WAT files the topic requires, and where each is available."""
    study = Study(spark, data_dir, **options)
    paths_by_kind = F.create_map(
        *(
            expr
            for kind in SIBLING_KINDS
            for expr in (F.lit(kind), sibling_path(F.col("warc_filename"), kind))
        )
    )
    required_files = (
        study.rows.select("url", F.explode(paths_by_kind).alias("kind", "path"))
        .groupBy("kind", "path")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("url").alias("n_urls"))
    )
    record_tables = (
        study.tables.read(f"{kind}_records").select(F.lit(kind).alias("kind"), "path")
        for kind in SIBLING_KINDS
    )
    extracted_files = reduce(DataFrame.unionByName, record_tables).distinct()
    archive_files = study.tables.archives().select(
        "path", F.lit("packed").alias("as_file")
    )
    location = F.coalesce("as_records", "as_file", F.lit("missing")).alias("location")
    return (
        required_files.join(
            extracted_files.withColumn("as_records", F.lit("records")),
            ["kind", "path"],
            "left",
        )
        .join(archive_files, "path", "left")
        .select("kind", "path", "n_rows", "n_urls", location)
    )


def _get_selected_files(study: Study) -> DataFrame:
    return study.tables.archives(study.crawls)


def _payload_digest() -> list[Column]:
    size = F.octet_length("payload").cast("long")
    return [size.alias("payload_bytes"), F.md5("payload").alias("payload_md5")]
