"""Extract archives into record tables so that downstream jobs need not decompress them again."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.text import decode_text
from crawlgauge.plans.datasets import WAT_RECORDS, WET_RECORDS
from crawlgauge.plans.study import Study
from crawlgauge.session import run_concurrently
from crawlgauge.sources.archives import read_records
from crawlgauge.sources.tables import collect_small
from crawlgauge.sources.workspace import cached, materialize


def unpack_archives(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extract WET and WAT archive records into tables partitioned by crawl.

    Other jobs can then use the output directory as their ``records_dir``. The partitions of every
    crawl with at least one archive are overwritten, even if no records are extracted. Corrupt files
    are reported, and records read before the corruption are kept. Returns file and record counts
    per crawl and kind.
    """
    study = Study(spark, data_dir, **options)
    files = study.tables.archives(study.crawls)
    crawl_rows = collect_small(
        files.select("crawl").distinct(), "the list of packed crawls"
    )
    crawls = study.crawls or [row.crawl for row in crawl_rows]
    wet_counts, wat_counts = run_concurrently(
        spark,
        *(
            partial(_unpack_records, study, files, crawls, kind)
            for kind in ("wet", "wat")
        ),
    )
    return wet_counts.unionByName(wat_counts)


def _unpack_records(
    study: Study, files: DataFrame, crawls: Sequence[str], kind: str
) -> DataFrame:
    records = read_records(
        files.filter(F.col("path").endswith(f".{kind}.gz")), with_headers=True
    )
    records = records.withColumn(
        "warc_date", F.try_to_timestamp(F.col("headers")["warc-date"])
    )
    if kind == "wat":
        # Invalid UTF-8 is invalid JSON; replacing it with an empty string keeps it unparseable.
        records = records.withColumn("payload", decode_text(F.col("payload"))).fillna(
            "", "payload"
        )
    is_corrupt = F.col("damage").isNotNull()
    with cached(records.drop("headers")) as records:
        table = WET_RECORDS if kind == "wet" else WAT_RECORDS
        study.store.replace(table, records.filter(~is_corrupt), crawls)
        study.store.report_table(
            f"damaged_{kind}_files", records.select("path", "damage").dropna()
        )
        counts = records.groupBy("crawl", F.lit(kind).alias("kind")).agg(
            F.count_if(F.col("ordinal") == 0).alias("n_files"),
            F.count_if(is_corrupt).alias("n_damaged"),
            F.count_if(~is_corrupt).alias("n_records"),
        )
        return materialize(counts)
