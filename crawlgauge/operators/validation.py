"""Row-level data quality checks for the crawl index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.common import string_array
from crawlgauge.operators.selection import CAPTURE_KEY
from crawlgauge.operators.skew import deduplicate_with_counts, with_bloom_flag

RULES = (
    "missing_host",
    "tld_mismatch",
    "bad_locator",
    "unlisted_crawl",
    "outside_crawl",
    "copy",
)


def find_invalid_rows(index: DataFrame, crawl_list: DataFrame) -> DataFrame:
    """Return distinct invalid rows with their violated ``rules`` and occurrence count ``n_rows``.

    Rules are evaluated during the scan and duplicates are detected by capture key, which avoids
    shuffling valid rows in full.
    """
    host = F.col("url_host_name")
    tld = F.col("url_host_tld")
    fetch_time = F.col("fetch_time")
    violations = {
        "missing_host": host.isNull() | tld.isNull(),
        "tld_mismatch": F.substring_index(host, ".", -1) != tld,
        "bad_locator": (F.col("warc_record_offset") < 0)
        | (F.col("warc_record_length") <= 0),
        "unlisted_crawl": F.col("started_at").isNull(),
        "outside_crawl": (fetch_time < F.col("started_at"))
        | (fetch_time >= F.col("ended_at")),
    }
    duplicate_keys = (
        deduplicate_with_counts(index.select(*CAPTURE_KEY))
        .filter(F.col("n_rows") > 1)
        .drop("n_rows")
    )
    candidates = (
        with_bloom_flag(index, duplicate_keys, "_copied")
        .join(F.broadcast(crawl_list), "crawl", "left")
        .filter(F.greatest("_copied", *violations.values()))
    )
    violations["copy"] = F.col("n_rows") > 1
    violated_rules = F.array_compact(
        F.array(*(F.when(violations[rule], rule) for rule in RULES))
    )
    return (
        deduplicate_with_counts(candidates)
        .filter(F.greatest(*violations.values()))
        .select(*index.columns, violated_rules.alias("rules"), "n_rows")
    )


def count_rule_violations(index: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Return violation counts as ``(crawl, rule, n_failed, n_rows)``.

    One row in each duplicate group is treated as the original and does not fail the ``copy`` rule.
    """
    n_originals = (F.col("rule") == "copy").cast("int")
    failure_counts = (
        invalid_rows.select("crawl", "n_rows", F.explode("rules").alias("rule"))
        .groupBy("crawl", "rule")
        .agg(F.sum(F.col("n_rows") - n_originals).alias("n_failed"))
    )
    return (
        index.groupBy("crawl")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("rule", F.explode(string_array(RULES)))
        .join(failure_counts, ["crawl", "rule"], "left")
        .select("crawl", "rule", F.zeroifnull("n_failed").alias("n_failed"), "n_rows")
    )
