"""Page selection from the crawl index."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.common import bind
from crawlgauge.functions.urls import sibling_path
from crawlgauge.sources.tables import collect_small
from crawlgauge.topic import FETCHED_SUBSET, Topic

# Key for a page's text and metadata, which are shared by all captures of a URL in the same file.
PAGE_KEY = ("crawl", "url", "warc_filename")

# Unique key of a capture. Index rows with the same key are duplicates.
CAPTURE_KEY = ("warc_filename", "warc_record_offset")


def topic_rows(index: DataFrame, topic: Topic) -> DataFrame:
    """Return the index rows matching a topic, including duplicates and repeated captures."""
    return index.filter(topic.selects())


def in_sample(url: Column, fraction: float = 0.1, seed: int = 0) -> Column:
    """Return whether a URL is in a deterministic sample of ``fraction`` of all URLs.

    Membership depends only on a hash of the seed and URL, so it is stable across crawls, tables,
    partitionings and retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), url))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") < fraction * 2**32


def distinct_pages(index: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate by page key, adding the index row count ``n_rows`` and the ``first_fetch`` time.

    Downstream steps process each page once and weight it by ``n_rows``, regardless of how many
    duplicates the index contains.
    """
    return index.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.min("fetch_time").alias("first_fetch"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def select_earliest_pages(pages: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the first-fetched page per crawl and URL, breaking ties by filename."""
    order = F.struct("first_fetch", "warc_filename")
    earliest = pages.groupBy("crawl", "url").agg(
        F.min_by(F.struct(*columns), order).alias("page")
    )
    return earliest.select("crawl", "url", "page.*")


def record_locators(index: DataFrame) -> DataFrame:
    """Return each capture's WARC record location and its WET (text) and WAT (metadata) paths."""
    return index.select(
        "crawl",
        "url_host_name",
        "url",
        "warc_filename",
        "warc_record_offset",
        "warc_record_length",
        "warc_segment",
        sibling_path(F.col("warc_filename"), "wet").alias("wet_path"),
        sibling_path(F.col("warc_filename"), "wat").alias("wat_path"),
    )


def read_topics(rules: DataFrame) -> dict[str, Topic]:
    """Collect a rules table into topics keyed by name. Null array elements are ignored."""
    array_cols = (F.array_compact(name) for name in ("tlds", "url_terms", "text_terms"))
    rows = collect_small(rules.select("topic", *array_cols), "topic_rules")
    return {name: Topic(*settings) for name, *settings in rows}


def rows_by_topic(index: DataFrame, topics: Mapping[str, Topic]) -> DataFrame:
    """Explode each index row into one row per matching ``topic``."""
    tlds = sorted({tld for topic in topics.values() for tld in topic.tlds})
    tld = F.col("url_host_tld")
    pages = index.filter((F.col("subset") == FETCHED_SUBSET) & tld.isin(tlds))
    return pages.withColumn("topic", F.explode(matching_topics(topics, tld)["topic"]))


def matching_topics(topics: Mapping[str, Topic], tld: Column | None = None) -> Column:
    """Return an array of the topic rules whose URL terms all appear in the ``url`` column.

    Each rule includes ``topic`` and ``text_terms``. If ``tld`` is given, the topic must also allow
    that top-level domain. All topics are matched in a single pass.
    """
    rules = [
        {
            "topic": name,
            "tlds": list(topic.tlds),
            "url_terms": [term.lower() for term in topic.url_terms],
            "text_terms": topic.counted_terms,
        }
        for name, topic in topics.items()
    ]
    rules_array = F.from_json(
        F.lit(json.dumps(rules)),
        "array<struct<topic: string, tlds: array<string>, url_terms: array<string>,"
        " text_terms: array<string>>>",
    )

    def matches(rule: Column, url: Column) -> Column:
        has_terms = F.forall(rule["url_terms"], lambda term: url.contains(term))
        return (
            has_terms
            if tld is None
            else F.array_contains(rule["tlds"], tld) & has_terms
        )

    return bind(
        F.lower("url"),
        lambda url: F.filter(rules_array, lambda rule: matches(rule, url)),
    )
