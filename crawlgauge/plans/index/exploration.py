"""Jobs that explore and profile the index to help choose a topic's URL terms and domains."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlgauge.operators.selection import PAGE_KEY, record_locators
from crawlgauge.operators.validation import count_rule_violations, find_invalid_rows
from crawlgauge.plans.datasets import INDEX_QUARANTINE
from crawlgauge.plans.study import Study
from crawlgauge.sources.results import PREVIEW_ROWS
from crawlgauge.sources.tables import write_partitioned_index
from crawlgauge.topic import FETCHED_SUBSET, UK_DISEASE_NAMES, Topic


def explore_index(
    spark: SparkSession, data_dir: str, *, topic: Topic = UK_DISEASE_NAMES, **options
) -> DataFrame:
    """Find captures whose URL matches the topic, with their WARC, WET and WAT file paths.

    If ``index_dir`` is not set, the index is first written to the output directory, partitioned by
    ``crawl`` and ``subset``, for reuse by later jobs. Reports the match count and a preview.
    """
    study = Study(spark, data_dir, topic=topic, **options)
    if study.index_dir is None:
        index_dir = study.store.path("index")
        write_partitioned_index(study.tables.index, index_dir)
        study = replace(study, index_dir=index_dir)
    matches = record_locators(study.rows)
    # The sorted preview scans every match, so collect the count in the same pass.
    observation = Observation()
    observed = matches.observe(observation, F.count("*").alias("n_matches"))
    study.store.report(
        "index_preview", observed.orderBy("crawl", "url").limit(PREVIEW_ROWS)
    )
    study.store.report("index_matches", [observation.get])
    return matches


def validate_index(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count index violations per crawl and rule, and quarantine the invalid rows.

    Fails fast if an index column is missing or has the wrong type.
    """
    study = Study(spark, data_dir, **options)
    tables = study.tables
    tables.check("crawl_index")
    invalid_rows = find_invalid_rows(tables.index, tables.read("crawl_list"))
    return count_rule_violations(
        tables.index, study.publish(INDEX_QUARANTINE, invalid_rows)
    )


def sample_topic_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = 0,
    **options,
) -> DataFrame:
    """Return a deterministic sample of topic URLs, with all their captures, for trial runs."""
    return Study(spark, data_dir, sample=(fraction, seed), **options).rows.select(
        *PAGE_KEY
    )


def url_term_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: Topic = UK_DISEASE_NAMES,
    news_marker: str = "/news/",
    **options,
) -> DataFrame:
    """Count total and exclusive matches for each candidate URL term per crawl."""
    url = F.col("url")
    terms = list(dict.fromkeys(topic.url_terms))
    n_matched_terms = sum(url.contains(term).cast("int") for term in terms)
    term_stats = []
    for term in terms:
        matches_any_case = F.lower(url).contains(term.lower())
        term_stats.append(
            F.struct(
                F.lit(term).alias("term"),
                F.count_if(url.contains(term)).alias("n_rows"),
                F.count_if(url.contains(term) & (n_matched_terms == 1)).alias("n_only"),
                F.count_if(matches_any_case).alias("n_any_case"),
                F.count_if(matches_any_case & F.lower(url).contains(news_marker)).alias(
                    "n_news"
                ),
            )
        )
    pages = Study(spark, data_dir, **options).tables.index.filter(topic.in_domains())
    counts = pages.groupBy("crawl").agg(F.array(*term_stats).alias("figures"))
    return counts.select("crawl", F.inline("figures"))


def topic_share_by_tld(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the share of pages matching the topic's URL terms per crawl and top-level domain."""
    study = Study(spark, data_dir, **options)
    is_fetched_with_tld = (F.col("subset") == FETCHED_SUBSET) & F.col(
        "url_host_tld"
    ).isNotNull()
    return (
        study.tables.index.filter(is_fetched_with_tld)
        .groupBy("crawl", "url_host_tld")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(study.topic.matches_url(F.col("url"))).alias("n_topic"),
        )
        .withColumn("share", F.col("n_topic") / F.col("n_rows"))
    )
