"""Fetch topic page text and measure fetch coverage and URL filter accuracy."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.text import count_term_occurrences
from crawlgauge.operators import fetch
from crawlgauge.operators.selection import PAGE_KEY
from crawlgauge.operators.skew import weighted_count, repeat_rows
from crawlgauge.plans.study import Study
from crawlgauge.sources.workspace import materialize


def page_text(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fetch the extracted text for each topic row, skipping rows without readable text."""
    study = Study(spark, data_dir, **options).keep_pages()
    return repeat_rows(study.texts(), study.pages).select(*PAGE_KEY, "text")


def text_fetch_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count topic rows by fetch outcome per crawl, and write dropped pages with drop reasons."""
    study = Study(spark, data_dir, **options)
    fetched_df = study.fetch_texts(is_empty=F.col("text") == "")
    fetched_df = materialize(
        fetch.with_file_failure_reasons(fetched_df, study.wet.files)
    )
    study.publish_dropped("page_text", fetched_df)
    reason = F.col("drop_reason")
    return fetched_df.groupBy("crawl").agg(
        weighted_count().alias("n_rows"),
        weighted_count(reason == fetch.NO_FILE).alias("n_no_file"),
        weighted_count(reason.isin(fetch.NO_RECORD, fetch.DAMAGED_FILE)).alias(
            "n_no_record"
        ),
        weighted_count(reason == fetch.BAD_ENCODING).alias("n_bad_encoding"),
        weighted_count(F.col("is_empty")).alias("n_empty"),
        weighted_count(~F.col("is_empty")).alias("n_text"),
    )


def url_filter_accuracy(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the URL filter's precision and recall against pages whose text mentions the topic."""
    study = Study(spark, data_dir, **options)
    topic = study.topic
    baseline_study = replace(
        study, topic=replace(topic, url_terms=(), any_url_term=False)
    )
    pages_df = baseline_study.fetch_texts(
        relevant=count_term_occurrences(F.col("text"), topic.counted_terms) > 0
    )
    is_selected = topic.matches_url(F.col("url"))
    is_relevant = F.col("relevant")
    true_positives = weighted_count(is_selected & is_relevant)
    return (
        fetch.kept(pages_df)
        .groupBy("crawl")
        .agg(
            true_positives.alias("n_both"),
            weighted_count(is_selected & ~is_relevant).alias("n_url_only"),
            weighted_count(~is_selected & is_relevant).alias("n_text_only"),
            weighted_count(~is_selected & ~is_relevant).alias("n_neither"),
            F.try_divide(true_positives, weighted_count(is_selected)).alias(
                "url_precision"
            ),
            F.try_divide(true_positives, weighted_count(is_relevant)).alias(
                "url_recall"
            ),
        )
    )
