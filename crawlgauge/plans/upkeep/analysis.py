"""Run the text analysis for all crawls, with per-crawl failure isolation."""

import logging
from collections.abc import Callable
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from crawlgauge.operators.importance import sum_by_keyword
from crawlgauge.operators.selection import select_earliest_pages
from crawlgauge.plans.datasets import (
    ANALYSIS_FREQUENCY,
    ANALYSIS_IMPORTANCE,
    ANALYSIS_KEYWORDS,
)
from crawlgauge.plans.keywords.extraction import get_page_features
from crawlgauge.plans.study import Study
from crawlgauge.session import run_concurrently
from crawlgauge.sources.workspace import materialize

logger = logging.getLogger(__name__)


def analyze_crawls(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write word frequencies, keywords and keyword importance per crawl, deduplicated by URL.

    A failed crawl doesn't stop the others. Reports each crawl's status and any error, returns the
    keyword importance for the successful crawls, and raises only if all crawls fail.
    """
    study = Study(spark, data_dir, **options)
    crawls = study.tables.studied_crawls
    errors = isolate_failures(
        crawls, lambda batch: _analyze(replace(study, crawls=batch))
    )
    statuses = [
        (
            {"crawl": crawl, "status": "failed", "error": str(errors[crawl])}
            if crawl in errors
            else {"crawl": crawl, "status": "succeeded"}
        )
        for crawl in crawls
    ]
    study.store.report("analysis_status", statuses)
    if errors and len(errors) == len(crawls):
        raise errors[crawls[0]]
    return study.store.read(
        ANALYSIS_IMPORTANCE, [crawl for crawl in crawls if crawl not in errors]
    )


def isolate_failures(
    crawls: list[str], run_batch: Callable[[list[str]], None]
) -> dict[str, Exception]:
    """Run all crawls as one batch, bisecting on failure, and return the errors keyed by crawl.

    A successful run takes a single pass over the data. Each failing crawl adds O(log n) retries.
    """
    try:
        run_batch(crawls)
        return {}
    except (PySparkException, Py4JJavaError, OSError) as error:
        if len(crawls) <= 1:
            logger.warning("the analysis of %s failed", crawls)
            return dict.fromkeys(crawls, error)
    mid = len(crawls) // 2
    return isolate_failures(crawls[:mid], run_batch) | isolate_failures(
        crawls[mid:], run_batch
    )


def _analyze(study: Study) -> None:
    pages_df = materialize(
        select_earliest_pages(get_page_features(study), "word_frequency", "keywords")
    )
    run_concurrently(
        study.spark,
        lambda: study.publish(ANALYSIS_FREQUENCY, pages_df),
        lambda: study.publish(ANALYSIS_KEYWORDS, pages_df.dropna(subset=["keywords"])),
        lambda: study.publish(ANALYSIS_IMPORTANCE, sum_by_keyword(pages_df)),
    )
