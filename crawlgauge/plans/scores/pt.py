"""The PT score, which combines importance (PageRank) and relevance (term frequency)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.operators import scoring
from crawlgauge.operators.ordering import top_k
from crawlgauge.operators.scoring import FREQUENCY_BOUNDS, RANK_BOUNDS, Bounds
from crawlgauge.operators.skew import deduplicate_with_counts, repeat_rows
from crawlgauge.plans.datasets import PT_SCORE, RANKED_VERTICES, WORD_FREQUENCY
from crawlgauge.plans.links.ranking import compute_page_ranks, publish_ranks
from crawlgauge.plans.study import Study
from crawlgauge.plans.text.frequency import publish_frequencies
from crawlgauge.session import run_concurrently
from crawlgauge.sources.results import ResultStore
from crawlgauge.sources.workspace import materialize


def pt_score(
    spark: SparkSession,
    data_dir: str,
    *,
    rank_bounds: Bounds = RANK_BOUNDS,
    frequency_bounds: Bounds = FREQUENCY_BOUNDS,
    **options,
) -> DataFrame:
    """Write page frequencies and ranks, then compute and write the combined PT score."""
    study = Study(spark, data_dir, **options).keep_pages()
    run_concurrently(
        spark, lambda: publish_frequencies(study), lambda: publish_ranks(study)
    )
    return stored_pt_score(
        spark,
        study.output_dir,
        crawls=study.crawls,
        rank_bounds=rank_bounds,
        frequency_bounds=frequency_bounds,
    )


def stored_pt_score(
    spark: SparkSession,
    result_dir: str,
    *,
    crawls: Sequence[str] | None = None,
    rank_bounds: Bounds = RANK_BOUNDS,
    frequency_bounds: Bounds = FREQUENCY_BOUNDS,
) -> DataFrame:
    """Score pages with both a frequency and a rank in ``result_dir`` and write the scores there."""
    store = ResultStore(spark, result_dir)
    frequencies = deduplicate_with_counts(store.read(WORD_FREQUENCY, crawls))
    pages = scoring.with_ranks(frequencies, store.read(RANKED_VERTICES, crawls))
    score = scoring.combined_score(rank_bounds, frequency_bounds)
    store.replace(PT_SCORE, repeat_rows(pages.withColumn("pt_score", score)), crawls)
    return store.read(PT_SCORE, crawls)


def top_pages_by_pt_score(
    spark: SparkSession, data_dir: str, *, k: int = 100, **options
) -> DataFrame:
    """Return the top ``k`` topic pages per crawl by PT score."""
    pages = _get_ranked_pages(Study(spark, data_dir, **options).keep_pages())
    scored = pages.withColumn("pt_score", scoring.combined_score())
    top_pages = top_k(scored, ["crawl"], [F.desc("pt_score"), "url"], k)
    return top_pages.select(
        "crawl", "url", "position", "pt_score", "pagerank", "word_frequency"
    )


def pt_score_observed_bounds(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Score pages with per-crawl min-max scaling, so rank and relevance have equal weight."""
    pages = _get_ranked_pages(Study(spark, data_dir, **options).keep_pages())
    return scoring.score_within_observed_bounds(materialize(pages))


def _get_ranked_pages(study: Study) -> DataFrame:
    return scoring.with_ranks(
        scoring.max_frequency_per_url(study.frequencies()), compute_page_ranks(study)
    )
