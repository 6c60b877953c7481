"""Keyword and key phrase extraction for topic pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.operators import keywords
from crawlgauge.operators.fetch import TextStep
from crawlgauge.operators.selection import PAGE_KEY
from crawlgauge.plans.datasets import KEYWORDS
from crawlgauge.plans.study import Study
from crawlgauge.sources.workspace import materialize

NO_CANDIDATE = "no_candidate"


def page_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 1,
    max_similarity: float = keywords.KEYWORD_SIMILARITY,
    **options,
) -> DataFrame:
    """Extract the top keyword for each topic page and write the results per crawl.

    Reports pages with no readable text or no candidate keyword. The ``keyword_words`` and
    ``keyword_window`` options enable phrases and a wider co-occurrence window. If ``k`` is greater
    than 1, each page gets one row per keyword, up to ``k``. Keywords whose similarity to a
    higher-ranked one exceeds ``max_similarity`` are skipped.
    """
    study = Study(spark, data_dir, **options)
    fetched = materialize(
        study.fetch_texts(build_keyword_step(study, k, max_similarity))
    )
    return publish_keywords(study, fetched)


def build_keyword_step(study: Study, k: int, max_similarity: float) -> TextStep:
    """Build a step that adds a ``keywords`` array column with up to ``k`` elements."""
    return lambda texts: texts.withColumn(
        "keywords", study.keyword_list(k, max_similarity)
    )


def publish_keywords(study: Study, fetched: DataFrame) -> DataFrame:
    """Write the keywords added by :func:`build_keyword_step` and report pages that have none."""
    drop_reason = F.coalesce(
        "drop_reason", F.when(F.size("keywords") == 0, NO_CANDIDATE)
    )
    flagged = fetched.withColumn("drop_reason", drop_reason)
    return study.publish_fetched(
        "page_keywords", KEYWORDS, flagged, keywords=F.explode("keywords")
    )


def get_page_features(study: Study, *extra_steps: TextStep) -> DataFrame:
    """Return the pages that have text, with ``word_frequency`` and nullable ``keywords``."""
    return study.texts(study.with_keyword, *extra_steps, word_frequency=study.frequency)


def keyword_term_stats(
    spark: SparkSession, data_dir: str, *, window: int = 1, **options
) -> DataFrame:
    """Compute the per-page term statistics used to score keywords.

    Words co-occur if they are at most ``window`` tokens apart.
    """
    study = Study(spark, data_dir, **options)
    return keywords.term_statistics(_get_page_texts(study), study.stop_words, window)


def page_keyword_scores(
    spark: SparkSession, data_dir: str, *, k: int = 5, window: int = 1, **options
) -> DataFrame:
    """Return the top ``k`` keywords per topic page with their scores (lower is better)."""
    study = Study(spark, data_dir, **options)
    return keywords.top_keywords(_get_page_texts(study), study.stop_words, k, window)


def page_key_phrases(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    max_words: int = 3,
    max_similarity: float = 0.6,
    window: int = 1,
    **options,
) -> DataFrame:
    """Return up to ``k`` multi-word key phrases per topic page, excluding near-duplicates."""
    study = Study(spark, data_dir, **options)
    texts = _get_page_texts(study)
    return keywords.top_phrases(
        texts, study.stop_words, k, max_words, max_similarity, window
    )


def _get_page_texts(study: Study) -> DataFrame:
    return study.texts().select(*PAGE_KEY, "text")
