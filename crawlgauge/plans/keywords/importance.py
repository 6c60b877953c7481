"""Keyword importance per crawl: rankings, trends, word clouds and exports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.common import collect_map
from crawlgauge.operators import importance
from crawlgauge.operators.keywords import KEYWORD_SIMILARITY
from crawlgauge.operators.ordering import number_rows, top_k
from crawlgauge.operators.skew import deduplicate_with_counts, lookup
from crawlgauge.plans import datasets
from crawlgauge.plans.keywords.extraction import (
    get_page_features,
    build_keyword_step,
    publish_keywords,
)
from crawlgauge.plans.study import Study
from crawlgauge.plans.text.frequency import publish_frequencies
from crawlgauge.session import run_concurrently
from crawlgauge.sources.results import Dataset, ResultStore
from crawlgauge.sources.workspace import materialize

DEFAULT_CLOUD_WORDS = 200
DEFAULT_EXPORT_WORDS = 50
PHRASE_SETTINGS = {"keyword_words": 3, "keyword_window": 2}

# Maps each weighting scheme to whether it uses the pages' word frequency.
WEIGHTINGS = {"count": False, "relevance": True}


def keyword_importance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank each crawl's keywords by the total topic relevance of their pages."""
    weighted = _compute_weighted_keywords(Study(spark, data_dir, **options)).drop(
        "example_url"
    )
    return number_rows(weighted, ["crawl"], importance.by_importance())


def keyword_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank each crawl's keywords by their unweighted topic row count."""
    study = Study(spark, data_dir, **options)
    counts = importance.count_keywords(study.texts(study.with_keyword)).drop(
        "example_url"
    )
    return number_rows(counts, ["crawl"], [F.desc("importance"), "keywords"])


def keyword_pages(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Map each keyword to all of its page URLs, flagging one as the example."""
    pages = _materialize_page_features(Study(spark, data_dir, **options))
    urls = pages.select(
        "crawl", F.lower("keywords").alias("keywords"), "url"
    ).distinct()
    return (
        lookup(urls, importance.weight_keywords(pages, pages), ["crawl", "keywords"])
        .withColumn("is_example", F.col("url") == F.col("example_url"))
        .drop("example_url")
    )


def keyword_trends(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Identify keywords that appear, gain share, lose share or disappear between crawls."""
    study = Study(spark, data_dir, **options)
    weights = _compute_weighted_keywords(study).filter(
        F.col("crawl").isin(study.tables.studied_crawls)
    )
    return importance.share_changes(materialize(weights.drop("example_url")))


def cloud_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    max_words: int = DEFAULT_CLOUD_WORDS,
    weighted: bool = True,
    **options,
) -> DataFrame:
    """Write page keywords and frequencies, then compute word cloud weights per crawl.

    If ``weighted`` is false, every topic row counts as 1 regardless of its topic relevance.
    """
    study = Study(spark, data_dir, **options)
    _store_page_features(study)
    return stored_cloud_weights(
        spark,
        study.output_dir,
        crawls=study.crawls,
        max_words=max_words,
        weighted=weighted,
    )


def phrase_clouds(
    spark: SparkSession,
    data_dir: str,
    *,
    max_words: int = DEFAULT_CLOUD_WORDS,
    k: int = DEFAULT_EXPORT_WORDS,
    per_page: int = 1,
    max_similarity: float = KEYWORD_SIMILARITY,
    **options,
) -> DataFrame:
    """Write each page's top phrase, then build per-crawl clouds and exports for both weightings.

    By default, the phrase is the top result of ``page_key_phrases`` with up to three words and a
    window of 2. ``count`` weights it by topic row count and ``relevance`` by word frequency. Word
    clouds are limited to ``max_words`` phrases and exports to ``k``. Returns the word clouds.
    """
    options = PHRASE_SETTINGS | options
    options.setdefault("phrases_only", options["keyword_words"] > 1)
    study = Study(spark, data_dir, **options)
    _store_page_features(study, per_page, max_similarity)
    store, crawls = study.store, study.crawls

    def publish_outputs(weighting: str) -> DataFrame:
        weighted = WEIGHTINGS[weighting]
        weights = materialize(_load_keyword_importance(store, crawls, weighted))
        cloud, _ = run_concurrently(
            spark,
            lambda: _publish_cloud(store, crawls, weighted, weights, max_words),
            lambda: _publish_exports(store, crawls, weighted, weights, k),
        )
        return cloud.select(F.lit(weighting).alias("weighting"), "*")

    by_count, by_relevance = run_concurrently(
        spark, *(partial(publish_outputs, name) for name in WEIGHTINGS)
    )
    return by_count.unionByName(by_relevance)


def stored_cloud_weights(
    spark: SparkSession,
    result_dir: str,
    *,
    crawls: Sequence[str] | None = None,
    max_words: int = DEFAULT_CLOUD_WORDS,
    weighted: bool = True,
) -> DataFrame:
    """Compute per-crawl word cloud weights from the keywords and frequencies in ``result_dir``.

    Also writes one keyword-to-importance JSON map per crawl to that directory for rendering.
    """
    store = ResultStore(spark, result_dir)
    weights = _load_keyword_importance(store, crawls, weighted)
    return _publish_cloud(store, crawls, weighted, weights, max_words)


def export_top_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_EXPORT_WORDS,
    weighted: bool = True,
    **options,
) -> DataFrame:
    """Export each crawl's top ``k`` keywords with an example page, for use on a website.

    Writes page keywords and frequencies, then calls :func:`stored_top_keywords`.
    """
    study = Study(spark, data_dir, **options)
    _store_page_features(study)
    return stored_top_keywords(
        spark, study.output_dir, crawls=study.crawls, k=k, weighted=weighted
    )


def stored_top_keywords(
    spark: SparkSession,
    result_dir: str,
    *,
    crawls: Sequence[str] | None = None,
    k: int = DEFAULT_EXPORT_WORDS,
    weighted: bool = True,
) -> DataFrame:
    """Export each crawl's top ``k`` keywords from the results stored in ``result_dir``.

    Writes JSON Lines, CSV and a keyword-to-URL map, and returns the union of the JSON and CSV rows.
    If ``weighted`` is false, a keyword's value is its topic row count.
    """
    store = ResultStore(spark, result_dir)
    return _publish_exports(
        store, crawls, weighted, _load_keyword_importance(store, crawls, weighted), k
    )


def _store_page_features(
    study: Study, per_page: int = 1, max_similarity: float = KEYWORD_SIMILARITY
) -> None:
    keyword_step = build_keyword_step(study, per_page, max_similarity)
    fetched = materialize(
        study.fetch_texts(keyword_step, word_frequency=study.frequency)
    )
    run_concurrently(
        study.spark,
        lambda: publish_frequencies(study, fetched),
        lambda: publish_keywords(study, fetched),
    )


def _load_keyword_importance(
    store: ResultStore, crawls: Sequence[str] | None, weighted: bool
) -> DataFrame:
    keywords = store.read(datasets.KEYWORDS, crawls).withColumn("n_rows", F.lit(1))
    if weighted:
        frequencies = store.read(datasets.WORD_FREQUENCY, crawls).withColumn(
            "n_rows", F.lit(1)
        )
        return importance.weight_keywords(
            deduplicate_with_counts(keywords.drop("n_rows")), frequencies
        )
    counts = importance.count_keywords(keywords)
    return counts.withColumn("importance", F.col("importance").cast("double"))


def _publish_cloud(
    store: ResultStore,
    crawls: Sequence[str] | None,
    weighted: bool,
    weights: DataFrame,
    max_words: int,
) -> DataFrame:
    words = materialize(importance.word_cloud_weights(weights, max_words))
    weight_maps = words.groupBy("crawl").agg(
        collect_map("keywords", "importance").alias("weights")
    )
    store.replace(
        datasets.get_dataset_for_weighting(datasets.WORD_CLOUD_MAPS, weighted),
        weight_maps,
        crawls,
    )
    return words


def _publish_exports(
    store: ResultStore,
    crawls: Sequence[str] | None,
    weighted: bool,
    weights: DataFrame,
    k: int,
) -> DataFrame:
    top_keywords = top_k(weights, ["crawl"], importance.by_importance(), k)
    top_keywords = materialize(
        top_keywords.withColumnsRenamed(
            {"keywords": "name", "importance": "value", "example_url": "url"}
        )
    )
    url_maps = top_keywords.groupBy("crawl").agg(
        collect_map("name", "url").alias("urls")
    )

    def export(dataset: Dataset, df: DataFrame) -> DataFrame:
        dataset = datasets.get_dataset_for_weighting(dataset, weighted)
        store.replace(dataset, df, crawls)
        return store.read(dataset, crawls).select(
            F.lit(dataset.format).alias("format"), "*"
        )

    json_df, csv_df, _ = run_concurrently(
        store.spark,
        lambda: export(datasets.TOP_KEYWORDS_JSON, top_keywords),
        lambda: export(datasets.TOP_KEYWORDS_CSV, top_keywords),
        lambda: export(datasets.KEYWORD_URL_MAPS, url_maps),
    )
    return json_df.unionByName(csv_df)


def _materialize_page_features(study: Study) -> DataFrame:
    columns = ("crawl", "url", "n_rows", "keywords", "word_frequency")
    return materialize(get_page_features(study).select(*columns))


def _compute_weighted_keywords(study: Study) -> DataFrame:
    pages = _materialize_page_features(study)
    return importance.weight_keywords(pages, pages)
