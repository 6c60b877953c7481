"""Topic page profiles and their per-host aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.urls import url_host
from crawlgauge.operators.emotions import is_negative
from crawlgauge.operators.scoring import combined_score, with_ranks
from crawlgauge.operators.selection import CAPTURE_KEY, select_earliest_pages
from crawlgauge.plans.datasets import PAGE_PROFILE
from crawlgauge.plans.emotions.labelling import build_emotion_step
from crawlgauge.plans.keywords.extraction import get_page_features
from crawlgauge.plans.links.ranking import compute_page_ranks
from crawlgauge.plans.study import Study


def page_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write each topic URL's relevance, rank, score, keyword and emotion (null if missing)."""
    study = Study(spark, data_dir, **options).keep_pages()
    profiles = _build_page_profiles(
        study, get_page_features(study, build_emotion_step(study)), "keywords"
    )
    return study.publish(
        PAGE_PROFILE, profiles.withColumn("keywords", F.lower("keywords"))
    )


def host_scorecard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate topic coverage, ranking metrics and the share of negative pages per host."""
    study = Study(spark, data_dir, **options).keep_pages()
    profiles = _build_page_profiles(
        study, study.texts(build_emotion_step(study), word_frequency=study.frequency)
    )
    return (
        profiles.groupBy(url_host(F.col("url")).alias("host"))
        .agg(
            F.count("*").alias("n_pages"),
            F.count_distinct("crawl").alias("n_crawls"),
            F.avg("word_frequency").alias("mean_frequency"),
            F.avg("pagerank").alias("mean_pagerank"),
            F.max("pt_score").alias("best_pt_score"),
            F.avg(is_negative(F.col("emotion")).cast("int")).alias("negative_share"),
        )
        .filter(F.col("host").isNotNull())
    )


def _build_page_profiles(
    study: Study, texts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one row per crawl and URL, using features from the earliest capture that has text."""
    n_captures = F.count_distinct(*CAPTURE_KEY).alias("n_captures")
    urls = study.rows.groupBy("crawl", "url").agg(n_captures)
    features = select_earliest_pages(texts, "word_frequency", "emotion", *extra_columns)
    ranked = with_ranks(
        urls.join(features, ["crawl", "url"], "left"), compute_page_ranks(study), "left"
    )
    return ranked.withColumn("pt_score", combined_score())
