"""Jobs that summarise topic pages and label each summary with an emotion.

Jobs accept a ``summary_model`` and an ``emotion_model``. The defaults need no model weights: the
summary is the text's leading words, and the label is a vote based on the ``emotion_lexicon`` table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlgauge.functions.common import round_stable
from crawlgauge.functions.text import tokenize
from crawlgauge.operators import emotions
from crawlgauge.operators.emotions import EmotionModel, LexiconVote, is_negative
from crawlgauge.operators.fetch import TextStep
from crawlgauge.operators.ordering import change_since_previous_crawl
from crawlgauge.operators.skew import weighted_count, repeat_rows
from crawlgauge.operators.summaries import SUMMARY_LENGTH, SummaryModel, with_summary
from crawlgauge.plans.datasets import NEGATIVE_PAGES
from crawlgauge.plans.keywords.extraction import get_page_features
from crawlgauge.plans.study import Study
from crawlgauge.session import run_concurrently
from crawlgauge.sources.workspace import materialize
from crawlgauge.topic import UK_MISSPELT_VIRUS, Topic


def page_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    summary_model: SummaryModel | None = None,
    max_length: int = SUMMARY_LENGTH,
    **options,
) -> DataFrame:
    """Return a short text summary and its tokens for each topic row."""
    study = Study(spark, data_dir, **options)
    summaries = study.texts(
        lambda texts: with_summary(texts, summary_model, max_length)
    )
    return repeat_rows(summaries, study.pages).select(
        "crawl", "url", "summary", tokenize(F.col("summary")).alias("tokens")
    )


def page_emotions(
    spark: SparkSession,
    data_dir: str,
    *,
    summary_model: SummaryModel | None = None,
    emotion_model: EmotionModel | None = None,
    **options,
) -> DataFrame:
    """Label each topic row with its summary's emotion, including the model's supporting columns."""
    study = Study(spark, data_dir, **options)
    labelled = study.texts(build_emotion_step(study, summary_model, emotion_model))
    labelled = labelled.drop("warc_filename", "first_fetch", "summary")
    labelled = labelled.select("crawl", *labelled.drop("crawl").columns)
    negative_flag = F.coalesce(is_negative(F.col("emotion")), F.lit(False))
    return repeat_rows(labelled).withColumn("is_negative", negative_flag)


def emotion_report(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: Topic = UK_MISSPELT_VIRUS,
    summary_model: SummaryModel | None = None,
    emotion_model: EmotionModel | None = None,
    **options,
) -> DataFrame:
    """Count the six emotions per crawl, and write the negative pages with their summaries.

    Reports pages with no readable text.
    """
    study = Study(spark, data_dir, topic=topic, **options)
    labelled = _fetch_labelled_pages(study, summary_model, emotion_model)
    run_concurrently(
        spark,
        lambda: study.publish(
            NEGATIVE_PAGES, labelled.filter(is_negative(F.col("emotion")))
        ),
        lambda: study.report_fetch("emotion_report", labelled, study.wet),
    )
    return emotions.emotion_histogram(labelled, study.tables.crawl_rows)


def negative_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    summary_model: SummaryModel | None = None,
    emotion_model: EmotionModel | None = None,
    **options,
) -> DataFrame:
    """Return topic rows labelled with sadness, anger or fear, along with their summaries.

    Reports pages with no readable text.
    """
    study = Study(spark, data_dir, **options)
    labelled = _fetch_labelled_pages(study, summary_model, emotion_model)
    study.report_fetch("negative_pages", labelled, study.wet)
    negative_rows = repeat_rows(labelled.filter(is_negative(F.col("emotion"))))
    return negative_rows.select("crawl", "url", "summary", "emotion")


def emotion_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    summary_model: SummaryModel | None = None,
    emotion_model: EmotionModel | None = None,
    **options,
) -> DataFrame:
    """Compute the topic's emotion distribution per crawl and its change from the previous crawl."""
    study = Study(spark, data_dir, **options)
    labelled = study.texts(build_emotion_step(study, summary_model, emotion_model))
    return (
        emotions.emotion_histogram(labelled, study.tables.crawl_rows)
        .withColumn(
            "share", F.try_divide("n", F.sum("n").over(Window.partitionBy("crawl")))
        )
        .withColumn(
            "share_change",
            round_stable(change_since_previous_crawl("share", "emotion")),
        )
    )


def keyword_emotions(
    spark: SparkSession,
    data_dir: str,
    *,
    summary_model: SummaryModel | None = None,
    emotion_model: EmotionModel | None = None,
    **options,
) -> DataFrame:
    """Aggregate emotion labels by keyword across all crawls."""
    study = Study(spark, data_dir, **options)
    return (
        get_page_features(
            study, build_emotion_step(study, summary_model, emotion_model)
        )
        .dropna(subset=["keywords", "emotion"])
        .groupBy(F.lower("keywords").alias("keywords"))
        .agg(
            weighted_count().alias("n_pages"),
            (weighted_count(is_negative(F.col("emotion"))) / weighted_count()).alias(
                "negative_share"
            ),
            emotions.dominant_emotion(emotions.emotion_totals())["emotion"].alias(
                "top_emotion"
            ),
        )
    )


def build_emotion_step(
    study: Study,
    summary_model: SummaryModel | None = None,
    emotion_model: EmotionModel | None = None,
) -> TextStep:
    """Return a transform that adds each text's ``summary`` and that summary's ``emotion``."""
    emotion_model = emotion_model or LexiconVote.from_table(
        study.tables.read("emotion_lexicon")
    )
    return lambda texts: emotion_model.label(
        with_summary(texts, summary_model), "summary"
    )


def _fetch_labelled_pages(
    study: Study, summary_model: SummaryModel | None, emotion_model: EmotionModel | None
) -> DataFrame:
    """Return each page with its ``emotion`` or ``drop_reason``, and its ``summary`` if negative."""

    def keep_negative_summaries(labelled: DataFrame) -> DataFrame:
        emotion = F.when(F.col("text").isNotNull(), F.col("emotion"))
        summary = F.when(is_negative(emotion), F.col("summary"))
        return labelled.withColumns({"summary": summary, "emotion": emotion})

    emotion_step = build_emotion_step(study, summary_model, emotion_model)
    return materialize(study.fetch_texts(emotion_step, keep_negative_summaries))
