"""Streaming emotion counts over annotated items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.common import utc_week_start
from crawlgauge.operators.annotations import first_predictions
from crawlgauge.operators.emotions import EMOTIONS, is_negative
from crawlgauge.plans.study import Study
from crawlgauge.sources.batch_table import BatchTable, sum_by
from crawlgauge.sources.workspace import cached
from crawlgauge.streaming.feed import Feed, deduplicate_stream


def follow_weekly_emotions(
    spark: SparkSession, data_dir: str, *, feed: Feed, **options
) -> DataFrame:
    """Count the six emotions per UTC week and append deduplicated negative items to a report."""
    study = Study(spark, data_dir, **options)
    job_dir = study.store.path("live/weekly_emotions")
    counts_table = BatchTable(
        spark,
        f"{job_dir}/tallies",
        "week_start date, emotion string, n bigint",
        sum_by("week_start", "emotion"),
    )
    negative_items_table = BatchTable(
        spark,
        f"{job_dir}/negative_items",
        "annotation_id bigint, emotion string, url string, text string",
    )
    is_negative_emotion = is_negative(F.col("emotion"))

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        with cached(batch_df) as items_df:
            counts_df = items_df.groupBy("week_start", "emotion").agg(
                F.count("*").alias("n")
            )
            counts_table.commit(batch_id, counts_df)
            negative_items_table.commit(
                batch_id, items_df.filter(is_negative_emotion).hint("rebalance")
            )

    labelled_df = (
        first_predictions(
            feed.read(study.tables, "emotion_annotations"), "annotated_at"
        )
        .withColumnRenamed("prediction", "emotion")
        .filter(F.col("emotion").isin(*EMOTIONS))
        .select(
            "annotation_id",
            "emotion",
            utc_week_start(F.col("annotated_at")).alias("week_start"),
            *(
                F.when(is_negative_emotion, F.col(name)).alias(name)
                for name in ("url", "text")
            ),
        )
    )
    feed.run(deduplicate_stream(labelled_df), job_dir, process_batch)
    return counts_table.read()
