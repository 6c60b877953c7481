"""Jobs that evaluate and train emotion models on externally labelled examples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlgauge.functions.common import string_array
from crawlgauge.operators.annotations import (
    first_predictions,
    extract_labelled_examples,
)
from crawlgauge.operators.classifier import EmotionClassifier
from crawlgauge.operators.emotions import EMOTIONS, EmotionModel, LexiconVote
from crawlgauge.plans.datasets import PAGE_LABELS
from crawlgauge.plans.emotions.labelling import build_emotion_step
from crawlgauge.plans.study import Study
from crawlgauge.session import run_concurrently
from crawlgauge.sources.tables import create_values_df
from crawlgauge.sources.workspace import materialize

CLASSIFIER_FOLDER = "models/emotion_classifier"
NO_EMOTION = "none"


def flatten_predictions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flatten the nested annotations to one text and one label per item."""
    annotations = Study(spark, data_dir, **options).tables.read("emotion_annotations")
    return first_predictions(annotations).distinct()


def emotion_model_confusion(
    spark: SparkSession,
    data_dir: str,
    *,
    emotion_model: EmotionModel | None = None,
    **options
) -> DataFrame:
    """Compute the confusion matrix for an emotion model (``LexiconVote`` by default)."""
    tables = Study(spark, data_dir, **options).tables
    emotion_model = emotion_model or LexiconVote.from_table(
        tables.read("emotion_lexicon")
    )
    counts = (
        emotion_model.label(
            extract_labelled_examples(tables.read("emotion_annotations")), "text"
        )
        .groupBy("label", F.coalesce("emotion", F.lit(NO_EMOTION)).alias("predicted"))
        .agg(F.count("*").alias("n"))
    )
    labels = create_values_df(spark, "label", EMOTIONS)
    label_pairs = labels.withColumn(
        "predicted", F.explode(string_array([*EMOTIONS, NO_EMOTION]))
    )
    return (
        label_pairs.join(counts, ["label", "predicted"], "left")
        .fillna(0)
        .withColumn(
            "share", F.try_divide("n", F.sum("n").over(Window.partitionBy("label")))
        )
    )


def train_emotion_classifier(
    spark: SparkSession, data_dir: str, *, hold_out_every: int = 5, **options
) -> DataFrame:
    """Train and save an emotion classifier, and return its predictions on the holdout set.

    Examples whose ID is divisible by ``hold_out_every`` are held out. Reports the holdout accuracy
    and the directory of the saved model.
    """
    study = Study(spark, data_dir, **options)
    examples = _load_labelled_examples(study)
    is_holdout = F.pmod("annotation_id", F.lit(hold_out_every)) == 0
    classifier = EmotionClassifier.fit(examples.filter(~is_holdout))
    model_dir = study.store.new_version(CLASSIFIER_FOLDER)
    labelled = classifier.label(examples.filter(is_holdout), "text", abstain=False)
    predictions = labelled.select(
        "annotation_id", "label", F.col("emotion").alias("predicted")
    )
    holdout_predictions, _ = run_concurrently(
        spark, lambda: materialize(predictions), lambda: classifier.save(model_dir)
    )
    metrics = holdout_predictions.agg(
        F.count("*").alias("n_held_out"),
        F.avg((F.col("label") == F.col("predicted")).cast("int")).alias("accuracy"),
        F.lit(model_dir).alias("model_dir"),
    )
    study.store.report("classifier_accuracy", metrics)
    return holdout_predictions


def classify_pages_trained(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, **options
) -> DataFrame:
    """Label every topic page's summary with a saved classifier, and write the labels per crawl.

    If ``model_dir`` is not set, a classifier is first trained on all labelled examples and saved.
    """
    study = Study(spark, data_dir, **options)
    if model_dir is None:
        model_dir = study.store.new_version(CLASSIFIER_FOLDER)
        EmotionClassifier.fit(_load_labelled_examples(study)).save(model_dir)
    labelled = study.texts(
        build_emotion_step(study, emotion_model=EmotionClassifier.load(model_dir))
    )
    return study.publish(PAGE_LABELS, labelled)


def _load_labelled_examples(study: Study) -> DataFrame:
    return materialize(
        extract_labelled_examples(study.tables.read("emotion_annotations"))
    )
