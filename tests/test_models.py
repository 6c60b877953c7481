"""Tests for the trained classifier on held-out briefs and for pluggable batch models."""

import numpy as np
import pytest

from crawlgauge.operators.classifier import EmotionClassifier
from crawlgauge.operators.emotions import EMOTIONS
from crawlgauge.operators.inference import BatchEmotionModel, BatchSummaryModel
from crawlgauge.plans.definitions import load_query
from crawlgauge.plans.emotions import labelling, training
from tests.compare import assert_rows_equal, read_report, run_sql


def test_classifier_labels_held_out_briefs_and_pages(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path)
    results = training.train_emotion_classifier(
        spark, sample_dir, output_dir=output_dir
    ).collect()
    briefs = run_sql(load_query("flatten_predictions"), sample_dir).to_pylist()
    examples = [(b["annotation_id"], b["prediction"]) for b in briefs if b["text"]]
    held_out = [
        (key, label) for key, label in examples if label in EMOTIONS and key % 5 == 0
    ]
    assert_rows_equal([row[:2] for row in results], held_out)
    accuracy = np.mean([row.label == row.predicted for row in results])
    assert accuracy >= 0.7
    (report,) = read_report(tmp_path, "classifier_accuracy")
    assert report["accuracy"] == pytest.approx(accuracy)

    model_dir = report["model_dir"]
    labelled = training.classify_pages_trained(
        spark, sample_dir, model_dir=model_dir
    ).collect()
    texts = run_sql(load_query("labelled_texts"), sample_dir).to_pylist()
    baseline = {
        (t["crawl"], t["url"], t["warc_filename"]): t for t in texts if t["on_topic"]
    }
    assert sorted(row[:3] for row in labelled) == sorted(baseline)
    for row in labelled:
        assert (
            (row.emotion is None)
            == (row.confidence is None)
            == (not baseline[row[:3]]["tokens"])
        )
    label_pairs = [(row.emotion, baseline[row[:3]]["emotion"]) for row in labelled]
    assert (
        np.mean([predicted == label for predicted, label in label_pairs if label])
        >= 0.4
    )


def test_classifier_fits_small_training_set(spark):
    examples = [
        ("Glad day", "joy"),
        ("glad", "joy"),
        ("dread day", "fear"),
        ("...", "joy"),
    ]
    train_df = spark.createDataFrame(examples, ["text", "label"])
    classifier = EmotionClassifier.fit(train_df)
    texts_df = spark.createDataFrame(
        [("GLAD",), ("unseen",), ("?",), (None,)], ["text"]
    )
    predictions = classifier.label(texts_df, "text").collect()
    assert [row.emotion for row in predictions] == ["joy", "joy", None, None]
    assert 0.5 < predictions[1].confidence < predictions[0].confidence < 1
    forced_predictions = classifier.label(texts_df, "text", abstain=False).collect()
    assert {row.emotion for row in forced_predictions} == {"joy"}
    with pytest.raises(ValueError, match="no labelled examples"):
        EmotionClassifier.fit(train_df.limit(0))


def test_classifier_does_not_truncate_large_vocabulary(spark):
    texts = [
        (" ".join(f"{label}{n}" for n in range(60_000)), label)
        for label in ("fear", "joy")
    ]
    classifier = EmotionClassifier.fit(
        spark.createDataFrame(texts, ["text", "label"]), 1 << 22
    )
    words = [
        (f"{label}{n}", label) for label in ("fear", "joy") for n in (0, 9999, 59_999)
    ]
    labelled_df = classifier.label(
        spark.createDataFrame(words, ["text", "label"]), "text"
    )
    assert_rows_equal(labelled_df.select("text", "emotion"), words)


def test_batch_models_override_defaults(spark, odd_dir):
    def load_summarizer():
        return lambda texts, limit: [text[-limit:] for text in texts]

    def load_classifier():
        return lambda texts: ["fear" if "glad" in text else None for text in texts]

    negative_df = labelling.negative_pages(
        spark,
        odd_dir,
        summary_model=BatchSummaryModel(load_summarizer, batch_size=2),
        emotion_model=BatchEmotionModel(load_classifier, batch_size=1),
    )
    short_summary = "\ufeffMASKS  glad GLAD\twow\r\n\u00a0covid "
    long_summary = "glad " * 40
    expected = [
        (short_summary, "fear"),
        (short_summary, "fear"),
        (long_summary, "fear"),
    ]
    assert_rows_equal(negative_df.select("summary", "emotion"), expected)
