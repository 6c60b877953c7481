"""Test word embeddings and the neural network in isolation, and the classifier on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from crawlgauge.llm import jobs, random_indexing
from crawlgauge.llm.arrays import Words
from crawlgauge.llm.examples import (
    sample_labelled_texts,
    build_predictions,
    training_labels,
)
from crawlgauge.llm.network import Network, fit_temperature, sigmoid
from crawlgauge.llm.quality_classifier import QualityClassifier
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_held_out_recall_meets_minimum_per_class(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in jobs.quality_scores(spark, sample_dir).collect()
    }
    assert len(predictions) == len(read_table_rows(sample_dir, "documents"))
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labelled = [
        (predictions[row["doc_id"]], row["quality"])
        for row in read_table_rows(sample_dir, "labels")
    ]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row, y_true in labelled
            if row.held_out and y_true == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_excludes_held_out_labels_and_limits_sample_size(spark):
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(-50, 50)], "doc_id long, good int"
    )
    expected = [
        (n, n % 2) for n in range(-50, 50) if zlib.crc32(str(n).encode()) % 4 != 2
    ]
    assert_rows_equal(training_labels(labels_df, "good"), expected)
    docs_df = documents(
        spark, [(n, f"{n} {i}") for n in range(-50, 50) for i in range(3)]
    )
    assert (
        sample_labelled_texts(docs_df, training_labels(labels_df, "good"), 10).count()
        == 10
    )


def test_embeddings_capture_shared_context_regardless_of_partitioning(spark):
    nouns, verbs = ([f"{prefix}{i}" for i in range(20)] for prefix in ("noun", "verb"))
    texts = [f"the{n} {noun} sleeps{n}" for noun in nouns for n in range(5)]
    texts += [f"we{n} {verb} fast{n}" for verb in verbs for n in range(5)]
    docs_df = documents(spark, list(enumerate(texts)))
    vectors = random_indexing.learn_vectors(docs_df.coalesce(1))
    assert np.array_equal(
        vectors, random_indexing.learn_vectors(docs_df.repartition(5))
    )
    slots = random_indexing._hash_to_slots(Words.split(pa.array(nouns + verbs)))[:, 0]
    similarities = vectors[slots] @ vectors[slots].T
    within_group_similarity = min(
        similarities[:10, 10:20].mean(), similarities[20:30, 30:].mean()
    )
    assert within_group_similarity > similarities[:20, 20:].mean() + 0.25


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    shape = (random_indexing.N_SLOTS, random_indexing.DIMENSIONS)
    vectors = np.random.default_rng(0).normal(size=shape)
    texts = pa.array([generate_text(100), None, "one"])
    unchunked = random_indexing.pool_embeddings(texts, vectors)
    monkeypatch.setattr(random_indexing, "WORDS_PER_STEP", 7)
    assert (
        np.allclose(unchunked, random_indexing.pool_embeddings(texts, vectors))
        and not unchunked[1].any()
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = Network.fit(features[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scoring_handles_edge_case_rows_and_labels(spark):
    good_rows = [(100 + n, generate_text(60, n)) for n in range(20)]
    bad_rows = [(200 + n, generate_text(60, n).replace(" ", "$$$ ")) for n in range(20)]
    docs_df = with_clashing_columns(
        documents(spark, make_edge_case_rows() + good_rows + bad_rows)
    )
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in good_rows[5:] + bad_rows[5:]]
    labels += [(None, 1), (1, None), (2, 0), (8, 1), (8, 1), (7, 5), (999, 0)]
    classifier = QualityClassifier.fit(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    predictions = build_predictions(docs_df, classifier.score(), 0.7).collect()
    assert len(predictions) == docs_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        len({round(row.score, 12) for row in predictions if row.doc_id in (2, 3, 4)})
        == 1
    )
    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.filter("doc_id BETWEEN 100 AND 300").select("doc_id", "text"),
        good_rows,
    )


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([(1, "a"), (2, "b")], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, rows, score):
    labels_df = spark.createDataFrame([(1, 1), (2, 1)], LABELS_SCHEMA)
    classifier = QualityClassifier.fit(documents(spark, rows), labels_df)
    scores_df = documents(spark, [(1, "a"), (3, None)]).select(classifier.score())
    assert_rows_equal(scores_df, [(score,), (score,)])
