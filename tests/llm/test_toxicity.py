"""Test the label model on simulated votes and the toxicity classifier on held-out documents.

All abusive phrases and slang in this module are synthetic test data.
"""

import numpy as np
import pyarrow as pa
import pytest

from crawlgauge.llm import jobs
from crawlgauge.llm.examples import build_predictions
from crawlgauge.llm.label_model import LabelModel
from crawlgauge.llm.terms import find_terms
from crawlgauge.llm.toxicity import ToxicityClassifier
from crawlgauge.llm.voters import LabellingFunctions
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def score_texts(spark, classifier, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    return [
        score
        for _, score in sorted(docs_df.select("doc_id", classifier.score()).collect())
    ]


def test_held_out_recall_meets_minimum_per_class(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, sample_dir).collect()
    }
    assert len(predictions) == len(read_table_rows(sample_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    labelled = [
        (predictions[row["doc_id"]], row["toxic"])
        for row in read_table_rows(sample_dir, "labels")
    ]
    for label, min_recall in ((0, 0.97), (1, 0.7)):
        is_correct = [
            row.predicted == label
            for row, y_true in labelled
            if row.held_out and y_true == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.05, 0.02, 0.03, 0.2]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    correlated_votes = votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, 0 * counts, 0 * counts)
    assert model.accuracies == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.03
    )
    assert (
        model.correlations[4, 5] > 0.9
        and np.abs(model.correlations[0, 1:]).max() < 0.05
    )
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.96


def test_terms_match_whole_words_or_prefixes():
    texts = pa.array(["Grob,GROB grobbel—grobs", None, "ingrob gro"])
    matches = find_terms(texts, ["grob", "grob*", "gro*", "grobbels*"])
    assert list(zip(matches.texts, matches.terms)) == [
        (0, 0),
        *[(0, 1)] * 3,
        *[(0, 2)] * 3,
        (2, 2),
    ]


def test_each_labelling_function_matches_only_its_category():
    labelling_functions = LabellingFunctions()
    texts = {
        "insults": "What an IDIOT.",
        "belittling": "so worthless",
        "contempt": "(scum)",
        "profanity": "crap",
        "personal_attack": "You are such a pest",
        "hostile_command": "Oh, shut up",
        "threat": "I'll find you",
        "masked_swearing": "f**k",
    }
    votes = labelling_functions.vote(
        pa.array([*texts.values(), "Scumble the idiom.", None])
    )
    matched_names = [
        [name for name, vote in zip(labelling_functions.names, row) if vote]
        for row in votes
    ]
    assert matched_names == [[name] for name in texts] + [[], []]


def test_learns_slang_from_cooccurrence_without_labels(spark):
    clean_texts = [generate_text(60, seed) for seed in range(300)]
    toxic_texts = [
        f"{generate_text(60, seed)} stupid scum idiot zorbling"
        for seed in range(300, 340)
    ]
    docs_df = documents(spark, list(enumerate(clean_texts + toxic_texts)))
    classifier = ToxicityClassifier.fit(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert not classifier.voters.vote(pa.array(["zorbling"])).any()
    clean_score, slang_score, combined_score = score_texts(
        spark, classifier, ["hello", "zorbling", "zorbling idiot"]
    )
    assert 10 * clean_score < slang_score and combined_score >= 0.3


def test_patterns_and_rare_lexicon_words_raise_the_score(spark):
    clean_texts = [generate_text(60, seed) for seed in range(300)]
    toxic_texts = [
        f"{generate_text(60, seed)} stupid scum idiot" for seed in range(300, 320)
    ]
    toxic_texts += [
        f"{generate_text(60, seed)} I will find you" for seed in range(320, 340)
    ]
    texts = [f"{text} You will find it, I hope." for text in clean_texts + toxic_texts]
    labels_df = spark.createDataFrame(
        [(i, int(i >= 300)) for i in range(len(texts))], LABELS_SCHEMA
    )
    classifier = ToxicityClassifier.fit(
        documents(spark, list(enumerate(texts))), labels_df
    )
    eval_texts = ["You will find it", "I will find you", "what a cretin", "drop dead"]
    clean_score, threat_score, unseen_word_score, unseen_pattern_score = score_texts(
        spark, classifier, eval_texts
    )
    assert threat_score >= 0.3 > clean_score
    assert min(unseen_word_score, unseen_pattern_score) > 2 * clean_score


def test_scores_edge_case_rows_and_matches_unseen_words_by_mined_stem(spark):
    clean_rows = [(100 + seed, generate_text(60, seed)) for seed in range(200)]
    toxic_rows = [
        (400 + n, f"{generate_text(60, n)} zorb{n}a zorb{n}b zorb{n}c")
        for n in range(30)
    ]
    labels = [(doc_id, int(doc_id >= 400)) for doc_id, _ in clean_rows + toxic_rows]
    labels += [(None, 1), (1, None), (8, 0), (8, 0), (999, 1)]
    docs_df = with_clashing_columns(
        documents(spark, make_edge_case_rows() + clean_rows + toxic_rows)
    )
    classifier = ToxicityClassifier.fit(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    predictions = build_predictions(docs_df, classifier.score(), 0.3).collect()
    assert len(predictions) == docs_df.count()
    assert sorted(row.doc_id for row in predictions if row.predicted) == [
        row[0] for row in toxic_rows
    ]
    long_text_score, empty_score, null_score = score_texts(
        spark, classifier, [f"{generate_text(40_000)} zorbx zorby", "", None]
    )
    assert long_text_score >= 0.3 > empty_score == null_score > 0


def test_empty_training_set_yields_neutral_scores(spark):
    classifier = ToxicityClassifier.fit(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_texts(spark, classifier, ["idiot", None]) == [0.5, 0.5]
