"""Score the toxicity of documents with a classifier trained by weak supervision.

1. Hand-written labelling functions (voters) are extended with lexicons mined from labelled data.
2. The voters are applied to every document, and the label model estimates their accuracies and
   correlations from the vote pattern counts. Known labels anchor the estimates.
3. Its posteriors serve as soft labels for a sample of all documents, used to train a logistic
   regression over terms. This picks up terms that no voter covers but that co-occur with known
   ones. Every lexicon term and regex pattern is also a feature, however rare it is in the sample.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.llm.examples import MAX_EXAMPLES, sample_labelled_texts, usable_labels
from crawlgauge.llm.label_model import LabelModel
from crawlgauge.llm.network import minimise, sigmoid, smoothed_log_odds
from crawlgauge.llm.terms import find_terms, mine_predictive_terms
from crawlgauge.llm.voters import N_MINED_VOTERS, LabellingFunctions
from crawlgauge.operators.skew import lookup
from crawlgauge.sources.workspace import materialize_and_release

THRESHOLD = 0.3

# Minimum precision (mean label) for a term to be used by a voter, and as a classifier feature.
VOTER_PRECISION = 0.8
FEATURE_PRECISION = 0.6

WEIGHT_PENALTY = 0.05
N_STEPS = 600


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression weights (terms, then patterns), with the voters and label model used."""

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: LabellingFunctions
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        voters: LabellingFunctions = LabellingFunctions(),
        max_examples: int = MAX_EXAMPLES,
    ) -> "ToxicityClassifier":
        """Train on ``docs`` and on ``(doc_id, label)`` rows for a possibly empty subset of them.

        Lexicons are mined from at most ``max_examples`` labelled documents, and the classifier is
        trained on at most as many weakly labelled ones. Votes are counted over all documents. Null
        labels and ids are ignored, and the labels of a duplicate id or text are averaged. Patterns,
        and lexicon terms that are not predictive in the sample, are initialised to the label
        model's weight for their voter, and keep it if they do not occur in the sample.
        """
        mined = mine_predictive_terms(
            sample_labelled_texts(docs, labels, max_examples), VOTER_PRECISION
        )
        voters = replace(voters, mined=mined)
        label_model = _fit_label_model(docs, labels, voters)

        @F.arrow_udf("double")
        def posterior(texts: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(voters.vote(texts)))

        placeholder_labels = docs.select("doc_id", F.lit(0).alias("label"))
        sample = sample_labelled_texts(docs, placeholder_labels, max_examples)
        examples = materialize_and_release(
            sample.withColumn("label", posterior("text"))
        )
        terms = mine_predictive_terms(examples, FEATURE_PRECISION)
        extra_terms = sorted(set().union(*voters.lexicons.values()).difference(terms))
        priors = np.append(
            np.zeros(len(terms)), _voter_weights(extra_terms, voters, label_model)
        )
        terms += extra_terms
        return cls(
            terms, *_fit_weights(examples, terms, voters, priors), voters, label_model
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, regardless of where its matches occur.

        A text that matches no term or pattern, such as a null or empty one, is scored by the bias.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            text_ids, feature_ids = _extract_features(texts, self.terms, self.voters)
            weight_sums = np.bincount(text_ids, self.weights[feature_ids], len(texts))
            return pa.array(sigmoid(self.bias + weight_sums))

        return toxicity(text)


def _fit_label_model(
    docs: DataFrame, labels: DataFrame, voters: LabellingFunctions
) -> LabelModel:
    bits = 1 << np.arange(len(voters.names))

    @F.arrow_udf("long")
    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(voters.vote(texts) @ bits)

    doc_votes = docs.select("doc_id", encode_votes("text").alias("pattern"))
    label = F.col("label")
    counts = (
        lookup(doc_votes, usable_labels(labels), ["doc_id"], "left")
        .groupBy("pattern")
        .agg(F.count_if(label.isNull()), F.sum(1 - label), F.sum(label))
        .toArrow()
        .sort_by("pattern")
    )
    patterns, *counts_by_label = (
        column.fill_null(0).to_numpy() for column in counts.columns
    )
    return LabelModel.fit(patterns[:, None] & bits > 0, *counts_by_label)


def _voter_weights(
    terms: list[str], voters: LabellingFunctions, label_model: LabelModel
) -> np.ndarray:
    """Return the log odds that each lexicon term, then each pattern, adds to a text with no votes."""
    votes = np.zeros((len(terms) + len(voters.patterns), len(voters.names)), bool)
    for voter_id, lexicon in enumerate(voters.lexicons.values(), start=N_MINED_VOTERS):
        votes[: len(terms), voter_id] = np.isin(terms, lexicon)
    votes[len(terms) :, N_MINED_VOTERS + len(voters.lexicons) :] = np.eye(
        len(voters.patterns)
    )
    return label_model.log_odds(votes) - label_model.log_odds(np.zeros_like(votes))


def _extract_features(
    texts: pa.Array, terms: list[str], voters: LabellingFunctions
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's text and feature index (terms, then patterns), sorted by text."""
    hits = find_terms(texts, terms)
    rows, cols = np.nonzero(voters.match_patterns(texts))
    text_ids = np.append(hits.texts, rows)
    feature_ids = np.append(hits.terms, len(terms) + cols)
    order = np.argsort(text_ids, kind="stable")
    return text_ids[order], feature_ids[order]


def _fit_weights(
    examples: DataFrame,
    terms: list[str],
    voters: LabellingFunctions,
    priors: np.ndarray,
) -> tuple[np.ndarray, float]:
    @F.arrow_udf("array<int>")
    def encode_features(texts: pa.Array) -> pa.Array:
        text_ids, feature_ids = _extract_features(texts, terms, voters)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, feature_ids.astype(np.int32))

    table = examples.select(
        encode_features("text").alias("features"), "label"
    ).toArrow()
    features = table["features"].combine_chunks()
    labels = table["label"].to_numpy()
    text_ids = pc.list_parent_indices(features).to_numpy()
    feature_ids = features.flatten().to_numpy()
    weights = priors.copy()
    bias = np.array([smoothed_log_odds(labels)])

    def compute_gradients() -> list[np.ndarray]:
        errors = (
            sigmoid(bias + np.bincount(text_ids, weights[feature_ids], len(labels)))
            - labels
        )
        loss_gradient = np.bincount(feature_ids, errors[text_ids], len(weights))
        l2_gradient = WEIGHT_PENALTY * (weights - priors)
        # As in smoothed_log_odds, one featureless pseudo-example per label keeps the bias finite.
        return [loss_gradient + l2_gradient, errors.sum() + 2 * sigmoid(bias) - 1]

    if len(feature_ids):
        minimise([weights, bias], compute_gradients, N_STEPS, rate=0.1)
    return weights, float(bias[0])
