"""A trainable emotion model: naive Bayes over hashed words, with chi-squared feature weighting."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.text import lower_tokens

# Chi-squared critical value at the 5% significance level for six labels (5 degrees of freedom).
SIGNIFICANT_CHI_SQUARED = 11.07
N_FEATURES = 1 << 18


@dataclass(frozen=True)
class EmotionClassifier:
    """An :class:`crawlgauge.operators.emotions.EmotionModel` trained on labelled texts."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, examples: DataFrame, n_features: int = N_FEATURES
    ) -> "EmotionClassifier":
        """Train on ``(text, label)`` in one pass, hashing words into ``n_features`` buckets."""
        hashing_tf = HashingTF(
            numFeatures=n_features, binary=True, inputCol="_terms", outputCol="_seen"
        )
        totals = sorted(
            hashing_tf.transform(
                examples.withColumn("_terms", lower_tokens(F.col("text")))
            )
            .groupBy("label")
            .agg(F.count("*"), Summarizer.sum(F.col("_seen")))
            .collect()
        )
        if not totals:
            raise ValueError("there are no labelled examples to learn from")
        labels, class_sizes, counts = zip(*totals)
        counts = np.array([vector.toArray() for vector in counts])
        observed = np.flatnonzero(counts.any(axis=0))
        counts = counts[:, observed]
        weights = _significance_weights(counts, np.array(class_sizes))

        # Train on one aggregated row per label. Smoothing applies only to observed words.
        rows = [
            (
                float(i),
                float(size),
                SparseVector(n_features, observed, (word_counts + 1) * weights),
            )
            for i, (size, word_counts) in enumerate(zip(class_sizes, counts))
        ]
        naive_bayes = NaiveBayes(
            smoothing=1e-12,
            weightCol="_size",
            featuresCol="_features",
            labelCol="_class",
            predictionCol="_predicted",
            probabilityCol="_chances",
            rawPredictionCol="_scores",
        ).fit(
            examples.sparkSession.createDataFrame(
                rows, ["_class", "_size", "_features"]
            )
        )
        scales = SparseVector(n_features, observed, weights)
        scaler = ElementwiseProduct(
            scalingVec=scales, inputCol="_seen", outputCol="_features"
        )
        decoder = IndexToString(
            inputCol="_predicted", outputCol="emotion", labels=list(labels)
        )
        return cls(PipelineModel([hashing_tf, scaler, naive_bayes, decoder]))

    @classmethod
    def load(cls, path: str) -> "EmotionClassifier":
        """Load a saved classifier."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to a new directory."""
        self.pipeline.save(path)

    def label(self, df: DataFrame, column: str, abstain: bool = True) -> DataFrame:
        """Add the most likely ``emotion`` and its probability as ``confidence``.

        A text without tokens gets nulls, or the majority label if ``abstain`` is false.
        """
        terms = lower_tokens(F.coalesce(column, F.lit("")))
        should_label = (F.size("_terms") > 0) | F.lit(not abstain)
        return self.pipeline.transform(df.withColumn("_terms", terms)).select(
            *df.columns,
            F.when(should_label, F.col("emotion")).alias("emotion"),
            F.when(should_label, F.array_max(vector_to_array("_chances"))).alias(
                "confidence"
            ),
        )


def _significance_weights(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return a weight per word: near 0 if it is independent of the label, otherwise near 1."""
    expected = np.outer(class_sizes / class_sizes.sum(), counts.sum(axis=0))
    odds = (
        ((counts - expected) ** 2 / expected).sum(axis=0) / SIGNIFICANT_CHI_SQUARED
    ) ** 4
    return odds / (1 + odds)
