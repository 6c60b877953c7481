"""Score the quality of documents with a small network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.llm.arrays import to_list_array
from crawlgauge.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from crawlgauge.llm.network import Network
from crawlgauge.llm.random_indexing import N_FEATURES, learn_vectors, pool_embeddings
from crawlgauge.memory import release_free_memory

THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size word embedding table and a network that scores the pooled embeddings."""

    vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityClassifier":
        """Learn word vectors from all ``docs`` and train the network on ``(doc_id, label)`` rows.

        At most ``max_examples`` labelled documents are used, as their features are collected to
        the driver. Null labels and ids are ignored, and labels of duplicate ids or texts are
        averaged. If all labels are equal, every text scores their smoothed mean (0.5 if there are
        no labels).
        """
        vectors = docs.sparkSession.sparkContext.broadcast(learn_vectors(docs))

        @F.arrow_udf("array<double>")
        def embed(texts: pa.Array) -> pa.Array:
            return to_list_array(pool_embeddings(texts, vectors.value))

        examples = (
            sample_labelled_texts(docs, labels, max_examples)
            .select(
                F.xxhash64("text").alias("order"),
                embed("text").alias("features"),
                "label",
            )
            .toArrow()
            .sort_by("order")
        )
        features = examples["features"].combine_chunks().flatten().to_numpy()
        network = Network.fit(
            features.reshape(-1, N_FEATURES), examples["label"].to_numpy()
        )
        del examples, features
        release_free_memory()
        return cls(vectors, network)

    def score(self, text: Column | str = "text") -> Column:
        """Return the calibrated probability that the full text is high quality.

        Null text is treated as empty.
        """

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(pool_embeddings(texts, self.vectors.value))
            )

        return quality(text)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns and duplicates."""
        return docs.filter(self.score() >= threshold)
