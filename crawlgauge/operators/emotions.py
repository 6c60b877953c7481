"""Emotion labelling with a pluggable model, and aggregation of the labels."""

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.common import bind, string_array
from crawlgauge.functions.text import lower_tokens
from crawlgauge.operators.skew import weighted_count
from crawlgauge.sources.tables import collect_small

# The six labels in tie-breaking order, and the subset considered negative.
EMOTIONS = ("sadness", "joy", "anger", "fear", "surprise", "love")
NEGATIVE_EMOTIONS = ("sadness", "anger", "fear")


class EmotionModel(Protocol):
    """Interface for models that label a text column with emotions."""

    def label(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``emotion`` of ``column`` (null if the model abstains) and any score columns."""


@dataclass(frozen=True)
class LexiconVote:
    """The default model: each token votes for the emotions that a lexicon maps it to."""

    terms: Mapping[str, Sequence[str]]

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "LexiconVote":
        """Load ``(term, emotion)`` rows, ignoring term case, duplicates and unknown labels."""
        rows = collect_small(
            lexicon.select(F.lower("term"), "emotion"), "emotion_lexicon"
        )
        return cls(
            {name: [term for term, label in rows if label == name] for name in EMOTIONS}
        )

    def label(self, df: DataFrame, column: str) -> DataFrame:
        """Add the ``emotion`` with the most votes, and its number of ``votes``."""
        # Embed the lexicon as one hash table literal so its size slows neither planning nor lookups.
        entries = {
            (term, name) for name in EMOTIONS for term in self.terms.get(name, ())
        }
        buckets = [[] for _ in range(len(entries) + 1)]
        for term, name in sorted(entries):
            buckets[zlib.crc32(term.encode()) % len(buckets)].append(
                {"term": term, "vote": name}
            )
        schema = "array<array<struct<term: string, vote: string>>>"
        hash_table = F.from_json(F.lit(json.dumps(buckets)), schema)

        def get_votes(term: Column) -> Column:
            bucket = hash_table[(F.crc32(term) % len(buckets)).cast("int")]
            return F.filter(bucket, lambda entry: entry["term"] == term)["vote"]

        def pick_emotion(votes: Column) -> Column:
            return dominant_emotion(
                [F.size(votes) - F.size(F.array_remove(votes, e)) for e in EMOTIONS]
            )

        votes = F.flatten(
            F.transform(lower_tokens(F.coalesce(column, F.lit(""))), get_votes)
        )
        return df.select(
            "*", F.inline(F.array(bind(votes, pick_emotion))).alias("emotion", "votes")
        )


def dominant_emotion(counts: Sequence[Column]) -> Column:
    """Return ``(emotion, n)`` for the first maximum of six counts; emotion is null if all are 0."""

    def select_max(values: Column) -> Column:
        highest = F.array_max(values)
        name = F.element_at(
            string_array(EMOTIONS), F.array_position(values, highest).cast("int")
        )
        return F.struct(
            F.when(highest > 0, name).alias("emotion"), highest.cast("long").alias("n")
        )

    return bind(F.array(*counts), select_max)


def is_negative(emotion: Column) -> Column:
    """Return whether a label is negative, or null if the label is null."""
    return emotion.isin(*NEGATIVE_EMOTIONS)


def emotion_totals() -> list[Column]:
    """Return six aggregate expressions that sum ``n_rows``, one per ``emotion``."""
    return [weighted_count(F.col("emotion") == name) for name in EMOTIONS]


def emotion_histogram(labelled: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return ``(crawl, emotion, n)`` for each of ``crawls`` and each emotion, including zeros."""
    counts = labelled.groupBy("crawl").agg(F.array(*emotion_totals()).alias("counts"))
    return (
        crawls.select("crawl")
        .join(counts, "crawl", "left")
        .select("*", F.posexplode(string_array(EMOTIONS)).alias("place", "emotion"))
        .select(
            "crawl", "emotion", F.zeroifnull(F.col("counts")[F.col("place")]).alias("n")
        )
    )
