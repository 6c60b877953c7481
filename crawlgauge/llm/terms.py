"""Term matching, and mining of terms that predict a label.

A term is a lowercase word, or a stem such as ``idiot*`` that matches all words with that prefix.
Stems generalise what is learnt about some words to others that share the prefix.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.llm.arrays import Words, hash_strings, slice_text_batches
from crawlgauge.sources.workspace import materialize_and_release

STEM_MARK = "*"

STEM_LENGTHS = range(3, 11)

# To stop one word from dominating a stem, require a minimum number of distinct words per stem and
# cap the number of texts each word contributes.
MIN_FAMILY_WORDS = 3
MAX_TEXTS_PER_WORD = 5


class TermMatches(NamedTuple):
    """One entry per (text, distinct word, matching term), sorted by text and term."""

    texts: np.ndarray
    terms: np.ndarray
    word_hashes: np.ndarray


def find_terms(texts: pa.Array, terms: Sequence[str]) -> TermMatches:
    """Return the matches of ``terms``, which must be distinct, as text and term indices."""
    term_array = pa.array(terms, texts.type)
    stem_lengths = {len(term) - 1 for term in terms if term.endswith(STEM_MARK)}
    matches = [np.zeros((3, 0), np.int64)]
    for chunk in slice_text_batches(texts):
        vocabulary, text_ids, word_ids = _distinct_words(texts[chunk])
        stems = [
            pc.utf8_replace_slice(vocabulary, n, 2**31, STEM_MARK) for n in stem_lengths
        ]
        word_lengths = pc.utf8_length(vocabulary).to_numpy()
        for length, forms in zip([0, *stem_lengths], [vocabulary, *stems]):
            term_ids = pc.index_in(forms, term_array).fill_null(-1).to_numpy()
            found = np.flatnonzero(
                ((term_ids >= 0) & (word_lengths >= length))[word_ids]
            )
            hashes = hash_strings(vocabulary.take(word_ids[found])).view(np.int64)
            matches.append(
                np.stack(
                    [chunk.start + text_ids[found], term_ids[word_ids[found]], hashes]
                )
            )
    matches = np.hstack(matches)
    return TermMatches(*matches[:, np.lexsort(matches[::-1])])


def mine_predictive_terms(examples: DataFrame, min_precision: float) -> list[str]:
    """Return the terms that predict label 1 in a bounded ``(text, label)`` sample, strongest first.

    A term's mean label must be at least ``min_precision``, and far enough above the base rate over
    all terms that fewer than one term is expected to qualify by chance.
    """
    word = F.col("word")
    stems = [
        F.when(F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit(STEM_MARK)))
        for n in STEM_LENGTHS
    ]
    is_stem = F.col("term").endswith(STEM_MARK)
    weight = F.when(
        is_stem, F.least(F.lit(1), MAX_TEXTS_PER_WORD / F.col("n"))
    ).otherwise(1)
    counts = materialize_and_release(
        examples.mapInArrow(_count_words, "word string, n long, n_ones double")
        .groupBy(word)
        .agg(F.sum("n").alias("n"), F.sum("n_ones").alias("n_ones"))
        .withColumn("term", F.explode(F.array_compact(F.array(word, *stems))))
        .groupBy("term")
        .agg(
            F.sum(weight * F.col("n")).alias("n"),
            F.sum(weight * F.col("n_ones")).alias("n_ones"),
            F.count("*").alias("n_words"),
        )
        .filter(~is_stem | (F.col("n_words") >= MIN_FAMILY_WORDS))
    )
    n_terms, base_rate = counts.agg(F.count("*"), F.sum("n_ones") / F.sum("n")).first()
    if not n_terms or not 0 < base_rate < 1:
        return []

    def kl_term(observed: Column, expected: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    precision = F.col("n_ones") / F.col("n")
    score = F.col("n") * (
        kl_term(precision, base_rate) + kl_term(1 - precision, 1 - base_rate)
    )
    predictive_terms = counts.filter(
        (precision >= max(min_precision, base_rate)) & (score > float(np.log(n_terms)))
    )
    ranked = predictive_terms.select(F.round(-score, 6), "term").collect()
    return [term for _, term in sorted(ranked)]


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the text and word indices of each distinct (text, word) pair."""
    words = Words.split(pc.utf8_lower(texts), gap=r"[^\pL\pM\pN]+")
    n_words = max(len(words.vocabulary), 1)
    pairs = np.sort(words.owners * n_words + words.codes)
    return words.vocabulary, *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_words)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_text_batches(batch["text"]):
            vocabulary, text_ids, word_ids = _distinct_words(batch["text"][chunk])
            n_ones = np.bincount(
                word_ids, batch["label"][chunk].to_numpy()[text_ids]
            ).astype(float)
            yield pa.record_batch(
                {"word": vocabulary, "n": np.bincount(word_ids), "n_ones": n_ones}
            )
