"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Every token has a fixed, sparse random index vector. Its context vector is the sum of the index
vectors of its left and right neighbours throughout the corpus, so tokens in similar contexts get
similar vectors. Each word yields two tokens: its surface form and its shape (the character classes
it contains), which stays informative for rare words. Tokens are hashed into a fixed-size table, so
every word has a vector and no vocabulary has to be collected.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlgauge.llm.arrays import (
    Words,
    to_list_array,
    hash_strings,
    mix64,
    counts_to_offsets,
    get_string_buffers,
    slice_text_batches,
)

N_SLOTS = 1 << 15
N_SHAPE_SLOTS = 1 << 12
DIMENSIONS = 32
INDEX_SIGNS = (1, -1, 1, -1)

# For both surface forms and shapes: the mean vector, its L2 norm, and the mean cosine similarity
# of adjacent words. The last feature is the log word count.
N_FEATURES = 2 * (DIMENSIONS + 2) + 1

SLOTS_PER_ROW = 32
WORDS_PER_STEP = 1 << 13


def _build_character_masks() -> np.ndarray:
    """Map each byte to a class bit: ASCII lower, upper, digit, each punctuation mark, or other."""
    classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        *string.punctuation,
    ]
    masks = np.ones(256, np.uint64)
    for bit, characters in enumerate(classes, start=1):
        masks[list(characters.encode())] = 1 << bit
    return masks


_CHARACTER_MASKS = _build_character_masks()


def learn_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector per slot from all ``docs``, weighting context and index vectors equally.

    Each task computes a table of partial sums, and these are merged by row on the executors.
    """
    schema = "row int, sums array<long>"
    partial_sums = docs.select("text").mapInArrow(_sum_contexts, schema)
    merged_sums = (
        partial_sums.repartition("row")
        .mapInArrow(_merge_partial_sums, schema)
        .toArrow()
    )
    contexts = _sum_to_matrix(merged_sums.to_batches()).reshape(N_SLOTS, DIMENSIONS)

    index_vectors = np.zeros((N_SLOTS, DIMENSIONS))
    for positions, sign in zip(_index_positions(0), INDEX_SIGNS):
        index_vectors[np.arange(N_SLOTS), positions] += sign
    return _l2_normalise(
        _l2_normalise(contexts.astype(float)) + _l2_normalise(index_vectors)
    ).astype(np.float32)


def pool_embeddings(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return ``N_FEATURES`` pooled features for each full text, all 0 if it has no words."""
    pooled = np.empty((len(texts), N_FEATURES))
    for row_slice in slice_text_batches(texts):
        words = Words.split(texts[row_slice])
        slots = _hash_to_slots(words)
        offsets = counts_to_offsets(words.counts).tolist()
        sums = np.zeros((len(words.counts), 2, DIMENSIONS))
        cosines = np.zeros((len(words.counts), 2))
        for doc_index, (doc_start, doc_end) in enumerate(zip(offsets, offsets[1:])):
            for start in range(doc_start, doc_end, WORDS_PER_STEP):
                block = vectors.take(
                    slots[start : min(start + WORDS_PER_STEP + 1, doc_end)], axis=0
                )
                sums[doc_index] += block[:WORDS_PER_STEP].sum(axis=0)
                cosines[doc_index] += np.einsum("wtd,wtd->t", block[:-1], block[1:])
        n_words = words.counts[:, None]
        means = sums / np.maximum(n_words, 1)[:, None]
        pooled[row_slice] = np.hstack(
            [
                means.reshape(len(means), -1),
                np.linalg.norm(means, axis=2),
                cosines / np.maximum(n_words, 1),
                np.log1p(n_words),
            ]
        )
    return pooled


def _hash_to_slots(words: Words) -> np.ndarray:
    """Return the hash slots of each word's surface form and shape."""
    data, offsets = get_string_buffers(words.vocabulary)
    shape_slots = (
        mix64(np.bitwise_or.reduceat(_CHARACTER_MASKS[data], offsets[:-1]))
        % N_SHAPE_SLOTS
    )
    form_slots = N_SHAPE_SLOTS + hash_strings(words.vocabulary) % (
        N_SLOTS - N_SHAPE_SLOTS
    )
    return (
        np.column_stack([form_slots, shape_slots])
        .astype(np.intp)
        .take(words.codes, axis=0)
    )


def _index_positions(shift: int) -> np.ndarray:
    """Return the positions of ``INDEX_SIGNS`` in every slot's index vector, rotated by ``shift``."""
    n_signs = len(INDEX_SIGNS)
    segment_size = DIMENSIONS // n_signs
    seeds = np.arange((n_signs + 1) * N_SLOTS, dtype=np.uint64).reshape(-1, N_SLOTS)
    draws = (mix64(seeds) % DIMENSIONS).astype(np.intp)
    # Each sign gets a disjoint segment. A random rotation per slot decorrelates unrelated vectors.
    positions = draws[1:] % segment_size + segment_size * np.arange(n_signs)[:, None]
    return (positions + draws[0] + shift) % DIMENSIONS


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(N_SLOTS * DIMENSIONS, np.int64)
    left_positions = _index_positions(-1)
    right_positions = _index_positions(1)

    def accumulate(
        tokens: np.ndarray, neighbours: np.ndarray, index_positions: np.ndarray
    ) -> None:
        starts = tokens * DIMENSIONS
        for positions, sign in zip(index_positions, INDEX_SIGNS):
            np.add.at(sums, starts + positions[neighbours], sign)

    for batch in batches:
        for row_slice in slice_text_batches(batch["text"]):
            words = Words.split(batch["text"][row_slice])
            slots, pair_starts = _hash_to_slots(words), np.flatnonzero(
                np.diff(words.owners) == 0
            )
            left, right = (
                slots.take(idx, axis=0).ravel()
                for idx in (pair_starts, pair_starts + 1)
            )
            accumulate(right, left, left_positions)
            accumulate(left, right, right_positions)
    yield _to_record_batch(sums.reshape(-1, SLOTS_PER_ROW * DIMENSIONS))


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _to_record_batch(_sum_to_matrix(batches))


def _sum_to_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    matrix = np.zeros((N_SLOTS // SLOTS_PER_ROW, SLOTS_PER_ROW * DIMENSIONS), np.int64)
    for batch in batches:
        for row, sums in zip(batch["row"].to_pylist(), batch["sums"]):
            matrix[row] += sums.values.to_numpy()
    return matrix


def _to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1)).astype(np.int32)
    return pa.record_batch(
        {"row": nonzero_rows, "sums": to_list_array(matrix[nonzero_rows])}
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
