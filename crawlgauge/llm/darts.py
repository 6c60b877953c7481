"""Weighted word shingling, DartMinHash signatures and exact weighted Jaccard similarity.

DartMinHash (Christiani, 2020) assigns each element a strip of the plane whose height is the
element's weight and whose rank axis is unbounded. Darts are points of a Poisson process seeded only
by the element's hash, and each dart maps to one signature coordinate. A set's signature holds the
minimum dart rank per coordinate, so two sets match on a coordinate with probability equal to their
weighted Jaccard similarity. The cost is about ``k log k`` darts plus one per element, whereas
classic MinHash needs ``k`` hashes per element.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlgauge.llm.arrays import (
    Words,
    hash_strings,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

# Odd constant close to 2^64 / golden ratio, used to derive one hash from another.
STRIDE = np.uint64(0x9E3779B97F4A7C15)

# Bits used for the shingle hash. The remaining bits hold the text's index within its slice.
ELEMENT_BITS = np.uint64(48)

# Dart hash layout, from the low bits: rank within the cell, signature coordinate, height.
RANK_BITS = np.uint64(40)
FIELD_BITS = np.uint64(12)
FIELD_SIZE = 1 << int(FIELD_BITS)

# Poisson(1) CDF scaled to uint64: a unit cell has over ``n`` darts if its hash exceeds entry ``n``.
POISSON_CDF_THRESHOLDS = [
    np.uint64(probability * 2**64)
    for probability in accumulate(1 / math.e / math.factorial(n) for n in range(14))
]
NO_DART = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class WeightedSets:
    """Weighted sets stored as parallel arrays with one entry per (set, element), sorted by set."""

    n_sets: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def shingle(texts: pa.Array, size: int) -> WeightedSets:
    """Build lowercase ``size``-word shingles for up to 65,536 texts, weighted by ``1 + ln(count)``.

    A text with fewer than ``size`` words, including none, yields one shingle of all its words.
    """
    words = Words.split(pc.utf8_lower(texts))
    lengths = np.maximum(words.counts, size)
    offsets = counts_to_offsets(lengths)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[concat_ranges(offsets[:-1], words.counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]

    rolling_hashes = np.zeros(len(hashes) - size + 1, np.uint64)
    for shift in range(size):
        rolling_hashes = (
            rolling_hashes * STRIDE + hashes[shift : shift + len(rolling_hashes)]
        )
    n_shingles = lengths - size + 1
    elements = mix64(rolling_hashes[concat_ranges(offsets[:-1], n_shingles)]) >> (
        np.uint64(64) - ELEMENT_BITS
    )
    set_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), n_shingles)
    packed, counts = np.unique(set_ids << ELEMENT_BITS | elements, return_counts=True)
    set_ids, elements = np.divmod(packed, np.uint64(1) << ELEMENT_BITS)
    return WeightedSets(
        len(texts), set_ids.astype(np.int64), elements, 1 + np.log(counts)
    )


def compute_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return each set's exact minimum dart rank for each of ``n_hashes`` coordinates.

    The rank axis is scanned in windows of doubling width until a set has a dart for every
    coordinate. Stopping there is safe because later windows only contain higher ranks.
    """
    n_layers = np.ceil(sets.weights).astype(np.int64)
    layers = concat_ranges(np.zeros_like(n_layers), n_layers)
    strips = mix64(
        np.repeat(sets.elements, n_layers) + (layers + 1).astype(np.uint64) * STRIDE
    )
    heights = np.repeat(sets.weights, n_layers) - layers
    set_ids = np.repeat(sets.owners, n_layers)

    min_ranks = np.full((sets.n_sets, n_hashes), NO_DART)
    width = 1
    while len(strips):
        _throw_darts(min_ranks, strips, heights, set_ids, width)
        is_pending = (min_ranks == NO_DART).any(axis=1)[set_ids]
        strips = strips[is_pending]
        heights = heights[is_pending]
        set_ids = set_ids[is_pending]
        width *= 2
    return min_ranks


def _throw_darts(
    min_ranks: np.ndarray,
    strips: np.ndarray,
    heights: np.ndarray,
    set_ids: np.ndarray,
    width: int,
) -> None:
    """Update ``min_ranks`` with the strips' darts ranked in ``[width - 1, 2 * width - 1)``."""
    n_hashes = min_ranks.shape[1]
    columns = np.arange(width - 1, 2 * width - 1, dtype=np.uint64)
    cell_hashes = mix64(strips[:, None] + columns * STRIDE).ravel()
    cell_ids = np.arange(len(cell_hashes))
    for threshold in POISSON_CDF_THRESHOLDS:
        cell_ids = cell_ids[cell_hashes[cell_ids] > threshold]
        if not len(cell_ids):
            return
        darts = mix64(cell_hashes[cell_ids] ^ threshold)
        strip, column = np.divmod(cell_ids, width)
        height, bucket = np.divmod((darts >> RANK_BITS).astype(np.int64), FIELD_SIZE)
        ranks = columns[column] << RANK_BITS | darts & (
            (np.uint64(1) << RANK_BITS) - np.uint64(1)
        )
        ranks[height >= heights[strip] * FIELD_SIZE] = NO_DART
        np.minimum.at(
            min_ranks.ravel(),
            set_ids[strip] * n_hashes + bucket * n_hashes // FIELD_SIZE,
            ranks,
        )


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive signature coordinates to a signed 64-bit key."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        keys = mix64(keys * STRIDE + bands[:, :, row])
    return keys.view(np.int64)


def cluster_similar_sets(
    sets: WeightedSets, is_seed: np.ndarray, threshold: float
) -> np.ndarray:
    """Label each set with the lowest index in its connected component, or -1 if that has a seed.

    Sets are connected when their exact weighted Jaccard similarity is at least ``threshold``. The
    search skips pairs that are already connected or have too much weight in unique elements.
    """
    totals = np.bincount(sets.owners, sets.weights, sets.n_sets)
    _, codes, frequencies = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[codes] > 1
    set_ids, codes, weights = (
        sets.owners[is_shared],
        codes[is_shared],
        sets.weights[is_shared],
    )
    shared_totals = np.bincount(set_ids, weights, sets.n_sets)
    counts = np.bincount(set_ids, minlength=sets.n_sets)
    offsets = counts_to_offsets(counts)
    dense_weights = np.zeros(len(frequencies))

    def meets_threshold(
        overlap: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlap / (totals[query] + totals[candidates] - overlap)
            >= threshold - 1e-12
        )

    def find_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_totals[query], shared_totals[candidates]),
                query,
                candidates,
            )
        ]
        if not len(candidates):
            return candidates
        query_idx = slice(offsets[query], offsets[query + 1])
        candidate_idx = concat_ranges(offsets[candidates], counts[candidates])
        dense_weights[codes[query_idx]] = weights[query_idx]
        min_weights = np.minimum(
            dense_weights[codes[candidate_idx]], weights[candidate_idx]
        )
        dense_weights[codes[query_idx]] = 0
        overlap = np.add.reduceat(
            min_weights, counts_to_offsets(counts[candidates])[:-1]
        )
        return candidates[meets_threshold(overlap, query, candidates)]

    roots = np.where(is_seed, -1, np.arange(sets.n_sets))
    is_unvisited = ~is_seed

    def label_component(frontier: list[int], root: int) -> None:
        while frontier and is_unvisited.any():
            matches = find_similar(frontier.pop(), np.flatnonzero(is_unvisited))
            roots[matches], is_unvisited[matches] = root, False
            frontier += matches.tolist()

    label_component(np.flatnonzero(is_seed).tolist(), -1)
    for set_id in range(sets.n_sets):
        if is_unvisited[set_id]:
            is_unvisited[set_id] = False
            label_component([set_id], set_id)
    return roots
