"""Arrow and NumPy helpers for tasks that process text in slices of bounded size."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from crawlgauge.memory import release_free_memory

SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size, excluding the last row, is under ``limit``."""
    if len(sizes):
        slice_ids = (np.cumsum(sizes) - sizes) // limit
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
        yield from map(slice, boundaries, boundaries[1:])


def slice_text_batches(
    texts: pa.Array, limit: int = SLICE_BYTES, row_bytes: int = 256
) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes of text, including ``row_bytes`` of overhead per row.

    Memory freed while processing the slices is released after the last one.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    yield from slice_by_size(sizes + row_bytes, limit)
    release_free_memory()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string array, treating nulls as empty."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return unsigned 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch, so string operations run once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, gap: str | None = None) -> "Words":
        """Split on ASCII whitespace, or on the delimiter regex ``gap`` if given.

        ``codes`` are vocabulary indices in input order; ``counts`` are the word counts per text.
        """
        texts = texts.fill_null("")
        word_lists = (
            pc.split_pattern_regex(texts, gap)
            if gap
            else pc.ascii_split_whitespace(texts)
        )
        words = word_lists.flatten()
        is_non_empty = pc.not_equal(words, "")
        text_indices = (
            pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        )
        encoded = words.filter(is_non_empty).dictionary_encode()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
