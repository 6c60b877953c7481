"""Shared helpers for byte-level tokenisers: vocabulary file lookup and per-word caching."""

import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from crawlgauge.llm.arrays import get_string_buffers

Built = TypeVar("Built")

ID_LIST_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 64 << 20

# The whole cache is scanned for each slice of text, so slices are larger than usual.
ENCODING_SLICE_BYTES = 8 << 20

# Pre-tokenisation regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# True for UTF-8 lead bytes that are guaranteed not to start a whitespace character.
_IS_NON_SPACE_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class WorkerResource(Generic[Built]):
    """A resource built lazily from a small file, once per Python worker, and reused across tasks.

    The file contents are broadcast, so executors do not need a local copy.
    """

    def __init__(
        self, spark: SparkSession, file: str | Path, factory: Callable[[bytes], Built]
    ):
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(file).read_bytes()}
        )
        self._build = factory

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]


class WordCache:
    """Encodes texts word by word, caching up to ``max_bytes`` of words and their token ids.

    ``encode_words`` must split on ``SPLIT_PATTERN`` for the result to match whole-text encoding.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts yield an empty list."""
        words, word_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], ID_LIST_TYPE
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        # Hashing the small input and probing with the large cache is faster than the reverse.
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
        self._words = pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(slots)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed ``SPLIT_PATTERN`` boundaries; return the words and per-text offsets.

    A match starts at the last whitespace character before non-whitespace, and also right after it
    unless it is a plain space. Punctuation following a letter starts a match too. The pattern never
    looks across these boundaries in either direction.
    """
    data, offsets = get_string_buffers(texts)
    next_is_non_space = _IS_NON_SPACE_START[data[1:]]
    # The byte after a text's last byte belongs to the next text, so ignore it.
    next_is_non_space[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_line_break = (data[:-1] == ord("\n")) & next_is_non_space
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_line_break | (data[:-1] == ord(" ")) & next_is_non_space
    is_boundary[1:-1] |= (
        is_line_break | _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _build_string_array(data, boundaries), np.searchsorted(boundaries, offsets)


def join_words(words: pa.Array, max_words: int = 512) -> list[str]:
    """Concatenate consecutive words, but only where ``split_words`` would split them again."""
    data, offsets = get_string_buffers(words)
    starts = offsets[:-1]
    second_byte_idx = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
    can_merge = (data[starts] == ord(" ")) & _IS_NON_SPACE_START[data[second_byte_idx]]
    can_merge[::max_words] = False
    return _build_string_array(
        data, np.append(starts[~can_merge], offsets[-1])
    ).to_pylist()


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
