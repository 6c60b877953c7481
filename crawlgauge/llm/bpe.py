"""Byte-level BPE encoding and decoding with a ``.tiktoken`` rank file.

Merges are vectorized across the pre-tokenized pieces of many texts. Pieces are bucketed by length
into padded matrices of token ids. In each iteration every row merges its leftmost lowest-rank pair,
the matrix is compacted by one column, and each row's two new pairs are looked up in a hash table.
"""

import base64
import heapq
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgauge.llm.arrays import (
    SLICE_BYTES,
    slice_by_size,
    mix64,
    counts_to_offsets,
    concat_ranges,
    get_string_buffers,
    slice_text_batches,
)
from crawlgauge.llm.encoding import (
    ENCODING_SLICE_BYTES,
    ID_LIST_TYPE,
    SPLIT_PATTERN,
    WorkerResource,
    WordCache,
)

PAD = -1
NO_MERGE = np.iinfo(np.int32).max

# A matrix needs up to one iteration per column, so the rare longer pieces are merged with a heap.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
MATRIX_CELLS = 1 << 18


def encode_documents(
    docs: DataFrame, rank_file: str | Path, decode: bool = False
) -> DataFrame:
    """Encode each full ``text`` into ``(doc_id, ids)``, without special tokens or a shuffle.

    With ``decode``, the same task also decodes the ids into the binary column ``decoded``. A null
    or empty text yields no ids. Rows are encoded independently, so duplicate rows and null
    ``doc_id`` values are preserved. Other columns are ignored.
    """
    coder = WorkerResource(docs.sparkSession, rank_file, Coder.from_rank_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_text_batches(batch["text"], ENCODING_SLICE_BYTES):
                ids = coder.get().encode(batch["text"][row_slice])
                rows = pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids}
                )
                yield (
                    rows.append_column("decoded", coder.get().decode(ids))
                    if decode
                    else rows
                )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if decode else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode ``ids`` to bytes as ``(doc_id, decoded)``; null ``ids`` or an unknown id give null."""
    coder = WorkerResource(encoded_df.sparkSession, rank_file, Coder.from_rank_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_ids = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(n_ids, SLICE_BYTES):
                decoded = coder.get().decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


class Coder:
    """A BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        by_id = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairTable(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_words)

    @classmethod
    def from_rank_file(cls, content: bytes) -> "Coder":
        """Parse a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in content.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        tokens = self._tokens.take(pc.if_else(is_known, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        piece_lists = [self._split(word) for word in words.to_pylist()]
        pieces = pa.array(
            list(chain.from_iterable(piece_lists)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        word_offsets = counts_to_offsets(np.fromiter(map(len, piece_lists), np.int64))
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece into the start of its byte range in a padded buffer, then unpad."""
        data, offsets = get_string_buffers(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), PAD, np.int32)
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(PAD).to_numpy()
        buckets = np.where(
            ids[starts] == PAD, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )

        for bucket, width in enumerate(BUCKET_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            for batch_start in range(0, len(bucket_rows), MATRIX_CELLS // width):
                rows = bucket_rows[batch_start : batch_start + MATRIX_CELLS // width]
                byte_indices = concat_ranges(starts[rows], lengths[rows])
                is_filled = np.arange(width) < lengths[rows, None]
                matrix = np.full(is_filled.shape, PAD, np.int32)
                matrix[is_filled] = self._byte_ids[data[byte_indices]]
                ids[byte_indices] = self._merge_rows(matrix)[is_filled]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged)] = merged
        return pa.ListArray.from_arrays(
            counts_to_offsets(ids != PAD)[offsets], ids[ids != PAD], ID_LIST_TYPE
        )

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        merged = np.full_like(matrix, PAD)
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=PAD)
        ranks = self._pairs.ranks(tokens, np.roll(tokens, -1, axis=1))
        row_ids = np.arange(len(matrix))
        while len(row_ids):
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            can_merge = min_ranks != NO_MERGE
            merged[row_ids[~can_merge], : tokens.shape[1] - 2] = tokens[
                ~can_merge, 1:-1
            ]
            row_ids = row_ids[can_merge]
            tokens = tokens[can_merge]
            ranks = ranks[can_merge]
            pos = pos[can_merge]
            min_ranks = min_ranks[can_merge]
            rows = np.arange(len(row_ids))

            shift_mask = np.arange(tokens.shape[1] - 1) > pos[:, None]
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            tokens[rows, pos] = min_ranks
            ranks[rows, pos - 1] = self._pairs.ranks(tokens[rows, pos - 1], min_ranks)
            ranks[rows, pos] = self._pairs.ranks(min_ranks, tokens[rows, pos + 1])
        return merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges with a heap in ``O(n log n)``, indexing tokens by start byte offset."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if start < middle < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, PAD, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(ends)
            if end != PAD
        ]


class _PairTable:
    """A linear-probing hash table that maps a pair of token ids to the merged token's id."""

    _EMPTY = np.iinfo(np.int64).min

    def __init__(self, ranks: dict[bytes, int]) -> None:
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left_ids, right_ids, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._mask = (4 << len(merges).bit_length()) - 1
        self._keys = np.full(self._mask + 1, self._EMPTY)
        self._ranks = np.full(self._mask + 1, NO_MERGE, np.int32)

        keys, slots = self._locate(left_ids, right_ids)
        while len(keys):
            is_free = self._keys[slots] == self._EMPTY
            self._keys[slots[is_free]] = keys[is_free]
            stored = self._keys[slots] == keys
            self._ranks[slots[stored]] = merged[stored]
            keys = keys[~stored]
            merged = merged[~stored]
            slots = (slots[~stored] + 1) & self._mask

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair, returning ``NO_MERGE`` if it has none."""
        keys, slots = self._locate(left_ids.ravel(), right_ids.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != self._EMPTY)]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._ranks[slots].reshape(left_ids.shape)

    def _locate(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        return keys, mix64(keys.view(np.uint64)).view(np.int64) & self._mask
