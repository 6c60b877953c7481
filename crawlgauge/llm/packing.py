"""Tokenise documents and pack them into as few training sequences as possible.

Only the histogram of chunk lengths, at most one row per length, is collected to the driver. The
resulting plan assigns the ``n``-th chunk of each length to a sequence and is applied with a join.
"""

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crawlgauge.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    get_string_buffers,
    slice_text_batches,
)
from crawlgauge.llm.encoding import (
    ENCODING_SLICE_BYTES,
    ID_LIST_TYPE,
    WorkerResource,
    WordCache,
    join_words,
)
from crawlgauge.llm.expressions import unpack_struct
from crawlgauge.llm.packing_plan import Run, plan_packing
from crawlgauge.operators.ordering import running_total
from crawlgauge.sources.workspace import materialize_and_release

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")

# Tokenizer output is memory-heavy, so limit the number of strings encoded per call.
STRINGS_PER_CALL = 256

_PLACEMENT_COLUMNS = (
    "placed_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "times",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_json: str | Path,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each full text, append ``eos_id`` and return ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the
    rest are full. ``start`` is the chunk's token offset in the document, and ``ids`` holds its
    token ids as little-endian uint32. Special-token strings are encoded as ordinary text.

    Null or empty text yields one chunk containing ``eos_id``. Rows are processed independently, so
    duplicate rows and null ids are preserved. Other columns are ignored.
    """
    encoder = WorkerResource(docs.sparkSession, tokenizer_json, _load_encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_text_batches(batch["text"], ENCODING_SLICE_BYTES):
                ids = encoder.get()(batch["text"][row_slice])
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], ids, capacity, eos_id
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, schema
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    large_fraction: float = 1 / 3,
    n_groups: int = 256,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    A ``length`` outside 1 to ``capacity`` raises ``ValueError``. See ``plan_packing`` for the
    parameters. Rows of equal length are placed in ``(doc_id, piece)`` order, and duplicate rows are
    placed separately. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    rows = materialize_and_release(chunks.select("length", F.struct("*").alias("row")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    runs = plan_packing(histogram, capacity, large_fraction, n_groups)
    placements = F.broadcast(
        rows.sparkSession.createDataFrame(_build_placement_table(runs))
    )

    length = F.col("length")
    rank = F.col("number") - 1
    in_rank_range = rank.between(F.col("first_rank"), F.col("end_rank") - 1)
    local_rank = rank - F.col("first_rank")
    per_sequence = F.col("times")
    new_columns = {
        "sequence_id": F.col("first_sequence")
        + F.call_function("div", local_rank, per_sequence),
        "offset": F.col("first_offset") + local_rank % per_sequence * length,
    }
    passthrough_columns = unpack_struct("row", chunks.columns, new_columns)
    return (
        running_total(rows, ["length"], ["row.doc_id", "row.piece"], F.lit(1), "number")
        .join(placements, (length == F.col("placed_length")) & in_rank_range)
        .select(
            *passthrough_columns,
            *(value.alias(name) for name, value in new_columns.items()),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, doc_ids, offsets)`` from packed chunks, which must have ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_json: str | Path, capacity: int = CAPACITY
) -> DataFrame:
    """Return chunk placements, replacing ``ids`` with ``ids_crc32`` to avoid shuffling tokens."""
    chunks = tokenize_and_chunk(docs, tokenizer_json, capacity)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _load_encoder(definition: bytes) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: list[str]) -> pa.ListArray:
        starts = range(0, len(strings), STRINGS_PER_CALL)
        batches = (strings[start : start + STRINGS_PER_CALL] for start in starts)
        encoded = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            (encoding.ids for batch in encoded for encoding in batch), ID_LIST_TYPE
        )

    if not _is_plain_byte_level(json.loads(definition)):
        return lambda texts: encode(texts.fill_null("").to_pylist())

    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: pa.Array) -> pa.ListArray:
        # Encode many words per call, then recover word boundaries from the token byte lengths.
        ids = encode(join_words(words)).flatten().to_numpy()
        offsets = np.searchsorted(
            counts_to_offsets(token_bytes[ids]), get_string_buffers(words)[1]
        )
        return pa.ListArray.from_arrays(offsets, ids)

    return WordCache(encode_words).encode


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer applies only byte-level pre-tokenisation and BPE merges."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    n_tokens = pc.list_value_length(ids).to_numpy().astype(np.int64)
    flat_ids = np.insert(
        ids.flatten().to_numpy().astype(ID_TYPE), np.cumsum(n_tokens), eos_id
    )
    n_chunks = n_tokens // capacity + 1
    doc_indices = np.repeat(np.arange(len(ids)), n_chunks)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = (n_tokens % capacity + 1)[doc_indices] + chunk_indices * capacity
    lengths = np.minimum(ends, capacity)
    offsets = (counts_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _build_placement_table(runs: list[Run]) -> pa.Table:
    """Map each length's rank ranges to sequences and start offsets, ``times`` chunks per sequence."""
    rows, n_placed, n_sequences = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, per_sequence in run.contents:
            end_rank = n_placed[length] + per_sequence * run.count
            rows.append(
                (length, n_placed[length], end_rank, n_sequences, per_sequence, offset)
            )
            n_placed[length], offset = end_rank, offset + length * per_sequence
        n_sequences += run.count
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))
