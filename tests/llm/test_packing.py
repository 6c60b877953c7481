"""Test chunking against full-text tokenization, and packed sequence counts against their lower bound."""

import json
import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crawlgauge.llm import jobs, packing
from crawlgauge.llm.encoding import resolve_tokenizer_path
from crawlgauge.llm.packing_plan import best_fit, plan_packing
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.test_bpe import TEXTS


def reference_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunk = ids[start:end]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_valid_sequences(runs, histogram, capacity):
    packed_counts = Counter()
    for run in runs:
        assert run.count > 0 and run.contents
        assert (
            run.room
            == capacity - sum(length * n_chunks for length, n_chunks in run.contents)
            >= 0
        )
        for length, n_chunks in run.contents:
            packed_counts[length] += n_chunks * run.count
    assert packed_counts == histogram
    return sum(run.count for run in runs)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**12)),
    st.sampled_from([0.05, 1 / 3, 1]),
    st.integers(1, 40),
)
def test_plan_assigns_each_chunk_exactly_once(histogram, large_fraction, n_groups):
    count_valid_sequences(
        plan_packing(histogram, 60, large_fraction, n_groups), histogram, 60
    )


def test_optimised_plan_outperforms_best_fit_on_adversarial_input():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_valid_sequences(best_fit(histogram, 100, []), histogram, 100) == 1100
    assert (
        count_valid_sequences(plan_packing(histogram, 100, 0.2, 50), histogram, 100)
        == 900
    )


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    rng = random.Random(0)
    length_counts = Counter(
        min(math.ceil(rng.lognormvariate(6.3, 1)), 2048) for _ in range(100_000)
    )
    histogram = {length: count * 10**6 for length, count in length_counts.items()}
    runs = plan_packing(histogram, 2048, 1 / 3, 256)
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    assert count_valid_sequences(runs, histogram, 2048) < 1.001 * lower_bound
    assert len(runs) < 3 * 2048


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = resolve_tokenizer_path(jobs.PACKING_TOKENIZER).read_bytes()
    return (
        packing._load_encoder(tokenizer_json),
        Tokenizer.from_buffer(tokenizer_json).encode,
    )


def test_trailing_whitespace_encoding_is_independent_of_next_text(encoders):
    encode_by_word, encode_text = encoders
    texts = ["\n\n", "'", "end\n\n", "", "next"]
    assert encode_by_word(pa.array(texts)).to_pylist() == [
        encode_text(text).ids for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encode_by_word, encode_text = encoders
    assert encode_by_word(pa.array(texts, pa.string())).to_pylist() == [
        encode_text(text).ids for text in texts
    ]


def test_sample_chunks_match_reference_and_packing_is_near_optimal(spark, sample_dir):
    packed_rows = jobs.sequence_packing(spark, sample_dir).collect()
    chunks = reference_chunks(
        read_sample_rows(sample_dir),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        2048,
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows], [(*c[:4], zlib.crc32(c[4])) for c in chunks]
    )
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert count_gapless_sequences(packed_rows, 2048) <= 1.005 * lower_bound


@pytest.mark.parametrize("prefix_space", [False, True])
def test_packs_edge_case_rows_into_assigned_sequences(spark, tmp_path, prefix_space):
    tokenizer_config = json.loads(
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER).read_bytes()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    (tokenizer_path := tmp_path / "tokenizer.json").write_text(
        json.dumps(tokenizer_config)
    )
    rows = make_edge_case_rows() + [(100 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    chunks_df = packing.tokenize_and_chunk(
        with_clashing_columns(documents(spark, rows)), tokenizer_path, 64
    )
    extra_columns = {
        name: chunks_df.piece for name in ("number", "times", "offset", "row")
    }
    packed_df = packing.pack_sequences(chunks_df.withColumns(extra_columns), 64)
    packed_rows = packed_df.collect()
    assert_rows_equal(
        [row[:5] for row in packed_rows], reference_chunks(rows, tokenizer_path, 64)
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    tokenizer_path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    assert packing.build_packing_manifest(
        documents(spark, []), tokenizer_path
    ).isEmpty()
    rows = [(1, 0, length) for length in (None, 0, 5, 9)]
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_sequences(
            spark.createDataFrame(rows, "doc_id long, piece int, length long"), 8
        )
