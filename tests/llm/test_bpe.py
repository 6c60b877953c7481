"""Test the matrix-based BPE encoder against tiktoken and verify round-trip decoding."""

import base64
import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlgauge.llm import bpe, jobs
from crawlgauge.llm.encoding import (
    ID_LIST_TYPE,
    SPLIT_PATTERN,
    WordCache,
    resolve_tokenizer_path,
)
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [*" \n\r\t\x1c\x85\xa0  　'sA1.é山😷", "  ", ",", "'ll", "the", "ing"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rank_file():
    return resolve_tokenizer_path(jobs.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def coder(rank_file):
    return bpe.Coder.from_rank_file(rank_file.read_bytes())


@pytest.fixture(scope="module")
def encode(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_whitespace_edge_cases_match_tiktoken(coder, encode, texts):
    ids = coder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(encode, texts))
    assert coder.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_lengths_and_scripts(coder, encode):
    rng = random.Random(0)
    lengths = [*range(1, 70), 127, 128, 129, 511, 512, 513, 5000]
    alphabets = ["a", "ab", "etaoinshr", "=-", " ", "0123", "的一是不", "привет"]
    texts = [
        "".join(rng.choices(alphabet, k=n)) for n in lengths for alphabet in alphabets
    ]
    texts += [
        f"a{chr(codepoint)}1 {chr(codepoint)}  {chr(codepoint)}"
        for codepoint in range(0x800)
    ]
    assert coder.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_supports_ranks_out_of_merge_order():
    rng = random.Random(1)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(120)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + tokens)
    }
    texts = ["".join(rng.choices("abc", k=n)) for n in [*range(1, 40)] * 9 + [600, 900]]
    expected = list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert bpe.Coder(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_word_cache_encodes_correctly_after_eviction():
    def get_word_lengths(text):
        return [len(word) for word in regex.findall(SPLIT_PATTERN, text)]

    cache = WordCache(
        lambda words: pa.array(map(get_word_lengths, words.to_pylist()), ID_LIST_TYPE),
        100,
    )
    for text in ["a bb  ccc", "bb dddd\ne f g h", "a bb", "h\n\n i"]:
        assert cache.encode(pa.array([None, text])).to_pylist() == [
            [],
            get_word_lengths(text),
        ]


def test_sample_matches_tiktoken(spark, sample_dir, encode):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            hash_text(",".join(map(str, ids))),
            hash_text(text),
        )
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert_rows_equal(jobs.bpe_round_trip(spark, sample_dir), expected)


def test_edge_case_rows_round_trip(spark, rank_file, encode):
    encoded_df = bpe.encode_documents(
        with_clashing_columns(documents(spark, make_edge_case_rows())), rank_file
    )
    assert_rows_equal(
        encoded_df,
        [(doc_id, encode(text or "")) for doc_id, text in make_edge_case_rows()],
    )
    expected = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(bpe.decode_documents(encoded_df, rank_file), expected)
    assert bpe.encode_documents(documents(spark, []), rank_file).isEmpty()


def test_unknown_ids_decode_to_null(spark, rank_file):
    rows = [(1, None), (2, [0, None]), (3, [-1]), (4, [10**6]), (5, [0])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    expected = [(doc_id, None) for doc_id in range(1, 5)] + [(5, b"!")]
    assert_rows_equal(bpe.decode_documents(encoded_df, rank_file), expected)
