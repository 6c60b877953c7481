"""Test DartMinHash similarity estimates and check duplicate clusters against an all-pairs reference."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crawlgauge.llm import darts, jobs, near_dedup
from crawlgauge.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from tests import plain
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)


def weights(text):
    words = re.findall(r"[^ \t-\r]+", text.lower())
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def jaccard(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (sum(left.values()) + sum(right.values()) - overlap)


def exact_clusters(rows):
    doc_weights = {doc_id: weights(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in doc_weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if jaccard(doc_weights[a], doc_weights[b]) >= 0.8 - 1e-12
    ]
    clusters = plain.components(edges + [(doc_id, doc_id) for doc_id in doc_weights])
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in clusters
        for doc_id in ids
    ]


def edited(text, n_edits, rng):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (generate_text(200), edited(generate_text(200), 5, random.Random(0))),
        (generate_text(30_000), edited(generate_text(30_000), 2000, random.Random(0))),
        ("a b c d e f", "a b c d e g"),
        ("a " * 7, "a " * 500),
        (generate_text(100, 1), generate_text(100, 2)),
    ],
    ids=["edited", "long", "tiny", "weights only", "unrelated"],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    signature_a, signature_b = darts.compute_signatures(
        darts.shingle(pa.array([one, other]), 5), 4096
    )
    similarity = jaccard(weights(one), weights(other))
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(300), "", generate_text(7, 1), None, "Two words"])
    batched = darts.compute_signatures(darts.shingle(texts, 5), 64)
    unbatched = [
        darts.compute_signatures(darts.shingle(texts[i : i + 1], 5), 64)[0]
        for i in range(5)
    ]
    assert np.array_equal(batched, unbatched) and darts.NO_DART not in batched


def test_sample_clusters_match_reference(spark, sample_dir):
    expected = exact_clusters(read_sample_rows(sample_dir))
    assert_rows_equal(jobs.near_duplicates(spark, sample_dir), expected)


def test_large_cluster_split_across_blocks_matches_reference(spark):
    rng = random.Random(1)
    texts = [generate_text(200)] * 60 + [
        edited(generate_text(200), rng.randint(1, 8), rng) for _ in range(120)
    ]
    for _ in range(60):
        texts.append(edited(rng.choice(texts[-40:]), 2, rng))
    texts += [generate_text(200, seed) for seed in range(1, 20)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = assign_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_bytes=8000)
    )
    assert_rows_equal(clusters_df, exact_clusters(rows))


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(25)]
    for n_words, expected in ((24, [0, 0]), (25, [0, 1])):
        texts = pa.array([" ".join(words[:20]).upper(), "\n".join(words[:n_words])])
        shingle_sets = darts.shingle(texts, 5)
        assert (
            darts.cluster_similar_sets(shingle_sets, np.zeros(2, bool), 0.8).tolist()
            == expected
        )


def test_assigns_clusters_to_edge_case_rows(spark):
    clusters_df = assign_duplicate_classes(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    expected = [(doc_id, doc_id, 1, True) for doc_id in (5, 6, 7, 8, None, -(2**63))]
    expected += [(doc_id, 2, 4, doc_id == 2) for doc_id in (2, 3, 4, None)]
    expected += [
        (1, 1, 2, True),
        (2**63 - 1, 1, 2, False),
        (8, 8, 2, True),
        (8, 8, 2, True),
    ]
    assert_rows_equal(clusters_df, expected)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_ROWS", max_broadcast)
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row for row in make_edge_case_rows() if row[0] not in (3, 4, 2**63 - 1)
    } - {(None, None)}
    assert_rows_equal(
        deduplicated_df, with_clashing_columns(documents(spark, list(expected)))
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
