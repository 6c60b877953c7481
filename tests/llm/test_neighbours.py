"""Test the k-nearest-neighbour block join against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from crawlgauge.llm import jobs, neighbours
from tests.compare import assert_rows_equal
from tests.llm.samples import assert_matches_definition, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(queries, candidates, k):
    def cosine(a, b):
        return math.fsum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)

    for query_id, query in queries:
        scored = [
            (-cosine(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (neg_similarity, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_similarity


def test_sample_matches_reference(spark, sample_dir):
    result_df = jobs.vector_neighbours(spark, sample_dir)
    assert_matches_definition(result_df, "vector_neighbours", sample_dir, "embeddings")


def test_matches_brute_force_across_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 7)
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 9)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 8)) * rng.uniform(0.01, 100, (300, 1))
    # A third are exact duplicates; another third differ by less than the 8-bit quantisation step.
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] * rng.normal(1, 1e-3, (100, 8))
    rows = list(enumerate(vectors.tolist(), start=-150))
    queries_df, candidates_df = (
        spark.createDataFrame(data, SCHEMA) for data in (rows[::4], rows)
    )
    result_df = neighbours.nearest_neighbours(
        queries_df, candidates_df, k=4, block_values=200
    )
    assert_rows_equal(result_df, brute_force_knn(rows[::4], rows, 4))


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (1, [2.0, 9.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    expected = [(1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6), (2, 2, 3, -0.6)]
    expected += [(3, 1, 2, -0.6), (3, 2, 1, -1.0)]
    assert_rows_equal(neighbours.nearest_neighbours(vectors_df, vectors_df), expected)
    assert neighbours.nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
    assert neighbours.nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()


@pytest.mark.parametrize("dimensions", [1, 3, 64, 2000])
def test_cosine_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(1).standard_t(3, size=(200, dimensions))
    block = neighbours._Block.of(
        pa.table({"vec_id": range(200), "embedding": vectors.tolist()})
    )
    lower, upper = neighbours._cosine_bounds(block, block)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.all(
        (lower <= unit_vectors @ unit_vectors.T)
        & (unit_vectors @ unit_vectors.T <= upper)
    )
    assert np.median(upper - lower) < 0.15
