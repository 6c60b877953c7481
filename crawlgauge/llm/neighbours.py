"""Exact k-nearest-neighbour search by cosine similarity, as a block join of queries and candidates.

Each task multiplies the int8-quantised vectors of its two blocks, tile by tile. The known
quantisation errors give lower and upper bounds on each similarity. Only pairs whose upper bound is
at least the query's current ``k``-th best are rescored in double precision and merged into its
heap. The bounds always hold, so pruning never drops a true neighbour.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgauge.operators.ordering import top_k
from crawlgauge.sources.workspace import materialize_and_release

# Number of vector components per block. A task holds one query block and one candidate block.
BLOCK_VALUES = 1 << 21

TILE_QUERIES = 256
TILE_CANDIDATES = 2048

INT8_MAX = 127

# Allows for rounding error in the bounds themselves, which are computed in single precision.
ROUNDING_TOLERANCE = 1e-5


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` by cosine similarity.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ranks start at 1, ties
    go to the smaller ``vec_id``, and a query never matches its own id. Only vectors of the same
    dimension are compared. Rows are dropped if the id is null, or the vector is null, empty, all
    zeros or has a null or non-finite component. Duplicate ids keep only their smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_embeddings(queries)
    candidates = _prepare_embeddings(candidates)
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_grid_rows = _count_blocks(queries, block_values)
    n_grid_cols = max(
        _count_blocks(candidates, block_values), math.ceil(n_partitions / n_grid_rows)
    )

    def replicate_blocks(
        df: DataFrame, is_query: bool, n_blocks: int, n_copies: int
    ) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
        other_block = F.col("other").cast("long")
        cell = (
            block * n_grid_cols + other_block
            if is_query
            else other_block * n_grid_cols + block
        )
        replicated = df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return replicated.select(
            "*", cell.alias("cell"), F.lit(is_query).alias("is_query")
        )

    def search_cell(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy()
        return _search_top_k(
            _Block.of(table.filter(is_query)), _Block.of(table.filter(~is_query)), k
        )

    local_top_k = (
        replicate_blocks(queries, True, n_grid_rows, n_grid_cols)
        .union(replicate_blocks(candidates, False, n_grid_cols, n_grid_rows))
        .withColumns(
            {
                "task": (F.col("cell") % n_partitions).cast("int"),
                "size": F.size("embedding"),
            }
        )
        .repartitionById(n_partitions, "task")
        .groupBy("task", "cell", "size")
        .applyInArrow(search_cell, "query_id long, vec_id long, score double")
    )
    global_top_k = top_k(local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k)
    return global_top_k.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _prepare_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return materialize_and_release(
        df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _count_blocks(df: DataFrame, block_values: int) -> int:
    return math.ceil(
        (df.agg(F.sum(F.size("embedding"))).first()[0] or 1) / block_values
    )


class _Block(NamedTuple):
    """Quantised vectors: ``codes * scales`` is within ``errors`` (L2) of each unit vector."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Block":
        values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
        vectors = values.reshape(len(table), -1 if len(table) else 1)
        # Power-of-two scaling preserves cosines and avoids overflow and underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / INT8_MAX
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
            + ROUNDING_TOLERANCE
        )
        ids = table["vec_id"].to_numpy()
        return cls(
            ids,
            vectors,
            norms,
            codes,
            scales.astype(np.float32),
            errors.astype(np.float32),
        )

    def tiles(self, size: int) -> list["_Block"]:
        starts = range(0, len(self.ids), size)
        return [
            _Block(*(field[start : start + size] for field in self)) for start in starts
        ]


def _search_top_k(queries: _Block, candidates: _Block, k: int) -> pa.Table:
    results = []
    for query_tile in queries.tiles(TILE_QUERIES):
        heaps = [[] for _ in query_tile.ids]
        for candidate_tile in candidates.tiles(TILE_CANDIDATES):
            _merge_tile(query_tile, candidate_tile, heaps, k)
        results += [
            {"query_id": query_id, "vec_id": ~inverted_id, "score": score}
            for query_id, heap in zip(query_tile.ids.tolist(), heaps)
            for score, inverted_id in heap
        ]
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_pylist(results, schema)


def _merge_tile(queries: _Block, candidates: _Block, heaps: list[list], k: int) -> None:
    """Merge a candidate tile into each query's top-``k`` min-heap of ``(score, ~vec_id)``."""
    lower, upper = _cosine_bounds(queries, candidates)
    is_not_self = queries.ids[:, None] != candidates.ids
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) > k:
        kth_lower_bound = np.partition(
            np.where(is_not_self, lower, -np.inf), -k, axis=1
        )[:, -k]
        thresholds = np.maximum(thresholds, kth_lower_bound)
    needs_rescore = is_not_self & (upper >= thresholds[:, None])

    for row in np.flatnonzero(needs_rescore.any(axis=1)):
        indices = np.flatnonzero(needs_rescore[row])
        products = (candidates.vectors[indices] * queries.vectors[row]).sum(axis=1)
        scores = products / (candidates.norms[indices] * queries.norms[row])
        ids = candidates.ids[indices]
        top_indices = np.lexsort((ids, -scores))[:k]
        for entry in zip(scores[top_indices].tolist(), (~ids[top_indices]).tolist()):
            push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
            push(heaps[row], entry)


def _cosine_bounds(
    queries: _Block, candidates: _Block
) -> tuple[np.ndarray, np.ndarray]:
    # Floating-point matrix multiplication is fastest, and float32 is exact for integers up to 2^24.
    dtype = (
        np.float32 if queries.codes.shape[1] * INT8_MAX**2 <= 1 << 24 else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * queries.scales[:, None] * candidates.scales
    margins = queries.errors[:, None] * (1 + candidates.errors) + candidates.errors
    return estimates - margins, estimates + margins
