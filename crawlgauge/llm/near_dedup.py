"""Cluster exact and near-duplicate documents using DartMinHash with LSH banding.

1. Identical texts are deduplicated by digest, and each text gets one bucket key per signature band.
2. Each bucket with multiple texts picks the text with the most collisions as its pivot. Buckets
   sharing a pivot form a candidate group, so a text is shuffled a few times, not once per band.
3. Tasks compute exact similarity within each group and emit one edge per text, never all pairs.
4. The connected components of these edges are the duplicate classes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.llm import darts
from crawlgauge.llm.arrays import to_list_array, slice_text_batches
from crawlgauge.llm.expressions import text_or_empty
from crawlgauge.operators.components import component_labels, relabel
from crawlgauge.operators.graph import digest
from crawlgauge.operators.skew import make_bloom_prefilter, lookup
from crawlgauge.sources.workspace import materialize_and_release

# Per-row overhead added to a text's size, for block sizing and signature computation respectively.
BLOCK_ROW_BYTES = 256
SIGNATURE_ROW_BYTES = 8 << 10

# Maximum number of (id, digest) pairs to broadcast when removing duplicates.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are near duplicates if the weighted Jaccard similarity of their shingles (see
    ``darts.shingle``) is at least ``threshold``. With the default bands, a pair shares a bucket
    with probability 0.997 at similarity 0.8, and 0.99996 at 0.85. Candidate groups are compared in
    blocks of about ``block_bytes`` of text, which affects partitioning but not results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 8
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if not 0 < self.n_bands * self.band_rows <= darts.FIELD_SIZE:
            raise ValueError(
                f"a signature has from 1 to {darts.FIELD_SIZE} coordinates"
            )
        if not 0 < self.block_bytes <= 4 << 20:
            raise ValueError("block_bytes must be above 0 and at most 4 MiB")


def assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, is_representative)`` for every row of ``docs``.

    A class is a connected component of near duplicates. Its representative is the row with the
    smallest id, which becomes the ``class_id``; null ids sort last, and ties are broken by text
    digest. Rows with the same id and text get the same result, and each counts towards the size.
    Null texts and texts without words are duplicates of each other. Other columns are ignored.
    """
    return _cluster_documents(docs, config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one representative row per class (see ``assign_duplicate_classes``).

    All columns are preserved. If several rows share the representative's id and text, an arbitrary
    one is kept.
    """
    join_key = F.struct("doc_id", "key").alias("identity")
    duplicates = materialize_and_release(
        _cluster_documents(docs, config)
        .filter(F.col("class_size") > 1)
        .groupBy(join_key, "is_representative")
        .count()
        .filter(~F.col("is_representative") | (F.col("count") > 1))
    )
    n_keys, n_repeated_reps = duplicates.agg(
        F.count("*"), F.count_if("is_representative")
    ).first()
    if n_keys <= MAX_BROADCAST_ROWS:
        duplicates = F.broadcast(duplicates)

    rows = docs.select(F.struct("*").alias("row"), "doc_id", _text_key()).select(
        "row", join_key
    )
    deduplicated = rows.join(duplicates, "identity", "left_anti")
    if n_repeated_reps:
        repeated_reps = rows.join(
            duplicates.filter("is_representative"), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_reps.dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def _text_key() -> Column:
    return digest(text_or_empty()).alias("key")


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", _text_key(), text_or_empty().alias("text"))
    sketches = materialize_and_release(
        texts.select(
            "doc_id",
            "key",
            (F.octet_length("text").cast("long") + BLOCK_ROW_BYTES).alias("n_bytes"),
            _lsh_buckets(F.col("text"), config).alias("buckets"),
        )
    )
    edges = _find_duplicate_edges(
        _build_candidate_groups(sketches), texts.drop("doc_id"), config
    )
    rows = sketches.select("doc_id", "key", F.col("key").alias("group"))
    rows = materialize_and_release(relabel(rows, "group", component_labels(edges)))

    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "key")
    groups = rows.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    return lookup(rows, groups, ["group"]).select(
        "doc_id",
        "key",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (sort_key == F.col("first")).alias("is_representative"),
    )


def _lsh_buckets(text: Column, config: SimilarityConfig) -> Column:
    @F.arrow_udf("array<long>")
    def compute_band_keys(texts: pa.Array) -> pa.Array:
        keys = np.empty((len(texts), config.n_bands), np.int64)
        for batch_slice in slice_text_batches(texts, row_bytes=SIGNATURE_ROW_BYTES):
            sets = darts.shingle(texts[batch_slice], config.shingle_words)
            signatures = darts.compute_signatures(
                sets, config.n_bands * config.band_rows
            )
            keys[batch_slice] = darts.band_keys(signatures, config.n_bands)
        return to_list_array(keys)

    return compute_band_keys(text)


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``(pivot, key, n_bytes)`` such that texts sharing a bucket also share a pivot."""
    postings = sketches.dropDuplicates(["key"]).select(
        "key", "n_bytes", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize_and_release(
        postings.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    collisions = materialize_and_release(
        lookup(
            postings.transform(make_bloom_prefilter(shared_buckets.select("bucket"))),
            shared_buckets,
            ["bucket"],
        )
        .groupBy("key", "n_bytes")
        .agg(F.sum("count").alias("n_met"), F.collect_list("bucket").alias("buckets"))
        .select("key", "n_bytes", "n_met", F.explode("buckets").alias("bucket"))
    )
    most_connected = F.max(F.struct("n_met", "key"))
    pivots = collisions.groupBy("bucket").agg(most_connected.key.alias("pivot"))
    members = lookup(collisions, pivots, ["bucket"]).select("pivot", "key", "n_bytes")
    return materialize_and_release(members.distinct())


def _find_duplicate_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(key, root)`` edges that connect all near duplicates within each candidate group.

    The first pass clusters each block independently, with the pivot replicated to every block. This
    resolves single-block groups and connects most of a large duplicate class to its pivot. Those
    texts need no comparison with each other, so the second pass only compares the remaining texts
    against the other blocks.
    """
    keys = members.select("key")
    texts = materialize_and_release(
        texts.transform(make_bloom_prefilter(keys))
        .dropDuplicates(["key"])
        .join(keys, "key", "left_semi")
    )

    def count_blocks(n_bytes: Column) -> Column:
        return F.ceil(F.sum(n_bytes) / config.block_bytes)

    def assign_block(n_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("key"), n_blocks_col)

    def block_range(stop: Column) -> Column:
        return F.sequence(F.lit(0), stop - 1)

    n_bytes = F.col("n_bytes")
    is_matched = F.col("joined")
    block_counts = members.groupBy("pivot").agg(count_blocks(n_bytes).alias("n_blocks"))
    all_blocks = block_range(F.col("n_blocks"))
    target_blocks = F.when(is_matched, all_blocks).otherwise(
        F.array(assign_block("n_blocks"))
    )
    assignments = (
        lookup(members, block_counts, ["pivot"])
        .withColumn("joined", F.col("key") == F.col("pivot"))
        .withColumn("tile", F.explode(target_blocks))
    )
    intra_block = _cluster_tiles(assignments, texts, config)
    large_groups = intra_block.filter(F.col("n_blocks") > 1)
    if large_groups.filter(F.col("root") != F.col("pivot")).isEmpty():
        return intra_block.select("key", "root")

    large_groups = large_groups.select(
        "pivot", "key", "n_bytes", (F.col("root") == F.col("pivot")).alias("joined")
    ).distinct()
    n_unmatched = F.col("n_left")
    n_matched = F.col("n_joined")
    block_counts = large_groups.groupBy("pivot").agg(
        count_blocks(F.when(~is_matched, n_bytes)).alias("n_left"),
        count_blocks(F.when(is_matched, n_bytes)).alias("n_joined"),
    )
    block = F.when(is_matched, n_unmatched + assign_block("n_joined")).otherwise(
        assign_block("n_left")
    )
    n_target_blocks = F.when(is_matched, n_unmatched).otherwise(n_unmatched + n_matched)
    assignments = (
        lookup(large_groups, block_counts.filter(n_unmatched > 0), ["pivot"])
        .withColumn("block", block)
        .withColumn("other", F.explode(block_range(n_target_blocks)))
        .filter(F.col("block") != F.col("other"))
        .select(
            "pivot",
            "key",
            "joined",
            F.sort_array(F.array("block", "other")).alias("tile"),
        )
    )
    cross_block = _cluster_tiles(assignments, texts, config)
    return intra_block.select("key", "root").union(cross_block.select("key", "root"))


def _cluster_tiles(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Cluster each tile and add each text's ``root``, which is the pivot if they are connected."""

    @F.arrow_udf("array<int>")
    def find_roots(tiles: pa.Array, seed_flags: pa.Array) -> pa.Array:
        roots = [
            darts.cluster_similar_sets(
                darts.shingle(tile.values, config.shingle_words),
                is_seed.values.to_numpy(zero_copy_only=False),
                config.threshold,
            ).astype(np.int32)
            for tile, is_seed in zip(tiles, seed_flags)
        ]
        return pa.array(roots, pa.list_(pa.int32()))

    def with_root(member: Column, root_idx: Column) -> Column:
        root_key = F.when(root_idx < 0, F.col("pivot")).otherwise(members[root_idx].key)
        return member.dropFields("text").withField("root", root_key)

    members = F.col("guests")
    return materialize_and_release(
        lookup(assignments, texts, ["key"])
        .groupBy("pivot", "tile")
        .agg(
            F.collect_list(F.struct(*assignments.drop("tile").columns, "text")).alias(
                "guests"
            )
        )
        .withColumn("roots", find_roots(members.text, members.joined))
        .select(F.inline(F.zip_with(members, "roots", with_root)))
    )
