"""Joins and row expansion that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. Gives a 2% false positive rate at 30 million keys.
FILTER_WORDS = 1 << 22

# Maximum number of short keys, such as paths, to broadcast directly.
MAX_BROADCAST_KEYS = 500_000

# Maximum number of copies of a row that a task generates per chunk.
REPEATS_PER_CHUNK = 1_000


def lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup ``table`` with one row per key.

    Adaptive query execution (AQE) broadcasts the table if its runtime size allows, and otherwise
    splits skewed partitions. Splitting requires both sides to come directly from a shuffle, which
    isn't true of an aggregate on the same keys. Adding the key hash to the join condition forces a
    separate shuffle of the table, and lets the sort compare numbers instead of URLs with a common
    prefix.
    """
    key_hash = F.xxhash64(*keys)
    right_keys = {key: f"_their_{key}" for key in ("_key_hash", *keys)}
    table = table.withColumn("_key_hash", key_hash).withColumnsRenamed(right_keys)
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = df.withColumn("_key_hash", key_hash).join(table, conditions, how)
    return joined.drop("_key_hash", *right_keys.values())


def broadcast_join_stats(
    df: DataFrame, stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Broadcast join ``stats`` to avoid shuffling ``df``.

    ``stats`` should have a small, fixed number of rows per crawl.
    """
    joined = df.join(F.broadcast(stats), list(by))
    return joined.select(*df.columns, *stats.drop(*by).columns)


def with_bloom_flag(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a flag that is true if a row's key is in ``keys``, with occasional false positives.

    Broadcasts a Bloom filter, so ``df`` isn't shuffled. The filter's size is bounded regardless of
    the number of keys; more keys only raise the false positive rate.
    """
    key_hash = F.xxhash64(*keys.columns)
    hash_col = F.col("_hash")
    word = F.pmod(hash_col, F.lit(FILTER_WORDS))
    bit_indices = (
        F.shiftright(hash_col, n).bitwiseAND(63).cast("int") for n in (40, 46, 52, 58)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), i) for i in bit_indices
    )
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
    words = keys.select(key_hash.alias("_hash")).groupBy(word.alias("_word"))
    return (
        df.withColumn("_hash", key_hash)
        .join(
            F.broadcast(words.agg(F.bit_or(mask).alias("_bits"))),
            word == F.col("_word"),
            "left",
        )
        .withColumn(name, F.bitwise_not("_bits").bitwiseAND(mask) == 0)
        .drop("_hash", "_word", "_bits")
    )


def make_bloom_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prefilters rows with :func:`with_bloom_flag` before an exact join."""
    return (
        lambda df: with_bloom_flag(df, keys, "_likely")
        .filter("_likely")
        .drop("_likely")
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep exactly the rows whose key is in the distinct ``keys``. Reads ``keys`` several times."""
    if keys.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return df.transform(make_bloom_prefilter(keys)).join(
        keys, keys.columns, "left_semi"
    )


def weighted_count(condition: Column | None = None) -> Column:
    """Count rows weighted by ``n_rows``, optionally only those matching ``condition``."""
    n_rows = F.col("n_rows")
    return F.sum(
        n_rows if condition is None else F.when(condition, n_rows).otherwise(0)
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each row's occurrence count as ``n_rows``."""
    return df.groupBy(df.columns).agg(F.count("*").alias("n_rows"))


def repeat_rows(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Repeat each row ``n_rows`` times (must be at least 1), spreading large counts across tasks.

    Rebalancing requires a shuffle. For wide rows, pass a cheap DataFrame with the same ``n_rows``
    as ``counts``: if no count exceeds ``REPEATS_PER_CHUNK``, the shuffle is skipped.
    """
    n_rows = F.col("n_rows")
    chunk_size = F.lit(REPEATS_PER_CHUNK)
    chunks = df.withColumn(
        "_left", F.explode(F.sequence(n_rows, F.lit(1), -chunk_size))
    )
    if counts is None or counts.agg(F.bool_or(n_rows > chunk_size)).first()[0]:
        chunks = chunks.hint("rebalance")
    copies = F.array_repeat(F.lit(True), F.least("_left", chunk_size).cast("int"))
    return chunks.withColumn("_copy", F.explode(copies)).drop(
        "n_rows", "_left", "_copy"
    )
