"""Streaming SHA-256 of texts that are split across rows because they may be too large for one."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

RESULTS_PER_BATCH = 1024


def digest_parts(
    parts: DataFrame,
    key_col: str,
    order_col: str,
    text_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute per-key hex digests of ``text_cols``, by ``order_col``, and sums of ``count_cols``.

    Hashing is sequential, so a single task reads all parts of a key. Parts are streamed in batches
    from a sort that can spill to disk, so a full text is never held in memory. Null keys form one
    group; text and count columns must not contain nulls.
    """
    schema = parts.select(key_col, *text_cols, *count_cols).schema.toNullable()

    def digest_group(key: object, rows: Iterator[dict]) -> dict:
        digests = {name: hashlib.sha256() for name in text_cols}
        sums = dict.fromkeys(count_cols, 0)
        for row in rows:
            for name, digest in digests.items():
                digest.update(row[name].encode())
            for name in count_cols:
                sums[name] += row[name]
        return {key_col: key, **sums} | {
            name: digest.hexdigest() for name, digest in digests.items()
        }

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (digest_group(*group) for group in groupby(rows, itemgetter(key_col)))
        while chunk := list(islice(results, RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))

    return (
        parts.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInArrow(digest_partition, schema)
    )
