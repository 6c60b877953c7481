"""Test that incrementally hashing text parts matches hashing the full text."""

import hashlib

from crawlgauge.llm.digests import digest_parts
from tests.compare import assert_rows_equal

PARTS_SCHEMA = "key long, part int, text string, n long"


def test_hashes_parts_in_order_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    parts_by_key = {1: [f"é{i}😷" for i in range(50)], 2: [""], None: ["a", "", "a"]}
    rows = [
        (key, part, text, 1)
        for key, texts in parts_by_key.items()
        for part, text in enumerate(texts)
    ]
    expected = [
        (key, hashlib.sha256("".join(texts).encode()).hexdigest(), len(texts))
        for key, texts in parts_by_key.items()
    ]
    parts_df = spark.createDataFrame(rows[::-1], PARTS_SCHEMA)
    assert_rows_equal(digest_parts(parts_df, "key", "part", ["text"], ["n"]), expected)
    assert digest_parts(parts_df.limit(0), "key", "part", ["text"], ["n"]).isEmpty()
