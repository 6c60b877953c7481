"""Builders and helpers for small test document tables. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge import llm
from tests.compare import assert_rows_equal

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "count doc group identity ids kept key label length line n_lines n_words piece position result"
    " row score spans words _key_hash"
).split()


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate random text in ten-word sentences, with a line break after every third sentence."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = (
        ".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " " for i in range(n_words)
    )
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(". \n") + "."
    )


def make_edge_case_rows() -> list[tuple]:
    """Build ``(doc_id, text)`` rows: nulls, empty and very long texts, duplicate rows and IDs."""
    return [
        (1, generate_text(80, 1)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c\n"),
        (5, generate_text(40_000, 2)),
        (6, "x" * 50_000),
        (7, "山川 😷 é \x00 <|endoftext|> it's  \n\n 12"),
        (8, generate_text(60, 3)),
        (8, generate_text(60, 3)),
        (8, generate_text(60, 4)),
        (None, generate_text(70, 5)),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 1, generate_text(80, 1)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
            pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_sample_rows(data_dir: str) -> list[tuple]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]


def assert_matches_definition(
    result_df: DataFrame, job_name: str, data_dir: str, table_name: str
) -> None:
    """Assert that a job's result matches its reference SQL file, run in DuckDB on one table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        sql = (
            Path(llm.__file__).with_name(f"{job_name}.sql").read_text(encoding="utf-8")
        )
        expected = pa.table(connection.sql(sql).arrow())
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
