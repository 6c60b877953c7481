"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import json
import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlgauge.sources.schemas import SCHEMAS

# Values that were rounded to nine decimals may differ by one unit in the last place.
TOLERANCE = {"rel_tol": 1e-9, "abs_tol": 1.1e-9}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return pa.table(connection.sql(sql).arrow())


def read_report(output_dir: Path | str, name: str) -> list[dict]:
    """Read the rows of a job's latest JSON Lines report."""
    with max(Path(output_dir, "reports", name).glob("*.jsonl")).open(
        encoding="utf-8"
    ) as lines:
        return [json.loads(line) for line in lines]


def tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to plain tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    normalized = [
        tuple(v.timestamp() if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalized, key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual = tuples(actual)
    expected = tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows_equal(actual, expected)


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, **TOLERANCE)
    return got == wanted
