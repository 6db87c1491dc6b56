"""Helpers for comparing a Spark result with a DuckDB reference query over the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from coverledger.sources.tables import TABLE_SCHEMAS

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(result.columns, (SPARK_TYPES.get(dtype, dtype) for dtype in dtypes))
            ),
            result.fetchall(),
        )


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame and the query have the same columns, types and rows, ignoring row order."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of rows are equal, comparing doubles to 12 significant digits."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        float(f"{value:.12g}") for value in row if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted
