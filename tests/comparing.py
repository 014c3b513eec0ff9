"""Helpers for comparing job output with DuckDB reference results on the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each table in ``tables_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, with timestamps as epoch microseconds and NaN as a string."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(map(_normalize_nan, column.to_pylist()) for column in columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, regardless of order."""
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(result_df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the SQL result; only a trailing ``score`` is approximate."""
    actual = result_df.toArrow()
    expected = run_sql(tables_dir, sql)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} != {_normalize_schema(expected)}"
    if actual.column_names[-1] != "score":
        assert_same_rows(rows_of(actual), rows_of(expected))
        return
    for actual_row, expected_row in zip(
        sorted(rows_of(actual)), sorted(rows_of(expected)), strict=True
    ):
        assert actual_row[:-1] == expected_row[:-1] and math.isclose(
            actual_row[-1], expected_row[-1]
        ), f"{actual_row} != {expected_row}"


def _normalize_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]
