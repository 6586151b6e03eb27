"""Compare results as multisets of rows, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting only `columns` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return _sort_rows(zip(*column_values))


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `input_dir`."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match, with a tolerance for doubles because sums depend on input order."""
    actual_rows = collect_sorted_rows(result_df)
    expected_rows = _sort_rows(expected)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _rows_match(*pair)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str | Path) -> int:
    """Assert that columns and rows match the DuckDB query result, and return the row count."""
    expected = run_sql(sql, input_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_sorted_rows(expected))
    return expected.num_rows


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None:
            return (0,)
        return (2,) if value != value else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _rows_match(left: tuple, right: tuple) -> bool:
    return left == right or (
        len(left) == len(right) and all(map(_values_match, left, right))
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
