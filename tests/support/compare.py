"""Order-insensitive result comparison, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.sources.tables import SCHEMAS


def to_tuples(
    table: DataFrame | pa.Table, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Collect the rows as a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        )
        assert (
            matches
        ), f"got {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame's columns and rows match the SQL result, and return the row count."""
    expected = run_sql(sql, data_dir)
    assert sorted(actual.columns) == sorted(
        expected.column_names
    ), expected.column_names
    actual_table = actual.toArrow()
    expected = expected.select(actual.columns)
    assert_same_rows(
        _remove_exact_matches(actual_table, expected),
        _remove_exact_matches(expected, actual_table),
    )
    return len(expected)


def _remove_exact_matches(left: pa.Table, right: pa.Table) -> list[tuple]:
    """Return `left EXCEPT ALL right`, so that few rows need an approximate comparison."""
    with duckdb.connect() as conn:
        conn.register("these", left)
        conn.register("those", right)
        return conn.sql("FROM these EXCEPT ALL FROM those").fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
