"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

from collections import Counter
from datetime import datetime, timezone
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flightfold.schemas import TABLES


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(location, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def arrow(result) -> pa.Table:
    if isinstance(result, pa.Table):
        return result
    return (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )


def rows(result) -> list[dict]:
    """Convert a result to a list of dicts, normalizing timezone-aware timestamps to UTC."""
    if isinstance(result, list):
        return result

    def normalize_timezone(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(timezone.utc) if is_tz_aware else value

    return [
        {k: normalize_timezone(v) for k, v in row.items()}
        for row in arrow(result).to_pylist()
    ]


def values(result, *columns: str) -> list[tuple]:
    """Return the given columns (by default, all) as sorted tuples, nulls first."""
    records = [tuple(row[column] for column in columns or row) for row in rows(result)]
    return sorted(records, key=_sort_key)


def _sort_key(row: tuple) -> list:
    non_floats = [
        (v is not None, v) for v in row if not isinstance(v, float) and v is not None
    ]
    return [
        [v is not None for v in row],
        non_floats,
        [v for v in row if isinstance(v, float)],
    ]


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return all(
        (
            isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(one, other)
    )


def assert_same_rows(actual, expected, ignore_columns: tuple[str, ...] = ()) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual, expected = rows(actual), rows(expected)
    columns = [
        name for name in (actual or expected or [{}])[0] if name not in ignore_columns
    ]
    actual_rows = values(actual, *columns)
    expected_rows = values(expected, *columns)
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_approx_equal, actual_rows, expected_rows)
    ):
        return
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows, expected {len(expected_rows)}; columns {columns}\n"
        f"{unexpected.total()} surplus, such as {list(unexpected)[:2]}\n"
        f"{missing.total()} missing, such as {list(missing)[:2]}"
    )


def assert_same_table(actual, expected) -> None:
    """Assert that both results have the same rows and schema (column names, order and types)."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        def normalize_type(data_type: pa.DataType) -> str:
            return "instant" if getattr(data_type, "tz", None) else str(data_type)

        return [(field.name, normalize_type(field.type)) for field in table.schema]

    actual, expected = arrow(actual), arrow(expected)
    assert get_column_types(actual) == get_column_types(expected), set(
        get_column_types(actual)
    ) ^ set(get_column_types(expected))
    assert_same_rows(actual, expected)
