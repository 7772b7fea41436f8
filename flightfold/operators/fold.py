"""Merge each key's rows into one, taking the last non-null value of every column.

Values are selected by the maximum ``(position, value)`` pair, so ties on position resolve to the
greatest value. ``max`` is associative, commutative and idempotent: Spark aggregates hot keys on
the map side, and the result is unaffected by arrival order or duplicate rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from flightfold.functions.sql import aliased_columns, union_all
from flightfold.operators.grouping import aggregate_by_key

POSITION_COLUMN = "_position"
VALUE_POSITIONS_COLUMN = "value_positions"


def _sortable_bytes(column: str, dtype: str) -> str:
    if dtype == "string":
        escaped = rf"replace({column}, '\u0000', '\u0000\u0001')"
        return f"concat(binary({escaped}), X'0000')"
    if dtype not in ("timestamp", "bigint", "int"):
        raise TypeError(f"cannot order a fold by {column} of type {dtype}")
    bigint_expr = (
        f"unix_micros({column})" if dtype == "timestamp" else f"bigint({column})"
    )
    return f"unhex(lpad(hex({bigint_expr} ^ shiftleft(1L, 63)), 16, '0'))"


def with_position(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's position: a binary sort key over the ``order_by`` columns, nulls first.

    The position is repeated for every folded column, and a single byte string is much cheaper to
    copy and compare than a struct of the columns.
    """
    dtypes = dict(rows.dtypes)
    key_parts = (
        f"coalesce(concat(X'01', {_sortable_bytes(c, dtypes[c])}), X'00')"
        for c in order_by
    )
    return rows.selectExpr("*", f"concat({', '.join(key_parts)}) AS {POSITION_COLUMN}")


def _latest_value_struct(
    value: str, position: str = POSITION_COLUMN, where: str | None = None
) -> str:
    predicate = f"{value} IS NOT NULL" + (f" AND ({where})" if where else "")
    return f"(max(struct({position} AS position, {value} AS value)) FILTER (WHERE {predicate}))"


def last_non_null(value: str, where: str | None = None) -> str:
    """Return a SQL aggregate for the last non-null value, optionally filtered by ``where``.

    Requires the position column added by ``with_position``.
    """
    return f"{_latest_value_struct(value, where=where)}.value"


def plain_fold(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Iterable[str],
    **aggregates: str,
) -> DataFrame:
    """Run ``fold`` without skew handling, as the first step of an ``aggregate_by_key`` callback."""
    last_value_exprs = {column: last_non_null(column) for column in columns}
    return (
        with_position(rows, order_by)
        .groupBy(*keys)
        .agg(*aliased_columns(**last_value_exprs, **aggregates))
    )


def fold(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Iterable[str],
    **aggregates: str,
) -> DataFrame:
    """Return one row per key with the last non-null ``columns`` and any extra aggregates.

    Also supports streaming DataFrames.
    """
    column_names = list(columns)
    return aggregate_by_key(
        rows,
        keys,
        lambda df: plain_fold(df, keys, order_by, column_names, **aggregates),
    )


def resumable_fold(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    earlier: DataFrame | None = None,
    **aggregates: str,
) -> DataFrame:
    """Run ``fold`` and retain each value's position so new rows can be merged incrementally.

    Passing an ``earlier`` result is equivalent to folding its source rows together with ``rows``.
    Each extra aggregate must therefore read the column it writes, e.g. ``n="sum(n)"``.

    Most values share the latest position, so it is stored once at the end of the positions array
    and their own entries are null.
    """
    combined_df = rows if earlier is None else union_all([rows, earlier])

    def build_position_expr(index: int) -> str:
        stored_position = f"coalesce({VALUE_POSITIONS_COLUMN}[{index}], get({VALUE_POSITIONS_COLUMN}, {len(columns)}))"
        return (
            POSITION_COLUMN
            if earlier is None
            else f"IF({VALUE_POSITIONS_COLUMN} IS NULL, {POSITION_COLUMN}, {stored_position})"
        )

    def aggregate_latest_values(df: DataFrame) -> DataFrame:
        latest_exprs = {
            column: _latest_value_struct(column, build_position_expr(index))
            for index, column in enumerate(columns)
        }
        return (
            with_position(df, order_by)
            .groupBy(*keys)
            .agg(*aliased_columns(**latest_exprs, **aggregates))
        )

    value_exprs = (f"{column}.value AS {column}" for column in columns)
    positions = ", ".join(f"{column}.position" for column in columns)
    older_positions = (
        f"transform({VALUE_POSITIONS_COLUMN}, it -> IF(it = _latest, NULL, it))"
    )
    return (
        aggregate_by_key(combined_df, keys, aggregate_latest_values)
        .selectExpr(
            *keys,
            *value_exprs,
            *aggregates,
            f"array({positions}) AS {VALUE_POSITIONS_COLUMN}",
        )
        .selectExpr("*", f"array_max({VALUE_POSITIONS_COLUMN}) AS _latest")
        .selectExpr(
            *keys,
            *columns,
            *aggregates,
            f"concat({older_positions}, array(_latest)) AS {VALUE_POSITIONS_COLUMN}",
        )
    )
