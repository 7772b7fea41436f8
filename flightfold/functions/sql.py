"""Helpers for converting between Python values, SQL expression strings and DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from flightfold.schemas import Schema

# The dollar sign is escaped because Spark would expand "${...}" as a variable.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Any) -> str:
    """Render a Python value as a SQL literal. As in PySpark, a naive datetime is local time."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.astimezone(timezone.utc).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(expression: str, values: Iterable[Any]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def all_not_null(*expressions: str) -> str:
    """Build a predicate that is true when all the expressions are non-null."""
    return (
        " AND ".join(f"{expression} IS NOT NULL" for expression in expressions)
        or "true"
    )


def record(**fields: str) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def records(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an array of structs for use with ``inline``."""
    return f"array({', '.join(record(**fields) for fields in rows)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame, such as watermarks or a run report, without Python workers."""
    typed_rows = (
        {
            name: f"CAST({literal(value)} AS {schema[name]})"
            for name, value in zip(schema, row)
        }
        for row in rows or [[None] * len(schema)]
    )
    return spark.sql(f"SELECT inline({records(typed_rows)}) WHERE {bool(rows)}")
