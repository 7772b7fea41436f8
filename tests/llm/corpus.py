"""Helpers for building test input. All texts, addresses and vectors are synthetic."""

from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightfold.plain_sql import load_plain_sql

COLUMNS = {
    "documents": dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    ),
    "labels": dict(doc_id="int64", quality="int32", toxic="int32"),
    "pages": dict(page_id="int64", url="string", html="string"),
    "embeddings": dict(vec_id="int64", embedding=pa.list_(pa.float32()), label="int32"),
    "messages": dict(
        message_id="int64",
        channel="string",
        sent_at="int64",
        role="string",
        text="string",
    ),
    "rules": dict(verdict="string", rule="string"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE two",
    "12 + 34",
    "é 😀 \x00 ß",
    "x" * 70_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    id size count row sketch draw copies pool key level digest tile weight found spans tree rank lo
    part spill score pattern
"""

_SYLLABLES = {
    "aa": ["ka", "ki", "to", "mu", "ra", "no"],
    "bb": ["sch", "ung", "ei", "ber", "lö", "en"],
    "cc": ["ли", "на", "ст", "во", "же", "ом"],
}


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with nulls."""
    schema = pa.schema(COLUMNS[name].items())
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with extra columns to check that operators handle name collisions."""
    extra_columns = dict.fromkeys(_CONFLICTING_COLUMNS.split(), lit("extra"))
    return (
        spark.createDataFrame(table(name, rows)).withColumns(extra_columns).coalesce(2)
    )


def stored(folder: Path, name: str, rows: Sequence[tuple]) -> str:
    pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read(location: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{location}/{name}.parquet").to_pylist()
    ]


def run_reference_sql(location: str, name: str, query_name: str) -> pa.Table:
    connection = duckdb.connect(config={"threads": 2})
    connection.execute(f"CREATE VIEW {name} AS FROM '{location}/{name}.parquet'")
    return connection.sql(load_plain_sql(query_name)).to_arrow_table()


def reference_connected_components(items: dict, is_linked: Callable) -> list[tuple]:
    """Return ``(id, degree, smallest reachable id)`` for each item by comparing all pairs."""
    degrees, component = dict.fromkeys(items, 0), {key: key for key in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            low, high = sorted((component[left], component[right]))
            if low != high:
                component = {
                    key: low if root == high else root
                    for key, root in component.items()
                }
    return sorted((key, degrees[key], component[key]) for key in items)
