"""Bounded, deterministic sampling for fitting models and dictionaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_OVERSAMPLING_FACTOR = 1.25


def uniform_hash(*keys: str) -> Column:
    """Hash the key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys, lit("sample")), 11) / 2.0**53


def take_lowest_ranked(
    df: DataFrame, rank: Column, expected_below: float, limit: int
) -> DataFrame:
    """Return up to ``limit`` lowest-ranked rows, most of which should be below ``expected_below``.

    Tasks filter out higher ranks first, so their combined output does not grow with the table.
    """
    return (
        df.filter(rank <= expected_below * _OVERSAMPLING_FACTOR)
        .orderBy(rank, *df.columns)
        .limit(limit)
    )


def bounded_sample(df: DataFrame, key: str, total_rows: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` out of ``total_rows`` rows by the hash of their key."""
    return take_lowest_ranked(df, uniform_hash(key) * total_rows, limit, limit)


def middle_excerpt(text_col: str, max_chars: int) -> Column:
    """Return up to ``max_chars`` from the middle of a text, to avoid headers and footers.

    Null becomes an empty string.
    """
    start = greatest(floor((length(text_col) - max_chars) / 2), lit(0)) + 1
    return coalesce(substring(text_col, start, lit(max_chars)), lit(""))
