"""A Bloom filter stored as a table of 64-bit words, so it need not fit in a single task.

Each value sets a few bits of one word. The columns are ``words`` (the filter length), ``word``
(the word index) and ``bits``. Filters of different lengths can share one table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightfold.functions.sql import aliased_columns
from flightfold.storage.scratch import WriteResult, materialize

# This load gives a false positive rate of about 1 in 3,500.
VALUES_PER_WORD = 2
_BITS_PER_VALUE = 8

# Size cap for broadcast filters. Once it is reached, more values raise the false positive rate.
_MOST_BROADCAST_WORDS = 2**20


def _word_index(value: str) -> str:
    return f"pmod(xxhash64({value}), words)"


def _bit_mask(value: str) -> str:
    hash_expr = f"xxhash64({value}, words)"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BITS_PER_VALUE)
    )
    return f"({' | '.join(bit_exprs)})"


def build_filter(rows: DataFrame, column: str, words: int) -> DataFrame:
    """Build a Bloom filter of length ``words`` over ``column``, returning its non-zero words."""
    values_df = rows.selectExpr(column, f"{words}L AS words")
    return merge_filters(
        values_df.select(
            "words", *aliased_columns(word=_word_index(column), bits=_bit_mask(column))
        )
    )


def merge_filters(filters_df: DataFrame) -> DataFrame:
    return filters_df.groupBy("words", "word").agg(
        *aliased_columns(bits="bit_or(bits)")
    )


def might_contain(
    rows: DataFrame, column: str, filters_df: DataFrame, filter_lengths: Sequence[int]
) -> DataFrame:
    """Return each distinct value with a ``maybe`` flag, false only if no filter contains it."""
    lengths_sql = ", ".join(f"{length}L" for length in filter_lengths or [1])
    return (
        rows.selectExpr(column, f"explode(array({lengths_sql})) AS words")
        .select(
            column,
            "words",
            *aliased_columns(word=_word_index(column), mask=_bit_mask(column)),
        )
        .join(filters_df, ["words", "word"], "left")
        .groupBy(column)
        .agg(*aliased_columns(maybe="bool_or((bits & mask) <=> mask)"))
    )


def with_bloom_flag(rows: DataFrame, column: str, seen: WriteResult) -> DataFrame:
    """Add a ``maybe`` flag that is false only if the row's value is absent from ``seen``.

    Null is treated as a regular value. ``rows`` is never shuffled, however large ``seen`` is.
    """
    words = min(seen.count // VALUES_PER_WORD + 1, _MOST_BROADCAST_WORDS)
    filter_df = materialize(build_filter(seen.rows, column, words).drop("words"))
    return (
        rows.selectExpr("*", f"{words}L AS words")
        .select("*", *aliased_columns(word=_word_index(column), mask=_bit_mask(column)))
        .join(filter_df.hint("broadcast"), "word", "left")
        .selectExpr(*rows.columns, "(bits & mask) <=> mask AS maybe")
    )
