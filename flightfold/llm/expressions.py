"""Text column expressions that run entirely in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    split,
    transform,
    translate,
)

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), _WHITESPACE_PATTERN), "")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda x: body(x))[0]
