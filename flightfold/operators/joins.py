"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightfold.functions.sql import aliased_columns, all_not_null
from flightfold.session import get_parallelism
from flightfold.storage.paths import SharedPath

BROADCAST_MAX_BYTES = 16 * 2**20
BROADCAST_MAX_FILES = 256


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files of ``rows`` are small; otherwise the join shuffles.

    Intended for a stored table, or a projection of one that is at most a few times its size.
    """
    files = rows.inputFiles()
    if not 0 < len(files) <= BROADCAST_MAX_FILES:
        return rows
    total_bytes = sum(
        SharedPath.of_uri(rows.sparkSession, file).size() for file in files
    )
    return rows.hint("broadcast") if total_bytes <= BROADCAST_MAX_BYTES else rows


def splittable_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    AQE only splits joins that read both sides directly from a shuffle and whose partitioning is not
    needed downstream. An adjacent join or aggregation on the same keys would break one of these
    conditions, so the key hash is added as an extra join key to force dedicated shuffles.
    """
    hash_expr = f"xxhash64({', '.join(keys)}) AS _key_hash"
    left_df = rows.selectExpr("*", hash_expr)
    right_df = other.selectExpr("*", hash_expr)
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")


def semi_join_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` exists in a stored table, avoiding a shuffle if it is small."""
    keys_df = broadcast_if_small(stored.select(key))
    return splittable_join(rows, keys_df, [key], "left_semi").select(*rows.columns)


def lookup(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys``, spreading rows with a null key across partitions to avoid skew."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    left_df = rows.selectExpr(
        "*", f"IF({all_not_null(*keys)}, {hash_expr}, xxhash64(*)) AS _key_hash"
    )
    right_df = other.selectExpr("*", f"{hash_expr} AS _key_hash")
    return left_df.join(right_df, ["_key_hash", *keys], "left").drop("_key_hash")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: str
) -> DataFrame:
    """Add group aggregates like a window over ``keys``, without forcing a group into one task.

    Rows are salted by ``spread_by``, which should vary within large groups. A group's aggregates
    are replicated only to the salts it uses, so there are never more copies than rows.
    Rows with a null key are dropped.
    """
    num_salts = 4 * get_parallelism(rows.sparkSession)
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {num_salts}) AS _salt"
    )
    aggregates_df = (
        salted_df.groupBy(*keys)
        .agg(*aliased_columns(**aggregates, _salts="collect_set(_salt)"))
        .selectExpr(*keys, *aggregates, "explode(_salts) AS _salt")
    )
    return salted_df.join(aggregates_df, [*keys, "_salt"]).drop("_salt")
