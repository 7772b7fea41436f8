"""Aggregate wide rows in tasks of bounded size, even when keys are heavily skewed.

Spark uses sort-based aggregation for strings and structs. By default it sorts each input split in
full and shuffles partial results several times wider than the rows, so large tables spill on both
sides of the shuffle. This module shuffles the raw rows instead and sorts them once, in small tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from flightfold.functions.sql import aliased_columns, is_in
from flightfold.session import get_parallelism

# Sorting this many schedule rows uses about 100 MB.
TASK_ROWS = 2**17

# Count rows per hash bucket of keys to bound the data collected to the driver.
_NUM_BUCKETS = 2**14


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn``, which must start with an aggregation and treat keys independently.

    Rows are counted eagerly and repartitioned by key into as many partitions as needed, so
    groupings and windows within a key need no further shuffle. Hot keys too large for one task skip
    the repartition and are aggregated separately to benefit from map-side combining. Streaming
    DataFrames are passed directly to ``aggregate_fn``.
    """
    if rows.isStreaming:
        return aggregate_fn(rows)
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_NUM_BUCKETS})"
    bucket_sizes_df = rows.groupBy(*aliased_columns(bucket=bucket_expr)).agg(
        *aliased_columns(size="count(1)")
    )
    [(total_rows, large_buckets)] = bucket_sizes_df.selectExpr(
        "coalesce(sum(size), 0)",
        f"collect_list(struct(bucket, size)) FILTER (WHERE size > {TASK_ROWS})",
    ).collect()
    if total_rows <= TASK_ROWS:
        return aggregate_fn(rows)
    num_partitions = max(
        get_parallelism(rows.sparkSession), total_rows // TASK_ROWS + 1
    )
    hot_buckets = [
        bucket
        for bucket, size in large_buckets
        if size > TASK_ROWS + 2 * total_rows // _NUM_BUCKETS
    ]
    is_hot = is_in(bucket_expr, hot_buckets)
    non_skewed_df = aggregate_fn(
        rows.filter(f"NOT ({is_hot})").repartition(num_partitions, *keys)
    )
    return (
        non_skewed_df.union(aggregate_fn(rows.filter(is_hot)))
        if hot_buckets
        else non_skewed_df
    )
