"""Running aggregates and as-of joins over ordered groups of any size.

A standard window sorts each group in a single task. Here the rows are first range-partitioned into
balanced, consecutive *blocks*, so a large group spans many blocks. Windows run within each block.
Only a block's first and last group can cross its boundaries, so their totals (at most two rows per
block) are accumulated and broadcast back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from flightfold.functions.sql import aliased_columns, all_not_null, union_all
from flightfold.storage.scratch import materialize, save_to_scratch

_BLOCK_COLUMN = "_block"
_WHOLE_COLUMN = "_whole"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's rows strictly before, or strictly after, each row.

    ``function`` is ``sum`` (0 over no rows), ``max``, or ``nearest`` (the closest non-null value).
    """

    function: str
    value: str
    looks_back: bool

    def over(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        """Build the window expression. Forward-looking aggregates reverse the sort order, since
        only frames that grow from the start are evaluated in linear time."""
        agg_expr = (
            f"last({value}, true)"
            if self.function == "nearest"
            else f"{self.function}({value})"
        )
        sort_order = ", ".join(
            f"{column} {'ASC' if self.looks_back else 'DESC'}" for column in order_by
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{agg_expr} OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {sort_order} {frame})"

    def block_total(self, order_by: Sequence[str]) -> str:
        if self.function != "nearest":
            return f"{self.function}({self.value})"
        agg_func = "max_by" if self.looks_back else "min_by"
        sort_key = f"struct({', '.join(order_by)})"
        return f"{agg_func}({self.value}, {sort_key}) FILTER (WHERE {self.value} IS NOT NULL)"

    def combine(self, current_block: str, other_blocks: str) -> str:
        if self.function == "sum":
            return f"coalesce({current_block}, 0) + coalesce({other_blocks}, 0)"
        merge_func = "greatest" if self.function == "max" else "coalesce"
        return f"{merge_func}({current_block}, {other_blocks})"


def preceding(function: str, value: str) -> RunningAggregate:
    return RunningAggregate(function, value, looks_back=True)


def after(function: str, value: str) -> RunningAggregate:
    return RunningAggregate(function, value, looks_back=False)


@dataclass(frozen=True)
class Ordered:
    """Rows range-partitioned into blocks. Ties on the order columns have no defined order."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordered":
        """Order rows within groups of non-null ``keys``. With no keys, all rows form one group."""
        if not keys:
            df = df.selectExpr("*", f"0 AS {_WHOLE_COLUMN}")
            keys = [_WHOLE_COLUMN]
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        saved = save_to_scratch(
            partitioned_df.selectExpr("*", f"spark_partition_id() AS {_BLOCK_COLUMN}"),
            is_split=f"max({_BLOCK_COLUMN}) > min({_BLOCK_COLUMN})",
        )
        return cls(saved.rows, keys, order_by, bool(saved.totals["is_split"]))

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN, _WHOLE_COLUMN)

    def add(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add one column per running aggregate."""
        df = self.blocks
        if self.is_split:
            df = df.join(
                self._carried(aggregates).hint("broadcast"),
                [_BLOCK_COLUMN, *self.keys],
                "left",
            )
        agg_exprs = {
            name: agg.combine(
                agg.over(agg.value, [_BLOCK_COLUMN, *self.keys], self.order),
                f"_carried_{name}" if self.is_split else "NULL",
            )
            for name, agg in aggregates.items()
        }
        return replace(
            self, blocks=df.select(*self.blocks.columns, *aliased_columns(**agg_exprs))
        )

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Ordered":
        """Filter rows or add columns between two ``add`` calls, keeping the same blocks."""
        df = transform(self.blocks)
        return replace(self, blocks=materialize(df) if self.is_split else df)

    def _edge_rows(self) -> DataFrame:
        """Return the rows of each block's first and last group."""
        if _WHOLE_COLUMN in self.keys:
            return self.blocks
        group_key = f"struct({', '.join(self.keys)})"
        boundary_columns = aliased_columns(
            _head=f"min({group_key})", _tail=f"max({group_key})"
        )
        boundaries_df = (
            self.blocks.groupBy(_BLOCK_COLUMN)
            .agg(*boundary_columns)
            .coalesce(1)
            .hint("broadcast")
        )
        return self.blocks.join(boundaries_df, _BLOCK_COLUMN).filter(
            f"{group_key} = _head OR {group_key} = _tail"
        )

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute carry-over from other blocks in one task, as each block has at most two totals."""
        total_exprs = {
            f"_total_{name}": agg.block_total(self.order)
            for name, agg in aggregates.items()
        }
        carry_exprs = {
            f"_carried_{name}": agg.over(f"_total_{name}", self.keys, [_BLOCK_COLUMN])
            for name, agg in aggregates.items()
        }
        return (
            self._edge_rows()
            .groupBy(_BLOCK_COLUMN, *self.keys)
            .agg(*aliased_columns(**total_exprs))
            .coalesce(1)
            .select(_BLOCK_COLUMN, *self.keys, *aliased_columns(**carry_exprs))
        )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_column: str,
    both_ways: bool = False,
) -> DataFrame:
    """Join each left row to the next right row in time with the same join keys.

    Both sides must have the ``keys`` and a non-null ``time_column``. The result has the left
    columns and the struct ``following``: the first right row at or after the left row's time, with
    ties resolved to the smallest row. With ``both_ways``, ``previous`` is the last right row
    strictly before that time. Null keys never match. Both sides are unioned and sorted, which
    avoids generating candidate row pairs.
    """
    payload = ", ".join(
        [time_column, *(c for c in right.columns if c not in (*keys, time_column))]
    )
    candidates_df = right.filter(all_not_null(*keys)).distinct()
    combined_df = union_all(
        [
            left.selectExpr("*", "xxhash64(*) AS _spread"),
            candidates_df.selectExpr(
                *keys, time_column, f"struct({payload}) AS _match"
            ),
        ]
    )
    match_aggs = {"following": after("nearest", "_match")}
    if both_ways:
        match_aggs["previous"] = preceding("nearest", "_match")
    ordered = Ordered.of(combined_df, keys, [time_column, "_match", "_spread"]).add(
        **match_aggs
    )
    return ordered.rows.filter("_match IS NULL").select(*left.columns, *match_aggs)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, **fractions: float
) -> DataFrame:
    """Compute ``value_count`` and linearly interpolated percentiles of a non-null column per group.

    Ranks a histogram because Spark's ``percentile`` collects a group's distinct values in one task.
    """
    histogram_df = df.groupBy(*keys, value_column).agg(
        *aliased_columns(_equal="count(1)")
    )
    ranked = Ordered.of(histogram_df, keys, [value_column]).add(
        _below=preceding("sum", "_equal"), _above=after("sum", "_equal")
    )

    def value_at_rank(rank: str) -> str:
        return f"max({value_column}) FILTER (WHERE _below <= {rank})"

    def build_percentile_expr(fraction: float) -> str:
        rank = f"({fraction}D * (_below + _equal + _above - 1))"
        low = value_at_rank(f"floor({rank})")
        high = value_at_rank(f"ceil({rank})")
        return f"{low} + ({high} - {low}) * max({rank} - floor({rank}))"

    percentiles = {
        name: build_percentile_expr(fraction) for name, fraction in fractions.items()
    }
    return ranked.rows.groupBy(*keys).agg(
        *aliased_columns(value_count="sum(_equal)", **percentiles)
    )
