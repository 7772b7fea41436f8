"""Mix sources to target weights using hash thresholds, without sorting the documents.

Every document has a deterministic sampling hash (``draw``). A source contributes as many full
passes as fit in its target, plus the documents whose hash is below a threshold. The threshold comes
from a histogram of document sizes over the leading hash bits. Only the bucket containing the target
is refined, using the next bits. All budgets use the same hashes, so a smaller mixture is a subset
of a larger one. Only built-in Spark operations are used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from flightfold.functions.sql import aliased_columns, union_all
from flightfold.llm.expressions import words
from flightfold.operators.joins import broadcast_if_small, splittable_join
from flightfold.operators.ordered import Ordered, preceding
from flightfold.storage.scratch import materialize, save_to_scratch

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12

WeightsFn = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""


def fixed_weights(weights: dict[str | None, float]) -> WeightsFn:
    """Assign each listed source its given weight, and all other sources zero."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(*weights: float) -> WeightsFn:
    """Assign the weights round-robin to sources sorted by code point, null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = Ordered.of(sources, [], ["source_key"]).add(
            place=preceding("sum", "1")
        )
        index = (col("place") % len(weights)).cast("int")
        return ordered.rows.withColumn(
            "weight", get(lit([*map(float, weights)]), index)
        )

    return assign_weights


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts the null source last."""
    return coalesce(concat(lit("+"), "source"), lit("null"))


def _sampling_hash() -> Column:
    return shiftrightunsigned(xxhash64("doc_id", lit("mix")), 64 - _SAMPLING_HASH_BITS)


def _join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    return splittable_join(df, broadcast_if_small(per_source_df), ["source_key"])


def _solve_words_per_weight(
    sources: DataFrame, target_words: float, max_passes: float
) -> float:
    """Find the words per unit weight by water-filling, so uncapped sources absorb the remainder."""
    level = 0.0
    while True:
        is_capped = col("source_size") * max_passes <= col("weight") * level
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (target_words - capped_size * max_passes) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _compute_source_targets(
    sizes: DataFrame, weights: WeightsFn, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Return ``(source_key, budget, source_size, target, passes)`` per source and budget."""
    totals = sizes.groupBy("source_key", "source").agg(
        *aliased_columns(source_size="sum(size)")
    )
    sources = save_to_scratch(
        weights(materialize(totals)), words="coalesce(sum(source_size), 0)"
    )

    def build_target(budget: float) -> Column:
        level = _solve_words_per_weight(
            sources.rows, budget * sources.totals["words"], max_passes
        )
        allocation = least(
            col("weight") * level, col("source_size") * float(max_passes)
        )
        return struct(lit(float(budget)).alias("budget"), allocation.alias("target"))

    targets = inline(array(*map(build_target, sorted(set(budgets)))))
    return sources.rows.select("source_key", "source_size", targets).withColumn(
        "passes", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )


def _refine_boundary_buckets(
    sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to the sub-bucket where the cumulative word count exceeds ``wanted``."""
    passthrough_cols = [
        name for name in searches.columns if name not in ("bucket", "wanted")
    ]
    preceding_words = """sum(words) OVER (
        PARTITION BY source_key, budget ORDER BY bucket ROWS UNBOUNDED PRECEDING) - words"""
    return (
        _join_on_source(
            sizes.filter("size > 0").select("source_key", "size", "draw"), searches
        )
        .filter(f"shiftright(draw, {shift + _BUCKET_BITS}) = bucket")
        .groupBy(*passthrough_cols, "wanted", shiftright("draw", shift).alias("bucket"))
        .agg(
            *aliased_columns(words="sum(size)", lowest="min(draw)", highest="max(draw)")
        )
        .withColumn("below", expr(preceding_words))
        .filter("below <= wanted AND wanted < below + words")
        .withColumn("wanted", expr("wanted - below"))
    )


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` below which a document gets one copy beyond the full passes."""
    initial_state = aliased_columns(
        bucket="0L", wanted="greatest(target - passes * source_size, 0)"
    )
    searches = materialize(targets.select("*", *initial_state))
    resolved = [
        searches.filter("source_size = 0").selectExpr(
            *targets.columns, "0L AS threshold"
        )
    ]
    # Include the boundary document if that brings the total closer to the target.
    threshold = "lowest + IF(2 * wanted > words, 1, 0) AS threshold"
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        refined = save_to_scratch(
            _refine_boundary_buckets(sizes, searches, shift),
            open="count_if(lowest < highest)",
        )
        resolved.append(
            refined.rows.filter("lowest = highest").selectExpr(
                *targets.columns, threshold
            )
        )
        if not refined.totals["open"]:
            break
        searches = refined.rows.filter("lowest < highest").select(*searches.columns)
    return materialize(union_all(resolved))


class SourceMixture:
    """Sampling thresholds for mixing ``(doc_id, text, source)`` rows at each of the ``budgets``.

    A document's size is its word count, or 0 for null text. A budget is a multiple of the total
    size, allocated to sources by weight. Each source is capped at ``max_passes`` times its size,
    and any shortfall is redistributed to the others. Documents are never split, so a source misses
    its target by at most half a document. Null is treated as a separate source. Rows with the same
    id, including null, are all counted and sampled together. Empty input gives an empty mixture.
    Long texts are not truncated, and other columns pass through regardless of their names.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: WeightsFn,
        budgets: Sequence[float] = (1.0,),
        max_passes: float = 2,
    ):
        self._documents = documents
        self._budgets = set(budgets)
        self._sizes = materialize(
            documents.select(
                "doc_id",
                "source",
                size(words(col("text"))).cast("long").alias("size"),
                _source_key().alias("source_key"),
                _sampling_hash().alias("draw"),
            )
        )
        targets = _compute_source_targets(self._sizes, weights, budgets, max_passes)
        self._thresholds = _thresholds(self._sizes, targets)

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self._budgets:
            raise ValueError(
                f"{budget} is not one of the budgets {sorted(self._budgets)}"
            )
        thresholds = self._thresholds.filter(col("budget") == budget)
        copies = expr("CAST(passes AS INT) + IF(draw < threshold, 1, 0)")
        return _join_on_source(df, thresholds).withColumn("copies", copies)

    def decisions(self, budget: float) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, copies)`` for every row."""
        return self._with_copies(self._sizes, budget).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the mixture: each row with all its columns, repeated once per sampled copy."""
        keyed_df = self._documents.select(
            struct("*").alias("row"),
            _source_key().alias("source_key"),
            _sampling_hash().alias("draw"),
        )
        copies_df = self._with_copies(keyed_df, budget)
        return copies_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )
