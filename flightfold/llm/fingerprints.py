"""Document fingerprints: the k smallest hashes of a text's word shingles (Broder 1997).

A sketch is a sorted ``array<bigint>``. The sketch of a union is the k smallest hashes across the
input sketches, so chunks of a document, or documents from a source, can be sketched independently
and merged. A sketch with fewer than k hashes contains its entire set, so estimates from such
sketches are exact. This module uses only built-in Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flightfold.llm.expressions import let, words


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of ``k`` hashes; estimates have a relative error of about ``1 / sqrt(k)``.

    Text is hashed in chunks of ``part_shingles`` shingles, which bounds the size of each sort, so
    long texts need no truncation. Sketches are column expressions: they read no other columns,
    return the same value for duplicate rows, and add no rows to an empty table.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 512

    def sketch(self, text: Column) -> Column:
        """Return the sketch of the full text, ignoring case and whitespace differences.

        A text with fewer words than a shingle counts as one shingle. Null and blank texts yield an
        empty sketch.
        """
        return let(words(lower(text)), self._sketch_words)

    def _sketch_words(self, tokens: Column) -> Column:
        last_start = greatest(size(tokens) - self.shingle_words, lit(0))

        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                *(get(tokens, start + i) for i in range(self.shingle_words))
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + self.part_shingles - 1, last_start)
            )
            return self.merge(acc, self._within(transform(starts, hash_shingle), acc))

        empty = array().cast("array<bigint>")
        chunk_starts = sequence(lit(0), last_start, lit(self.part_shingles))
        return when(
            size(tokens) > 0, aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    def _within(self, hashes: Column, sketch: Column) -> Column:
        """Keep the hashes up to the sketch's k-th hash, or all of them if it has fewer than k."""
        max_hash = coalesce(get(sketch, self.k - 1), lit(2**63 - 1))
        return F.filter(hashes, lambda value: value <= max_hash)

    def merge(self, sketch: Column, other: Column) -> Column:
        """Merge two sketches into the sketch of the union of their sets."""
        return F.slice(sort_array(array_union(sketch, other)), 1, self.k)

    def resemblance(self, sketch: Column, other: Column) -> Column:
        """Estimate the Jaccard similarity of two sketched sets; 1 if both are empty."""
        union_size = size(
            array_union(self._within(sketch, other), self._within(other, sketch))
        )
        return coalesce(
            try_divide(size(array_intersect(sketch, other)), union_size), lit(1.0)
        )

    def containment(self, sketch: Column, other: Column) -> Column:
        """Estimate the fraction of the first set contained in the second; 1 if the first is empty.

        Returns null if the second set is so much larger that none of the first sketch's hashes fall
        within the range of its sketch.
        """
        intersection_size = size(array_intersect(sketch, other))
        fraction = try_divide(intersection_size, size(self._within(sketch, other)))
        return when(size(sketch) == 0, 1.0).otherwise(fraction)

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the distinct shingle count from the k-th hash's position in the hash range."""
        normalised_kth_hash = get(sketch, self.k - 1) / 2.0**64 + 0.5
        return coalesce(
            try_divide(lit(self.k - 1), normalised_kth_hash),
            size(sketch).cast("double"),
        )

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str
    ) -> DataFrame:
        """Group by ``keys``, including null keys, and merge each group's sketches into one row.

        Each task emits at most k hashes per group, so groups can be arbitrarily large.
        """
        hashes_df = df.select(
            *keys, explode_outer(sketch_col).alias(sketch_col)
        ).distinct()
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(asc_nulls_last(sketch_col))
        )
        ranked_df = hashes_df.select(struct("*").alias("row"), rank.alias("rank"))
        bottom_k_df = ranked_df.filter(col("rank") <= self.k).select("row.*")
        return bottom_k_df.groupBy(*keys).agg(
            sort_array(collect_list(sketch_col)).alias(sketch_col)
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def fingerprint_documents(
    documents: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Return ``(doc_id, sketch, n_shingles)`` for each ``(doc_id, text)`` row, without a shuffle.

    Null and duplicate ids are preserved, and identical texts produce identical sketches.
    """
    sketches_df = documents.select(
        "doc_id", sketcher.sketch(col("text")).alias("sketch")
    )
    return sketches_df.withColumn("n_shingles", sketcher.distinct_count(col("sketch")))
