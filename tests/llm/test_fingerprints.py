"""Test that sketches match exact shingle sets, regardless of how a text is chunked."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from flightfold.llm.fingerprints import (
    BottomKSketcher,
    fingerprint_documents,
    sketch_to_hex,
)
from tests.compare import rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text


def shingles(text: str) -> set:
    words = text.lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.mark.parametrize("length, tolerance", [(60, 0), (6000, 0.15)])
def test_estimates_are_exact_for_short_texts_and_approximate_for_long(
    spark, length, tolerance
):
    words = generate_text(Random(1), length).split()
    sketcher = BottomKSketcher(k=256)
    prefix = " ".join(words[: length // 2])
    suffix = " ".join(words[length // 8 :]).upper()
    pair_df = spark.range(1).select(
        *(sketcher.sketch(lit(text)) for text in (prefix, suffix))
    )
    left, right = col("one"), col("other")
    [(resemblance, containment, count)] = (
        pair_df.toDF("one", "other")
        .select(
            sketcher.resemblance(left, right),
            sketcher.containment(left, right),
            sketcher.distinct_count(right),
        )
        .collect()
    )
    a, b = shingles(prefix), shingles(suffix)
    assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=tolerance / 2)
    assert containment == pytest.approx(len(a & b) / len(a), abs=tolerance / 2)
    assert count == pytest.approx(len(b), rel=tolerance)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(Random(2), 900).split()
    sketcher = BottomKSketcher(k=32, part_shingles=7)
    chunks = [
        (None, " ".join(words[start : start + 104])) for start in range(0, 900, 100)
    ]
    sketches = fingerprint_documents(
        create_df(spark, "documents", chunks * 2 + [(1, "")]), sketcher
    )
    full_text_df = create_df(spark, "documents", [(0, " ".join(words))])
    [expected] = rows(
        fingerprint_documents(full_text_df, BottomKSketcher(k=1000, part_shingles=1000))
    )
    merged = sketcher.merge_groups(sketches, ["doc_id"], "sketch")
    assert values(merged) == [(None, sorted(expected["sketch"])[:32]), (1, [])]


def test_edge_case_texts(spark):
    sketcher = BottomKSketcher()
    sketch = col("sketch")
    documents = create_df(spark, "documents", list(enumerate(EDGE_CASE_TEXTS)) * 2)
    actual = fingerprint_documents(documents).select(
        "doc_id",
        "n_shingles",
        sketch_to_hex(sketch).alias("text"),
        sketcher.resemblance(sketch, sketch).alias("like_itself"),
        sketcher.containment(sketch, sketch).alias("in_itself"),
    )
    actual = values(actual)
    assert actual[::2] == actual[1::2]
    assert [
        (size, len(text), *similarities) for _, size, text, *similarities in actual[::2]
    ] == ([(0, 0, 1, 1)] * 3 + [(1, 16, 1, 1)] * 5)
    assert fingerprint_documents(documents.limit(0)).isEmpty()
