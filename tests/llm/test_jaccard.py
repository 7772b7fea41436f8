"""Test the Jaccard join against brute force on chains, exact thresholds and many near-duplicates."""

import re
from random import Random

import pyarrow as pa
import pytest

from flightfold.llm import jaccard
from flightfold.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from flightfold.llm.queries import near_duplicate_classes
from flightfold.llm.shingles import JaccardSimilarity
from tests.compare import assert_same_table, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    reference_connected_components,
    create_df,
    generate_text,
)


def shingle_set(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def make_edge_case_texts() -> list[str | None]:
    rng = Random(0)

    def mutate(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(["", generate_text(rng, 1)])
        return " ".join(words)

    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 30)
    chain = generate_text(rng, 400).split()
    seeds = [generate_text(rng, length) for length in (5, 12, 30, 70, 300, 900, 5000)]
    texts = [
        *(mutate(base_text, rng.randrange(4)) for _ in range(150)),
        *(
            f"{boilerplate} {generate_text(rng, rng.choice([1, 2, 3, 60]))}"
            for _ in range(60)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 5)),
        *(" ".join(chain[-length:]) for length in range(1, 26)),
        *(
            mutate(seed, len(seed) // n)
            for seed in seeds
            for n in (250, 350, 450, 600, 9000)
        ),
        *EDGE_CASE_TEXTS * 2,
        *[base_text.upper(), "É a b", "é a b", "a\x00 b", "a b"],
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_hashes_have_no_collisions(width):
    texts = make_edge_case_texts()
    actual = [
        set(hashes.tolist())
        for hashes in JaccardSimilarity(width).sets(pa.array(texts))
    ]
    expected = [shingle_set(text, width) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(set().union(*actual)) == len(set().union(*expected))


@pytest.mark.parametrize("width, percent, counters", [(3, 90, 2**22), (5, 80, 1)])
def test_links_and_components_match_brute_force(
    scattered, monkeypatch, width, percent, counters
):
    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 8000)
    texts = dict(enumerate(make_edge_case_texts(), start=-100))
    expected = reference_connected_components(
        {key: shingle_set(text, width) for key, text in texts.items()},
        lambda left, right: left
        and 100 * len(left & right) >= percent * len(left | right),
    )
    documents = create_df(scattered, "documents", list(texts.items()))
    actual = cluster_by_jaccard(documents, JaccardSimilarity(width, percent), counters)
    assert values(actual, "doc_id", "n_links", "component_id") == expected
    actual = cluster_by_jaccard(
        documents, JaccardSimilarity(width, percent), counters, count_links=False
    )
    assert values(actual, "doc_id", "component_id") == [
        (key, min_id) for key, _, min_id in expected
    ]


def test_work_scales_linearly_with_near_duplicate_count(spark, monkeypatch):
    words = generate_text(Random(0), 300).split()
    tile_row_counts = []
    compare_tiles = jaccard.compare_tiles

    def spy_compare_tiles(tiles, *args):
        tile_row_counts[-1] += tiles.count()
        return compare_tiles(tiles, *args)

    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 9000)
    monkeypatch.setattr(jaccard, "compare_tiles", spy_compare_tiles)
    for num_copies in (600, 1200):
        variants = (
            [*words[: n % 300], f"edit{n}", *words[n % 300 + 1 :]]
            for n in range(num_copies)
        )
        tile_row_counts.append(0)
        documents = create_df(spark, "documents", [*enumerate(map(" ".join, variants))])
        assert values(drop_near_duplicates(documents), "doc_id") == [(0,)]
        assert tile_row_counts[-1] < 4 * num_copies


def test_sample_matches_reference_sql(spark, sample):
    expected = run_reference_sql(sample, "documents", "near_duplicate_classes")
    assert_same_table(near_duplicate_classes(spark, sample), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(Random(1), 200)
    other_text = generate_text(Random(2), 200)
    records = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, other_text),
        (None, other_text),
    ]
    documents = create_df(spark, "documents", [*records, (1, None), (2, None)])
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert values(deduplicated, "doc_id") == [(None,), (1,), (2,), (3,), (9,)]


def test_empty_input(spark):
    assert drop_near_duplicates(create_df(spark, "documents", [])).isEmpty()
