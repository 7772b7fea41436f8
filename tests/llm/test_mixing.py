"""Test mixture targets against a Python reference, and thresholds against a sort by sampling hash."""

import re
from collections import Counter
from random import Random

import pytest

from flightfold.llm import mixing
from flightfold.llm.mixing import SourceMixture, fixed_weights, cyclic_weights
from tests.compare import rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df

BUDGETS = (0.3, 1.5, 3.0)


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes: dict, budget: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def documents(scattered):
    rng = Random(0)
    sources = ["hot"] * 40 + ["", "null", "Z", "～", "😀", None]
    records = [
        (n, "w " * rng.randrange(40), None, rng.choice(sources)) for n in range(9000)
    ]
    records += [(-1 - n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return create_df(scattered, "documents", [*records, (-99, None, None, "mute")])


@pytest.fixture(scope="module")
def mix(documents) -> SourceMixture:
    return SourceMixture(documents, cyclic_weights(3, 1, 2), BUDGETS)


@pytest.mark.parametrize("budget", BUDGETS)
def test_samples_hash_ordered_prefix_closest_to_each_source_target(
    documents, mix, budget
):
    hashed_rows = values(
        documents.select(mixing._sampling_hash().alias("d"), "doc_id", "source", "text")
    )
    sizes = Counter()
    for _, _, source, text in hashed_rows:
        sizes[source] += count_words(text)
    targets = reference_targets(sizes, budget)
    running_totals = Counter()
    actual = {row["doc_id"]: row for row in rows(mix.decisions(budget))}
    assert len(actual) == len(hashed_rows)
    for _, doc_id, source, text in sorted(hashed_rows):
        epochs, remainder = divmod(targets[source], sizes[source] or 1)
        size, row = count_words(text), actual[doc_id]
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] == size * (
            epochs + (running_totals[source] + size / 2 < remainder)
        )
        running_totals[source] += size


def test_upsamples_whole_rows_and_smaller_budgets_yield_subsets(documents, mix):
    small, large = (Counter(values(mix.documents(budget))) for budget in BUDGETS[:2])
    assert small and small < large and set(large) <= set(values(documents))
    copies = values(mix.decisions(BUDGETS[1]).filter("copies > 0"), "doc_id", "copies")
    assert {row[0]: count for row, count in large.items()} == dict(copies)
    with pytest.raises(ValueError):
        mix.documents(0.7)


def test_samples_duplicate_ids_together_and_excludes_unweighted_sources(spark):
    records = [(None, "a b", None, "in"), (7, "a b", None, "in")] * 3 + [
        (8, "c", None, "out")
    ]
    mix = SourceMixture(
        create_df(spark, "documents", records), fixed_weights({"in": 1}), [0.5]
    )
    assert values(mix.documents(0.5), "doc_id") in ([(None,)] * 3, [(7,)] * 3)


def test_empty_input(spark):
    assert (
        SourceMixture(create_df(spark, "documents", []), cyclic_weights(1))
        .decisions(1.0)
        .isEmpty()
    )
