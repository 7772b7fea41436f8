"""Test index-based similarity links against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from flightfold.llm import embeddings
from flightfold.llm.embeddings import IndexOptions, cluster_embeddings
from flightfold.llm.tiles import link_tiles
from tests.compare import values
from tests.llm.corpus import reference_connected_components, create_df


def is_linked(one: tuple, other: tuple) -> bool:
    (a, label), (b, other_label) = one, other
    is_comparable = label is not None and label == other_label and len(a) == len(b)
    return is_comparable and a @ b >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b) > 0


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Generate pairs around the threshold, a long chain, a dense cluster, and edge cases."""
    rng = np.random.default_rng(0)
    seeds = rng.normal(size=(300, 32))
    points = [
        *seeds,
        *(seeds + rng.normal(0, 0.2, seeds.shape)) * 3,
        *(seeds[0] + np.cumsum(rng.normal(0, 0.14, (40, 32)), axis=0)),
        *(seeds[2] + rng.normal(0, 0.13, (250, 32))),
        *[seeds[2]] * 30,
    ]
    records = [
        (np.float32(p).tolist(), n % 2 if n < 600 else 0) for n, p in enumerate(points)
    ]
    records += [
        (records[0][0], None),
        (records[0][0], 5),
        ([1, 2], 0),
        ([2, 4], 0),
        ([1, 2, 0], 0),
    ]
    return [
        (int(key), *row) for key, row in zip(rng.permutation(len(records)), records)
    ]


@pytest.fixture(scope="module")
def expected(vectors) -> list[tuple]:
    return reference_connected_components(
        {key: (np.array(v), label) for key, v, label in vectors}, is_linked
    )


def test_full_reach_finds_all_links_across_small_tiles(scattered, vectors, expected):
    options = IndexOptions(lists=12, reach=1, tile_vectors=64)
    actual = values(
        cluster_embeddings(create_df(scattered, "embeddings", vectors), 0.98, options)
    )
    assert actual == [(*row, row[0] == row[2]) for row in expected]


def test_default_reach_has_high_recall_and_invalid_rows_have_no_links(
    spark, vectors, expected
):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    invalid_rows = [(-1 - n, vector, 0) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1, 2], 0)
    ]
    duplicates = [(-50, [5, -1], 0)] * 2
    actual = values(
        cluster_embeddings(
            create_df(spark, "embeddings", vectors + invalid_rows + duplicates), 0.98
        )
    )
    assert actual[:3] == [(None, 0, None, True), *[(-50, 1, -50, True)] * 2]
    assert actual[3:15] == [(key, 0, key, True) for key in range(-12, 0)]
    links, true_links = (
        np.array([row[1] for row in rows]) for rows in (actual[15:], expected)
    )
    sparse = true_links < 5
    assert (links <= true_links).all() and links[sparse].sum() >= 0.98 * true_links[
        sparse
    ].sum()


@pytest.mark.parametrize("pairs", [0, 10])
def test_fetches_full_vectors_only_for_candidates(spark, monkeypatch, pairs):
    def spy_link_tiles(tiles, *args):
        fetched_ids.update(key for (key,) in values(tiles, "id"))
        return link_tiles(tiles, *args)

    monkeypatch.setattr(embeddings, "link_tiles", spy_link_tiles)
    rng, fetched_ids = np.random.default_rng(1), set()
    seeds = rng.normal(size=(2000, 64))
    points = [*seeds, *(seeds[:pairs] + rng.normal(0, 0.1, (pairs, 64)))]
    df = create_df(
        spark, "embeddings", [(key, p.tolist(), 0) for key, p in enumerate(points)]
    )
    actual = values(
        cluster_embeddings(df, 0.98, IndexOptions(reach=1)), "vec_id", "n_links"
    )
    expected_ids = {*range(pairs), *range(2000, 2000 + pairs)}
    assert {key for key, links in actual if links} == fetched_ids == expected_ids


def test_empty_input(spark):
    assert cluster_embeddings(create_df(spark, "embeddings", []), 0.98).isEmpty()
