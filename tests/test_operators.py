"""Test the generic operators against naive reference implementations, including on skewed data."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flightfold.operators import joins
from flightfold.operators.fold import VALUE_POSITIONS_COLUMN, fold, resumable_fold
from flightfold.operators.graph import (
    connected_components,
    find_nearest_targets,
    pagerank,
)
from flightfold.operators.ordered import (
    Ordered,
    after,
    asof_join,
    preceding,
    exact_percentiles,
)
from flightfold.storage.scratch import materialize
from tests.compare import assert_same_rows, rows, values


@pytest.fixture(scope="module")
def skewed(scattered):
    rng = random.Random(5)
    table = pa.Table.from_pylist(
        [
            dict(
                id=row_id,
                key=rng.choice(["hot"] * 6 + ["a", "b", "z"]),
                time=rng.randrange(-20, 20),
                label=rng.choice([None, "", "a", "a\0", "ab", "é"]),
                value=rng.choice([None] * 9 + [rng.randrange(-50, 50)]),
            )
            for row_id in range(600)
        ]
    )
    return materialize(scattered.createDataFrame(table))


def create_edges_df(spark, edges: list[tuple]):
    return spark.createDataFrame(
        pa.table(dict(zip(["source", "target", "weight"], zip(*edges))))
    )


def test_fold_matches_last_non_null_window(skewed):
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    input_df = skewed.selectExpr("*", "id % 12 AS part")
    last_expr = f"last(value, true) OVER (PARTITION BY part ORDER BY label, time, value {full_frame})"
    expected = input_df.selectExpr("part", f"{last_expr} AS value").distinct()
    assert_same_rows(fold(input_df, ["part"], ["label", "time"], ["value"]), expected)


def test_resumable_fold_of_overlapping_batches_matches_full_fold(skewed):
    fold_args = (["key"], ["time"], ["label", "value"])
    state_df = resumable_fold(skewed.filter("id > 200"), *fold_args)
    resumed_df = resumable_fold(skewed.filter("id < 400"), *fold_args, state_df)
    assert_same_rows(resumed_df.drop(VALUE_POSITIONS_COLUMN), fold(skewed, *fold_args))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    ordered = Ordered.of(skewed, keys, ["time", "id"])
    assert (
        max(size for _, size in values(ordered.blocks.groupBy("_block").count())) < 200
    )
    window = f"{'PARTITION BY key' if keys else ''} ORDER BY time, id ROWS BETWEEN"
    preceding_window = f"OVER ({window} UNBOUNDED PRECEDING AND 1 PRECEDING)"
    following_window = f"OVER ({window} 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    sparse_expr = "IF(id % 200 = 3, id, NULL)"
    actual = ordered.add(
        a=preceding("sum", "value"),
        b=after("sum", "value"),
        c=preceding("max", "value"),
        d=preceding("nearest", sparse_expr),
        e=after("nearest", sparse_expr),
    )
    expected = skewed.selectExpr(
        "*",
        f"coalesce(sum(value) {preceding_window}, 0) AS a",
        f"coalesce(sum(value) {following_window}, 0) AS b",
        f"max(value) {preceding_window} AS c",
        f"last({sparse_expr}, true) {preceding_window} AS d",
        f"first({sparse_expr}, true) {following_window} AS e",
    )
    assert_same_rows(actual.rows, expected)


def test_asof_join_finds_previous_and_following_rows(skewed):
    left_df = skewed.selectExpr("id AS left_id", "label", "time")
    right_df = skewed.filter("value IS NOT NULL").select("label", "time", "id")
    candidates_by_label = defaultdict(list)
    for label, time, row_id in values(right_df.filter("label IS NOT NULL")):
        candidates_by_label[label].append((time, row_id))
    joined_rows = rows(asof_join(left_df, right_df, ["label"], "time", both_ways=True))
    assert sorted(row["left_id"] for row in joined_rows) == list(range(600))
    for row in joined_rows:
        actual = [
            row[side] and tuple(row[side].values())
            for side in ("previous", "following")
        ]
        candidates = candidates_by_label[row["label"]]
        assert actual == [
            max(
                (candidate for candidate in candidates if candidate[0] < row["time"]),
                default=None,
            ),
            min(
                (candidate for candidate in candidates if candidate[0] >= row["time"]),
                default=None,
            ),
        ]


def test_exact_percentiles_interpolate(skewed):
    non_null_df = skewed.filter("value IS NOT NULL")
    groups = defaultdict(list)
    for key, value in values(non_null_df, "key", "value"):
        groups[key].append(value)
    expected = [
        dict(
            key=key,
            value_count=len(group),
            mid=float(np.median(group)),
            top=float(max(group)),
        )
        | dict(high=float(np.quantile(group, 0.9)))
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(non_null_df, ["key"], "value", mid=0.5, high=0.9, top=1),
        expected,
    )


def test_group_aggregates_match_window_function(skewed):
    expected = skewed.selectExpr("*", "sum(value) OVER (PARTITION BY key) AS total")
    assert_same_rows(
        joins.with_group_aggregates(skewed, ["key"], "id", total="sum(value)"), expected
    )


@pytest.mark.parametrize(
    "limit, join", [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_semi_join_broadcasts_keys_only_below_size_limit(
    skewed, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", limit)
    expected = skewed.filter("key IN ('hot', 'z')")
    actual = joins.semi_join_stored(skewed, expected.select("key").distinct(), "key")
    actual.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(actual, expected)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(120)]
    star = [("s-hub", f"s{n}") for n in range(50)]
    nodes_by_component = defaultdict(set)
    edges_df = create_edges_df(
        spark, [*chain, *star, ("p1", "p2"), ("p2", "p1"), ("alone", "alone")]
    )
    for node, component in values(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert sorted(
        (min(nodes), len(nodes)) for nodes in nodes_by_component.values()
    ) == [
        ("c000", 121),
        ("p1", 2),
        ("s-hub", 51),
    ]


def test_find_nearest_targets_follows_edge_direction_and_breaks_ties_by_name(spark):
    edges = [
        ("a", "b"),
        ("b", "Y"),
        ("b", "X"),
        ("X", "Y"),
        ("Y", "dead end"),
        ("a", "far"),
    ]
    targets_df = spark.createDataFrame(pa.table({"node": ["X", "Y", "unserved"]}))
    assert set(
        values(find_nearest_targets(create_edges_df(spark, edges), targets_df))
    ) == {
        ("a", 2, "X"),
        ("b", 1, "X"),
        ("X", 0, "X"),
        ("Y", 0, "Y"),
        ("dead end", None, None),
        ("far", None, None),
    }


def reference_pagerank(edges: list[tuple], iterations: int) -> dict[str, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return dict(zip(nodes, scores))


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "b", 5)],
        [
            ("start", "a", 1),
            ("a", "end", 2),
            ("a", "b", 7),
            ("b", "a", 1),
            ("b", "other end", 1),
        ],
    ],
)
def test_pagerank_with_and_without_dangling_nodes(spark, edges):
    scores = dict(
        values(pagerank(create_edges_df(spark, edges), iterations=7, damping=0.85))
    )
    assert scores == pytest.approx(reference_pagerank(edges, 7), abs=1e-12)
