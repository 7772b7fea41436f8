"""Test grouping of wide rows in bounded partitions and Bloom filtering without a shuffle."""

import pytest

from flightfold.operators import bloom, grouping
from flightfold.operators.fold import fold, plain_fold
from flightfold.storage.scratch import save_to_scratch
from tests.compare import assert_same_rows, values
from tests.plans import explain_plan


@pytest.fixture
def lopsided(scattered, monkeypatch):
    """Return a skewed DataFrame and set the target task size to 100 rows.

    A third of the rows share one hot key, and another third have a null key.
    """
    monkeypatch.setattr(grouping, "TASK_ROWS", 100)
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 12 END AS key"
    return scattered.range(3000).selectExpr(
        key_expr, "id % 7 AS time", "nullif(id % 5, 0) AS value"
    )


def test_partition_size_is_bounded_and_hot_keys_are_not_repartitioned(lopsided):
    def capture_and_count(df):
        captured_dfs.append(df)
        return df.groupBy("key").count()

    captured_dfs = []
    counts = grouping.aggregate_by_key(lopsided, ["key"], capture_and_count)
    assert_same_rows(counts, lopsided.groupBy("key").count())
    repartitioned_df, hot_keys_df = captured_dfs
    task_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(size for (size,) in values(task_sizes, "count")) <= 100
    assert values(hot_keys_df.select("key").distinct()) == [(None,), (-1,)]
    assert "Exchange" not in explain_plan(hot_keys_df)


def test_large_fold_repartitions_raw_rows_and_matches_plain_fold(lopsided):
    fold_args = (lopsided, ["key"], ["time"], ["value"])
    folded_df = fold(*fold_args, size="count(1)")
    assert "REPARTITION_BY_NUM" in explain_plan(folded_df)
    assert_same_rows(folded_df, plain_fold(*fold_args, size="count(1)"))


@pytest.mark.parametrize("most_words, most_passing", [(2**20, 110), (1, 1001)])
def test_bloom_filter_has_no_false_negatives(
    scattered, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(bloom, "_MOST_BROADCAST_WORDS", most_words)
    ids_df = scattered.range(-1, 1000).selectExpr("nullif(id, -1) AS id")
    seen = save_to_scratch(ids_df.filter("id IS NULL OR id < 100"))
    candidates_df = (
        bloom.with_bloom_flag(ids_df, "id", seen).filter("maybe").select("id")
    )
    assert "hashpartitioning" not in explain_plan(candidates_df)
    assert set(values(seen.rows)) <= set(values(candidates_df))
    assert candidates_df.count() <= most_passing
