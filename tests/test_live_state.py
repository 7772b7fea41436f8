"""Test that large batches of log rows increase the aggregation's task count, not its task size."""

import re

import pytest

from flightfold.operators import grouping
from flightfold.plain_sql import load_plain_sql
from flightfold.streaming import live_state
from tests.compare import assert_same_table, connect_duckdb
from tests.plans import watching_plans


@pytest.mark.parametrize("query", ["stream_voyage_state", "stream_change_export"])
def test_partition_count_scales_with_batch_size(spark, odd, monkeypatch, query):
    [(row_count,)] = (
        connect_duckdb(odd).sql("SELECT count(voyageid) FROM schedule_log").fetchall()
    )
    monkeypatch.setattr(grouping, "TASK_ROWS", row_count // 12)
    with watching_plans(spark) as plans:
        result = getattr(live_state, query)(spark, odd)
    partition_counts = re.findall(
        r"hashpartitioning\(voyageid#\d+, (\d+)\)", "".join(plans)
    )
    assert max(map(int, partition_counts), default=0) > 12
    assert_same_table(result, connect_duckdb(odd).sql(load_plain_sql(query)))
