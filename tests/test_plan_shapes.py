"""Test that every query handles empty tables and produces a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightfold.analytics.punctuality import punctuality_rollup
from flightfold.catalog import find_queries
from flightfold.plain_sql import sql_files
from flightfold.plans.inbox import inbox_admission
from flightfold.plans.stages import changed_voyages, slot_airlines
from tests import made_up
from tests.plans import (
    UNSCALABLE_PLAN_PATTERN,
    explain_plan,
    assert_scalable,
    watching_plans,
)


def run_scalable_queries(queries, spark, location: str) -> list[list]:
    with watching_plans(spark), ThreadPoolExecutor(6) as pool:
        return list(
            pool.map(
                lambda query: assert_scalable(query(spark, location)).collect(), queries
            )
        )


def test_unscalable_plan_pattern_detects_global_window_and_non_equi_join(scattered):
    df = scattered.range(9)
    assert UNSCALABLE_PLAN_PATTERN.search(
        explain_plan(df.selectExpr("rank() OVER (ORDER BY -id)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        explain_plan(df.join(df.toDF("other")).filter("id < other"))
    )


def test_all_queries_on_empty_tables(scattered, tmp_path):
    location = made_up.write_tables(
        tmp_path, **dict.fromkeys(made_up.generate_edge_case_tables(seed=1), [])
    )
    run_scalable_queries(find_queries().values(), scattered, location)


def test_stream_queries_return_no_rows_with_only_lookup_tables(scattered, tmp_path):
    stream_queries = [
        query for name, query in find_queries().items() if name.startswith("stream_")
    ]
    location = made_up.write_tables(tmp_path, **made_up.LOOKUP_TABLES)
    assert not any(run_scalable_queries(stream_queries, scattered, location))


def test_queries_without_sql_have_scalable_plans_on_populated_tables(scattered, odd):
    """Queries with a SQL equivalent have their plans checked in test_plain_sql.py."""
    queries = [
        query for name, query in find_queries().items() if name not in sql_files()
    ]
    assert (
        sum(map(bool, run_scalable_queries(queries, scattered, odd))) > len(queries) / 2
    )


@pytest.mark.parametrize(
    "query, unread",
    [(inbox_admission, "file_text"), (punctuality_rollup, "aircraft_iata")],
)
def test_unused_columns_are_pruned(scattered, sample, query, unread):
    assert unread not in explain_plan(query(scattered, sample), "formatted")


def test_export_watermark_filter_is_pushed_down(scattered, sample):
    assert "GreaterThan(lastupdated" in explain_plan(
        changed_voyages(scattered, sample), "formatted"
    )


def test_code_lookups_do_not_shuffle(scattered, sample):
    assert "hashpartitioning" not in explain_plan(slot_airlines(scattered, sample))
