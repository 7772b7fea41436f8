"""Test that lineage is computed per voyage before being unpivoted to one row per field."""

from flightfold.audits.provenance import export_value_lineage
from flightfold.operators import grouping
from flightfold.plain_sql import load_plain_sql
from tests.compare import assert_same_table, connect_duckdb
from tests.plans import explain_plan


def test_lineage_of_large_log_does_not_aggregate_by_field(scattered, odd, monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 40)
    lineage_df = export_value_lineage(scattered, odd)
    plan = explain_plan(lineage_df)
    assert "REPARTITION_BY_NUM" in plan
    assert not any(
        "Aggregate" in line and "field_name" in line for line in plan.splitlines()
    )
    assert_same_table(
        lineage_df, connect_duckdb(odd).sql(load_plain_sql("export_value_lineage"))
    )
