"""Detect operators in Spark query plans that do not scale across a cluster."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|CollectLimit"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, mode)


def assert_scalable(df: DataFrame) -> DataFrame:
    plan = explain_plan(df)
    assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
    return df


@contextmanager
def watching_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plans of the session's intermediate writes and assert each is scalable."""
    df_class, plans = type(spark.range(0)), []
    original_observe = df_class.observe

    def check_then_observe(df: DataFrame, *args) -> DataFrame:
        if df.sparkSession is spark:
            plans.append(explain_plan(assert_scalable(df)))
        return original_observe(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "observe", check_then_observe)
        yield plans
