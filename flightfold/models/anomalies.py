"""Detect anomalies in hourly feed activity that fixed inactivity thresholds would miss."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightfold import defaults
from flightfold.feeds import FEEDS, Feed
from flightfold.functions.sql import literal, aliased_columns, records, union_all
from flightfold.functions.times import time_bucket
from flightfold.sources.file_store import filter_files_under_folder
from flightfold.storage.scratch import materialize
from flightfold.storage.warehouse import open_tables

_SERIES_KEYS = ["feed_name", "measure"]

# Use the geometric mean so one large timetable among small updates does not skew the result.
_GEOMETRIC_MEAN_SIZE = "expm1(avg(log1p(greatest(size_bytes, 0))))"

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826


def _zero_fill_inactive_hours(activity_df: DataFrame, now: datetime) -> DataFrame:
    """Return a zero row per inactive hour of each count series, from its start up to ``now``."""
    current_hour = time_bucket(literal(now), 60)
    spans = (
        activity_df.filter("measure != 'file_size'")
        .groupBy(*_SERIES_KEYS)
        .agg(
            *aliased_columns(
                since="min(hour)", until=f"greatest(max(hour), {current_hour})"
            )
        )
        .collect()
    )
    if not spans:
        return activity_df
    hours_df = activity_df.sparkSession.range(
        min(span.since for span in spans), max(span.until for span in spans)
    )
    spans_expr = records(
        {name: literal(value) for name, value in span.asDict().items()}
        for span in spans
    )
    return (
        hours_df.selectExpr("id AS hour", f"inline({spans_expr})")
        .filter("hour >= since AND hour < until")
        .selectExpr(*_SERIES_KEYS, "hour", "0D AS observed")
        .join(activity_df, [*_SERIES_KEYS, "hour"], "left_anti")
    )


def hourly_activity(
    listing_df: DataFrame,
    log_df: DataFrame,
    now: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Compute archived ``files``, geometric mean ``file_size`` and log ``updates`` per feed-hour.

    Inactive hours between a series' first hour and the last full hour before ``now`` get a count
    of 0 and no size, so ongoing outages are scored too.
    """

    def aggregate_hourly(
        df: DataFrame, feed: Feed, time_column: str, **measures: str
    ) -> DataFrame:
        measure_records = (
            dict(measure=literal(name), observed=f"double({expr})")
            for name, expr in measures.items()
        )
        return (
            df.groupBy(*aliased_columns(hour=time_bucket(time_column, 60)))
            .agg(*aliased_columns(measures=records(measure_records)))
            .selectExpr(
                f"{literal(feed.name)} AS feed_name", "hour", "inline(measures)"
            )
        )

    series_dfs = []
    for feed in feeds:
        files_df = filter_files_under_folder(listing_df, feed.archive)
        updates_df = log_df.filter(f"feed = {literal(feed.code)}")
        series_dfs += [
            aggregate_hourly(
                files_df,
                feed,
                "modified_at",
                files="count(1)",
                file_size=_GEOMETRIC_MEAN_SIZE,
            ),
            aggregate_hourly(updates_df, feed, "lastupdated", updates="count(1)"),
        ]
    activity_df = materialize(union_all(series_dfs))
    return union_all([activity_df, _zero_fill_inactive_hours(activity_df, now)])


def _median(array_expr: str) -> str:
    sorted_expr = f"array_sort({array_expr})"
    return f"(get({sorted_expr}, (size({array_expr}) - 1) DIV 2) + get({sorted_expr}, size({array_expr}) DIV 2)) / 2"


def anomaly_scores(
    activity_df: DataFrame,
    history_days: int = 14,
    min_days: int = 5,
    threshold: float = 3.5,
) -> DataFrame:
    """Score each hour against the same hour on previous days.

    A variance-stabilizing transform scales random variation to about 1: twice the square root for
    counts, log2 for sizes. The ``score`` is a robust z-score based on the historical median and
    MAD, so past incidents do not mask new ones. It is null when there are fewer than ``min_days``
    days of history.
    """
    level_expr = (
        "IF(measure = 'file_size', log2(1 + greatest(observed, 0)), 2 * sqrt(observed))"
    )
    history_window = f"""PARTITION BY feed_name, measure, pmod(hour, 24) ORDER BY hour
        RANGE BETWEEN {24 * history_days} PRECEDING AND 1 PRECEDING"""
    robust_stddev = f"greatest({_MAD_TO_STDDEV} * {_median('distances')}, 1)"
    return (
        activity_df.selectExpr("*", f"{level_expr} AS level")
        .selectExpr("*", f"collect_list(level) OVER ({history_window}) AS past")
        .selectExpr(
            "*", f"IF(size(past) >= {min_days}, {_median('past')}, NULL) AS usual"
        )
        .selectExpr("*", "transform(past, it -> abs(it - usual)) AS distances")
        .select(
            *_SERIES_KEYS,
            *aliased_columns(
                hour_start="timestamp_seconds(hour * 3600)",
                observed="observed",
                expected="IF(measure = 'file_size', pow(2, usual) - 1, pow(usual / 2, 2))",
                score=f"(level - usual) / {robust_stddev}",
                is_anomaly=f"(abs(score) >= {threshold}) IS TRUE",
            ),
        )
    )


def feed_anomaly_scores(
    spark: SparkSession, location: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Score each feed's hourly file count, file size and update volume against its history."""
    tables = open_tables(spark, location)
    listing_df = tables.read("stored_files")
    log_df = tables.read("schedule_log")
    return anomaly_scores(hourly_activity(listing_df, log_df, now))
