"""Streaming monitors over the schedule log: update volume, bursts, delays and overdue arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from flightfold.analytics.punctuality import IS_CANCELLED
from flightfold.feeds import STATUS
from flightfold.functions.sql import literal, aliased_columns, union_all
from flightfold.functions.times import minutes_between, time_bucket, add_minutes
from flightfold.operators.fold import fold
from flightfold.plans.marks import upsert_watermarks, read_watermarks
from flightfold.plans.voyages import LOG_ORDER, filter_keyed_rows
from flightfold.session import run_concurrently
from flightfold.storage.tables import Transaction
from flightfold.storage.warehouse import Warehouse
from flightfold.streaming.runner import (
    run_stream_to_completion,
    start_stream,
    start_upserts,
)

UPDATE_RATES_TABLE = "update_rates"
ACTIVE_PERIODS_TABLE = "voyage_active_periods"
DELAY_ALERTS_TABLE = "delay_alerts"
OVERDUE_ARRIVALS_TABLE = "overdue_arrivals"
PENDING_ARRIVALS_TABLE = "awaited_arrivals"

BURST_GAP_MINUTES = 60
ALERT_DELAY_MINUTES = 60
OVERDUE_MINUTES = 120


def start_update_rates(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain update counts per feed, airport and one-hour sliding window in ``update_rates``."""
    aggregations = dict(
        updates="count(1)",
        keyless="count_if(voyageid IS NULL)",
        delayed="count_if('DL' IN (origin_status, destination_status))",
        last_update="max(lastupdated)",
    )
    rates_df = (
        log.filter("airport_iata IS NOT NULL")
        .groupBy(
            window("lastupdated", "60 minutes", "20 minutes"), "feed", "airport_iata"
        )
        .agg(*aliased_columns(**aggregations))
        .selectExpr(
            "window.start AS window_start", "feed", "airport_iata", *aggregations
        )
    )
    return start_upserts(
        UPDATE_RATES_TABLE,
        ["window_start", "feed", "airport_iata"],
        rates_df,
        warehouse,
        interval,
    )


def start_update_bursts(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly activity per voyage, which ``get_current_bursts`` sessionizes into bursts.

    A gap within one hourly bucket is too short to end a burst, so pre-aggregating is lossless.
    Unlike a session window, it needs no watermark to emit updates and spreads a skewed voyage key
    across many tasks.
    """
    periods_df = (
        filter_keyed_rows(log)
        .groupBy(
            "voyageid",
            *aliased_columns(period=time_bucket("lastupdated", BURST_GAP_MINUTES)),
        )
        .agg(
            *aliased_columns(
                earliest="min(lastupdated)",
                latest="max(lastupdated)",
                updates="count(1)",
                status_updates=f"count_if(feed = '{STATUS.code}')",
            )
        )
    )
    return start_upserts(
        ACTIVE_PERIODS_TABLE, ["voyageid", "period"], periods_df, warehouse, interval
    )


def get_current_bursts(warehouse: Warehouse) -> DataFrame:
    """Sessionize each voyage's hourly activity into bursts.

    Window partitions are bounded, since a voyage has at most one row per hour.
    """
    window_spec = "PARTITION BY voyageid ORDER BY period"
    gap_minutes = minutes_between(f"lag(latest) OVER ({window_spec})", "earliest")
    return (
        warehouse.read(ACTIVE_PERIODS_TABLE)
        .selectExpr("*", f"{gap_minutes} > {BURST_GAP_MINUTES} AS follows_gap")
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS burst")
        .groupBy("voyageid", "burst")
        .agg(
            *aliased_columns(
                burst_start="min(earliest)",
                burst_end="max(latest)",
                updates="sum(updates)",
                status_updates="sum(status_updates)",
            )
        )
        .drop("burst")
    )


def start_delay_alerts(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row in ``delay_alerts`` per voyage ever reported an hour late or cancelled.

    An alert counts as cleared while a non-alerting update is newer than every alerting one.
    """
    last_normal_time = "max(lastupdated) FILTER (WHERE NOT alarming)"
    last_alert_time = "max(lastupdated) FILTER (WHERE alarming)"
    alerts_df = (
        filter_keyed_rows(log)
        .selectExpr("*", f"{minutes_between('std', 'coalesce(atd, etd)')} AS delay")
        .selectExpr(
            "*", f"{IS_CANCELLED} OR delay >= {ALERT_DELAY_MINUTES} AS alarming"
        )
        .filter("alarming IS NOT NULL")
        .groupBy("voyageid")
        .agg(
            *aliased_columns(
                raised_at="min(lastupdated) FILTER (WHERE alarming)",
                worst_delay="max(delay)",
                ever_cancelled=f"bool_or({IS_CANCELLED})",
                cleared_at=f"IF({last_normal_time} > {last_alert_time}, {last_normal_time}, NULL)",
            )
        )
        .filter("raised_at IS NOT NULL")
    )
    return start_upserts(
        DELAY_ALERTS_TABLE, ["voyageid"], alerts_df, warehouse, interval
    )


def start_overdue_arrivals(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Track arrivals not reported landed or cancelled by their deadline in ``overdue_arrivals``.

    The watermark is the latest event time across all updates. Arrivals whose deadline has not
    passed are stored in ``awaited_arrivals``, so they become overdue as the watermark advances even
    if they receive no further updates.
    """
    # Non-arrival rows are grouped under the null key and only advance the watermark.
    arrivals_df = fold(
        log.selectExpr(
            "* EXCEPT (voyageid)", "IF(arr_dep = 'A', voyageid, NULL) AS voyageid"
        ),
        ["voyageid"],
        LOG_ORDER,
        ["sta"],
        resolved_at="min(lastupdated) FILTER (WHERE ata IS NOT NULL OR destination_status = 'CX')",
        newest="max(lastupdated)",
    ).selectExpr(
        "voyageid",
        f"{add_minutes('sta', OVERDUE_MINUTES)} AS deadline",
        "resolved_at",
        "newest",
    )

    def write_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        watermark_expr = f"greatest(max(newest), {literal(read_watermarks(txn).get(OVERDUE_ARRIVALS_TABLE))})"
        [(watermark,)] = batch_df.selectExpr(watermark_expr).collect()
        tracked_df = filter_keyed_rows(batch_df).drop("newest")
        if txn.has(PENDING_ARRIVALS_TABLE):
            tracked_df = union_all(
                [
                    tracked_df,
                    txn.read(PENDING_ARRIVALS_TABLE).join(
                        tracked_df, "voyageid", "left_anti"
                    ),
                ]
            )
        is_unresolved = "(resolved_at IS NULL OR resolved_at > deadline)"
        is_overdue = f"({is_unresolved} AND deadline < {literal(watermark)}) IS TRUE"
        alerts_df = tracked_df.selectExpr("*", f"NOT ({is_overdue}) AS _deleted")
        pending_df = tracked_df.filter(
            f"{is_unresolved} AND deadline >= {literal(watermark)}"
        )
        run_concurrently(
            txn.spark,
            lambda: txn.upsert(OVERDUE_ARRIVALS_TABLE, alerts_df, ["voyageid"]),
            lambda: txn.overwrite(PENDING_ARRIVALS_TABLE, pending_df),
            lambda: upsert_watermarks(txn, {OVERDUE_ARRIVALS_TABLE: watermark}),
        )

    return start_stream(
        OVERDUE_ARRIVALS_TABLE, arrivals_df, warehouse, write_batch, interval
    )


def stream_update_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return update counts per feed and airport in one-hour windows sliding every 20 minutes."""
    return run_stream_to_completion(
        start_update_rates, spark, location, "schedule_log"
    ).read(UPDATE_RATES_TABLE)


def stream_update_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Return each voyage's updates sessionized into bursts, showing when it stopped changing."""
    return get_current_bursts(
        run_stream_to_completion(start_update_bursts, spark, location, "schedule_log")
    )


def stream_delay_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return the raised and cleared alerts for long departure delays and cancellations."""
    return run_stream_to_completion(
        start_delay_alerts, spark, location, "schedule_log"
    ).read(DELAY_ALERTS_TABLE)


def stream_overdue_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Return arrivals unresolved two hours after schedule, with their resolution time, if any."""
    return run_stream_to_completion(
        start_overdue_arrivals, spark, location, "schedule_log"
    ).read(OVERDUE_ARRIVALS_TABLE)
