"""Punctuality analytics: flight delays, estimate accuracy and actual block times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightfold.functions.sql import literal, aliased_columns, all_not_null, records
from flightfold.functions.times import minutes_between, add_minutes, utc_date
from flightfold.operators.joins import splittable_join
from flightfold.operators.ordered import exact_percentiles
from flightfold.plans.legs import leg_current_state
from flightfold.plans.voyages import fold_voyages, voyage_states
from flightfold.storage.scratch import materialize
from flightfold.storage.warehouse import read_table

ON_TIME_MINUTES = 15
LONG_DELAY_MINUTES = 60

DEPARTURE_DELAY = minutes_between("std", "atd")
ARRIVAL_DELAY = minutes_between("sta", "ata")
IS_CANCELLED = "(origin_status <=> 'CX')"

# Codeshares duplicate a flight under other numbers, so reports count only the operating carrier.
IS_OPERATED = "codeshare = 0"


def compute_on_time_performance(states: DataFrame) -> DataFrame:
    """Roll up punctuality by direction, airport and airline, with ``*`` marking total rows."""
    delay = f"IF({IS_CANCELLED}, NULL, IF(arr_dep = 'D', {DEPARTURE_DELAY}, {ARRIVAL_DELAY}))"
    group_cols = ["arr_dep", "airport_iata", "airline_iata"]
    measures = dict(
        voyages="count(1)",
        cancelled=f"count_if({IS_CANCELLED})",
        measured="count(delay)",
        on_time=f"count_if(delay <= {ON_TIME_MINUTES})",
        mean_delay="avg(delay)",
    )
    return (
        states.filter(
            f"{IS_OPERATED} AND arr_dep IN ('A', 'D') AND {all_not_null(*group_cols)}"
        )
        .selectExpr(*group_cols, "origin_status", f"{delay} AS delay")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(*aliased_columns(**measures))
        .selectExpr(
            "nvl2(airline_iata, 'airline', nvl2(airport_iata, 'airport', 'total')) AS level",
            "arr_dep",
            "coalesce(airport_iata, '*') AS airport_iata",
            "coalesce(airline_iata, '*') AS airline_iata",
            *measures,
        )
    )


def compute_delay_quantiles(states: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50/p90/p99 departure delay per airline, with rank error up to ``1 / accuracy``."""
    quantiles = (
        f"approx_percentile({DEPARTURE_DELAY}, array(0.5, 0.9, 0.99), {accuracy})"
    )
    return (
        states.filter(
            f"{IS_OPERATED} AND arr_dep = 'D' AND {all_not_null('airline_iata', 'std', 'atd')}"
        )
        .groupBy("airline_iata")
        .agg(*aliased_columns(flights="count(1)", found=quantiles))
        .select(
            "airline_iata",
            "flights",
            *aliased_columns(p50="found[0]", p90="found[1]", p99="found[2]"),
        )
    )


def compute_estimate_errors(
    schedule_log: DataFrame, lead_times: Sequence[int] = (15, 60, 180)
) -> DataFrame:
    """Compute each airline's ETD error as of each lead time, in minutes before actual departure."""
    departures = materialize(
        fold_voyages(schedule_log)
        .filter(
            f"{IS_OPERATED} AND arr_dep = 'D' AND {all_not_null('airline_iata', 'atd')}"
        )
        .select("voyageid", "airline_iata", "atd")
    )
    estimates = fold_voyages(
        schedule_log.filter("etd IS NOT NULL"), ["etd"], per=["lastupdated"]
    )

    def build_error_fields(lead_minutes: int) -> dict[str, str]:
        known_at_cutoff = f"lastupdated <= {add_minutes('atd', -lead_minutes)}"
        latest_estimate = f"max_by(etd, lastupdated) FILTER (WHERE {known_at_cutoff})"
        return dict(
            lead_minutes=str(lead_minutes),
            error=f"abs({minutes_between(latest_estimate, 'atd')})",
        )

    # Union back voyages without estimates, since an outer join could not split the skewed side.
    return (
        splittable_join(departures, estimates, ["voyageid"])
        .unionByName(departures, allowMissingColumns=True)
        .groupBy(*departures.columns)
        .agg(*aliased_columns(errors=records(map(build_error_fields, lead_times))))
        .selectExpr("airline_iata", "inline_outer(errors)")
        .groupBy("airline_iata", "lead_minutes")
        .agg(
            *aliased_columns(
                voyages="count(1)",
                estimated="count(error)",
                within_15="count_if(error <= 15)",
                mean_abs_error="avg(error)",
            )
        )
    )


def compute_block_times(states: DataFrame) -> DataFrame:
    """Compute exact percentiles of planned and actual block and taxi minutes per inbound route."""
    route_cols = ["origin_iata", "destination_iata"]
    spans = {
        "planned": ("std", "sta"),
        "block": ("off_time", "on_time"),
        "taxi_out": ("off_time", "out_time"),
        "taxi_in": ("down_time", "on_time"),
    }
    durations_expr = records(
        dict(span=literal(s), minutes=minutes_between(*spans[s])) for s in spans
    )
    durations = states.filter(
        f"{IS_OPERATED} AND arr_dep = 'A' AND {all_not_null(*route_cols)} AND sta > std"
        " AND off_time <= out_time AND out_time < down_time AND down_time <= on_time"
    ).selectExpr(*route_cols, f"inline({durations_expr})")
    return (
        exact_percentiles(durations, [*route_cols, "span"], "minutes", p50=0.5, p90=0.9)
        .groupBy(*route_cols)
        .agg(
            *aliased_columns(
                flights="max(value_count)",
                planned_p50="max(p50) FILTER (WHERE span = 'planned')",
                block_p50="max(p50) FILTER (WHERE span = 'block')",
                block_p90="max(p90) FILTER (WHERE span = 'block')",
                taxi_out_p50="max(p50) FILTER (WHERE span = 'taxi_out')",
                taxi_in_p50="max(p50) FILTER (WHERE span = 'taxi_in')",
            )
        )
    )


def summarise_disruptions(legs: DataFrame) -> DataFrame:
    """Count disruptions per departure airport and day, with the most frequent delay category."""
    count_exprs = dict(
        legs="count(1)",
        cancelled="count_if(dep_status = 'CX' OR arr_status = 'CX')",
        diverted="count(divert_apt)",
        long_delays=f"count_if({DEPARTURE_DELAY} > {LONG_DELAY_MINUTES})",
        gate_changes="count_if(dep_gates > 1)",
    )
    top_category = (
        "min(struct(-legs, delay_category)) FILTER (WHERE delay_category IS NOT NULL)"
    )
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    return (
        legs.filter("flight_kind = 'U' AND std IS NOT NULL")
        .groupBy(
            "dep_apt", *aliased_columns(flight_date=utc_date("std")), "delay_category"
        )
        .agg(*aliased_columns(**count_exprs))
        .groupBy("dep_apt", "flight_date")
        .agg(
            *aliased_columns(
                **sum_exprs, top_delay_category=f"({top_category}).delay_category"
            )
        )
    )


def punctuality_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Report on-time performance of arrivals and departures, with airport and overall totals."""
    return compute_on_time_performance(voyage_states(spark, location))


def approx_delay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each airline's departure delay."""
    return compute_delay_quantiles(voyage_states(spark, location))


def estimate_accuracy(spark: SparkSession, location: str) -> DataFrame:
    """Report each airline's ETD accuracy at 15, 60 and 180 minutes before departure."""
    return compute_estimate_errors(read_table(spark, location, "schedule_log"))


def route_block_times(spark: SparkSession, location: str) -> DataFrame:
    """Report planned versus actual block times, and taxi times, per inbound route."""
    return compute_block_times(voyage_states(spark, location))


def disruption_report(spark: SparkSession, location: str) -> DataFrame:
    """Report cancellations, diversions, long delays and gate changes per airport and day."""
    return summarise_disruptions(leg_current_state(spark, location))
