"""Airport traffic analytics: upcoming arrivals, peak hours and passenger connections.

Flights within a time window of each flight are counted with a sweep-line algorithm: each flight
emits interval start and end events, and a running sum over them counts the open intervals. This
costs about as much as a sort, even for very busy airports.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from flightfold import defaults
from flightfold.analytics.punctuality import IS_CANCELLED, IS_OPERATED
from flightfold.functions.identifiers import flight_designator
from flightfold.functions.sql import (
    literal,
    aliased_columns,
    all_not_null,
    records,
    union_all,
)
from flightfold.functions.times import add_minutes, utc_date
from flightfold.operators.ordered import Ordered, after, preceding
from flightfold.plans.voyages import voyage_states
from flightfold.storage.scratch import materialize

MIN_CONNECTION_MINUTES = 45
MAX_CONNECTION_MINUTES = 240

# Tie-break order for events with the same timestamp, which makes both interval bounds inclusive.
_OPENS, _ARRIVES, _CLOSES = 0, 1, 2


def get_upcoming_arrivals(
    states: DataFrame, now: datetime, hours: int = 48
) -> DataFrame:
    """Return upcoming passenger arrivals, one row per physical flight with all its designators."""
    designator = flight_designator("airline_iata", "trim(flightnumber)")
    operated_as = (
        f"coalesce(IF(codeshare = 1, operating_flightnumber, NULL), {designator})"
    )
    return (
        states.filter(
            f"""arr_dep = 'A' AND pax_flight = 1 AND ata IS NULL
            AND NOT (destination_status <=> 'CX')
            AND sta >= {literal(now)} AND sta < {literal(now + timedelta(hours=hours))}
            AND {all_not_null('origin_iata', 'destination_iata', 'airline_iata', 'flightnumber')}"""
        )
        .groupBy(
            "destination_iata",
            "origin_iata",
            *aliased_columns(operated_as=operated_as, arrival_date=utc_date("sta")),
        )
        .agg(
            *aliased_columns(
                due_at="min(sta)",
                designators=f"array_join(array_sort(collect_set({designator})), ',')",
            )
        )
    )


def compute_peak_hours(states: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Count movements per airport and day, and find the busiest window starting at a movement."""
    movement_time = "IF(arr_dep = 'D', coalesce(atd, std), coalesce(ata, sta))"
    # A movement counts towards windows that start in (moved_at - window_minutes, moved_at].
    event_exprs = [
        dict(
            time=add_minutes("moved_at", -window_minutes),
            opens="true",
            change="arrivals + departures",
        ),
        dict(time="moved_at", opens="false", change="-arrivals - departures"),
    ]
    events = (
        states.filter(f"{IS_OPERATED} AND arr_dep IN ('A', 'D') AND NOT {IS_CANCELLED}")
        .selectExpr("airport_iata", "arr_dep", f"{movement_time} AS moved_at")
        .dropna()
        .groupBy("airport_iata", "moved_at")
        .agg(
            *aliased_columns(
                arrivals="count_if(arr_dep = 'A')", departures="count_if(arr_dep = 'D')"
            )
        )
        .selectExpr(
            "airport_iata", "arrivals", "departures", f"inline({records(event_exprs)})"
        )
    )
    return (
        Ordered.of(events, ["airport_iata"], ["time", "opens"])
        .add(in_period=preceding("sum", "change"))
        .rows.filter("NOT opens")
        .groupBy("airport_iata", *aliased_columns(movement_date=utc_date("time")))
        .agg(
            *aliased_columns(
                arrivals="sum(arrivals)",
                departures="sum(departures)",
                peak_start="min(struct(-in_period, time)).time",
                peak_movements="max(in_period)",
            )
        )
    )


def connections(
    states: DataFrame,
    min_minutes: int = MIN_CONNECTION_MINUTES,
    max_minutes: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Count connecting departures per passenger arrival, excluding flights back to its origin.

    The first sweep, per route, counts return flights and detects when a destination enters or
    leaves the connection window. The second sweep, per airport, sums over all routes.
    """
    flights = materialize(
        states.filter(
            f"""{IS_OPERATED} AND pax_flight = 1 AND NOT {IS_CANCELLED} AND arr_dep IN ('A', 'D')"""
        )
        .select(
            "voyageid",
            "arr_dep",
            *aliased_columns(
                airport="IF(arr_dep = 'A', destination_iata, origin_iata)",
                far_end="IF(arr_dep = 'A', origin_iata, destination_iata)",
                planned="IF(arr_dep = 'A', sta, std)",
            ),
        )
        .dropna()
    )
    event_exprs = [
        dict(
            time=add_minutes("planned", -max_minutes), event=str(_OPENS), change="count"
        ),
        dict(
            time=add_minutes("planned", -min_minutes),
            event=str(_CLOSES),
            change="-count",
        ),
    ]
    route_cols = ["airport", "far_end"]
    departures = flights.filter("arr_dep = 'D'").groupBy(*route_cols, "planned").count()
    events = union_all(
        [
            departures.selectExpr(*route_cols, f"inline({records(event_exprs)})"),
            flights.filter("arr_dep = 'A'").selectExpr(
                *route_cols,
                "voyageid",
                "planned AS time",
                f"{_ARRIVES} AS event",
                "0L AS change",
            ),
        ]
    )
    route_sweep = (
        Ordered.of(events, route_cols, ["time", "event", "voyageid"])
        .add(on_route=preceding("sum", "change"))
        .rows.selectExpr(
            "*", "int(on_route + change > 0) - int(on_route > 0) AS route_change"
        )
    )

    # Close events are in departure order. If the next departure returns to the origin, the first
    # valid connection is the one following that run of departures to the same destination.
    is_close_event = f"event = {_CLOSES}"
    airport_sweep = (
        Ordered.of(route_sweep, ["airport"], ["time", "event", "far_end", "voyageid"])
        .add(
            on_all_routes=preceding("sum", "change"),
            routes=preceding("sum", "route_change"),
            next=after("nearest", f"IF({is_close_event}, struct(time, far_end), NULL)"),
        )
        .then(lambda df: df.filter(f"event != {_OPENS}"))
        .add(
            run_end=after(
                "nearest",
                f"IF({is_close_event} AND next.far_end != far_end, next.time, NULL)",
            )
        )
    )
    first_departure = add_minutes(
        "IF(next.far_end = far_end, run_end, next.time)", min_minutes
    )
    return airport_sweep.rows.filter(f"event = {_ARRIVES}").select(
        "voyageid",
        *aliased_columns(
            connections="on_all_routes - on_route",
            destinations="routes - int(on_route > 0)",
            first_departure=f"IF(on_all_routes > on_route, {first_departure}, NULL)",
        ),
    )


def upcoming_arrivals(
    spark: SparkSession, location: str, now: datetime = defaults.OUTLOOK_FROM
) -> DataFrame:
    """Report passenger arrivals due in the 48 hours from ``now``, with codeshares collapsed."""
    return get_upcoming_arrivals(voyage_states(spark, location), now)


def airport_peak_hours(spark: SparkSession, location: str) -> DataFrame:
    """Report each airport's daily movements and busiest rolling hour, for staff planning."""
    return compute_peak_hours(voyage_states(spark, location))


def connection_options(spark: SparkSession, location: str) -> DataFrame:
    """Report the onward connections available to passengers on each arriving flight."""
    return connections(voyage_states(spark, location))
