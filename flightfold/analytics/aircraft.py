"""Aircraft rotation analytics: turnaround times and delay propagation between legs."""

from pyspark.sql import DataFrame, SparkSession

from flightfold.analytics.punctuality import (
    ARRIVAL_DELAY,
    DEPARTURE_DELAY,
    ON_TIME_MINUTES,
)
from flightfold.functions.sql import aliased_columns, all_not_null
from flightfold.functions.times import minutes_between
from flightfold.operators.ordered import Ordered, preceding
from flightfold.plans.legs import LEG_KEY, leg_current_state

# Beyond this ground time, a departure delay is no longer attributed to the late arrival.
MAX_PROPAGATION_GROUND_MINUTES = 120

_IS_TURNAROUND = (
    "inbound.arr_apt = dep_apt AND inbound.divert_apt IS NULL AND inbound.ata <= atd"
)
_GROUND_MINUTES = minutes_between("inbound.ata", "atd")


def _build_rotations(legs: DataFrame) -> Ordered:
    """Order flown legs per aircraft, adding position (``place``) and previous leg (``inbound``)."""
    flown_legs = legs.filter(all_not_null("aircraft_reg", "atd")).select(
        "aircraft_reg",
        *LEG_KEY,
        "std",
        "atd",
        "sta",
        "ata",
        "divert_apt",
        *aliased_columns(delay_minutes=DEPARTURE_DELAY, arrival_delay=ARRIVAL_DELAY),
    )
    return Ordered.of(flown_legs, ["aircraft_reg"], ["atd", *LEG_KEY]).add(
        inbound=preceding("nearest", f"struct({', '.join(flown_legs.columns[1:])})"),
        place=preceding("sum", "1L"),
    )


def find_turnarounds(legs: DataFrame) -> DataFrame:
    """Pair an aircraft's consecutive legs at an airport, with actual and planned ground time."""
    return (
        _build_rotations(legs)
        .rows.filter(_IS_TURNAROUND)
        .selectExpr(
            "inbound.flight_transid AS in_transid",
            "inbound.dep_apt AS from_apt",
            "dep_apt AS airport",
            "aircraft_reg",
            "flight_transid AS out_transid",
            "arr_apt AS to_apt",
            f"{_GROUND_MINUTES} AS ground_minutes",
            f"{minutes_between('inbound.sta', 'std')} AS planned_minutes",
        )
    )


def trace_delay_chains(legs: DataFrame) -> DataFrame:
    """Return each late departure with the root leg of its delay chain and its depth in the chain.

    A chain is a run of consecutive legs, so its root is the most recent late leg whose delay was
    not propagated from its inbound leg. A single pass finds it regardless of chain length.
    """
    is_propagated = f"""({_IS_TURNAROUND} AND {_GROUND_MINUTES} <= {MAX_PROPAGATION_GROUND_MINUTES}
        AND inbound.delay_minutes > {ON_TIME_MINUTES}
        AND inbound.arrival_delay > {ON_TIME_MINUTES})"""
    root_expr = (
        f"IF({is_propagated}, NULL, struct(place, {', '.join(LEG_KEY)})) AS own_root"
    )

    def select_late_legs(df: DataFrame) -> DataFrame:
        late_legs = df.filter(f"delay_minutes > {ON_TIME_MINUTES}")
        return late_legs.selectExpr("*", root_expr).drop("inbound")

    return (
        _build_rotations(legs)
        .then(select_late_legs)
        .add(earlier_root=preceding("nearest", "own_root"))
        .rows.selectExpr("*", "coalesce(own_root, earlier_root) AS root")
        .selectExpr(
            *LEG_KEY,
            "root.flight_transid AS root_transid",
            "root.dep_apt AS root_dep_apt",
            "root.arr_apt AS root_arr_apt",
            "int(place - root.place) AS depth",
            "delay_minutes",
        )
    )


def aircraft_turnarounds(spark: SparkSession, location: str) -> DataFrame:
    """Report each aircraft's turnarounds between an arrival and its next departure."""
    return find_turnarounds(leg_current_state(spark, location))


def knock_on_delay_chains(spark: SparkSession, location: str) -> DataFrame:
    """Trace each late departure back through its aircraft's rotation to the root delay."""
    return trace_delay_chains(leg_current_state(spark, location))
