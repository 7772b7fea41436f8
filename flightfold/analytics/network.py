"""Graph analytics on the feeds: linked voyages, codeshare partners and the route network."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightfold import defaults
from flightfold.analytics.airports import MIN_CONNECTION_MINUTES
from flightfold.functions.sql import literal, aliased_columns, union_all
from flightfold.functions.times import add_minutes
from flightfold.operators.graph import (
    connected_components,
    find_nearest_targets,
    pagerank,
)
from flightfold.operators.joins import broadcast_if_small, with_group_aggregates
from flightfold.plans.legs import leg_states, legs_in_utc
from flightfold.plans.schedule import IS_OPERATING_CARRIER, IS_MARKETING_CARRIER
from flightfold.plans.voyages import filter_keyed_rows
from flightfold.sources.codes import CodeLists
from flightfold.storage.scratch import materialize, save_to_scratch
from flightfold.storage.warehouse import open_tables, read_table

_ROUTE_COLUMNS = ("leg_dep_apt AS source", "leg_arr_apt AS target")


def group_linked_voyages(schedule_log: DataFrame) -> DataFrame:
    """Label each voyage with the minimum voyage ID and the size of its connected component.

    Voyages that share a transaction ID are linked. Each gets an edge only to that transaction's
    minimum voyage ID, which yields the same components as linking every pair.
    """
    voyage_transactions = materialize(
        filter_keyed_rows(schedule_log).select("voyageid", "flight_transid").distinct()
    )
    edges = with_group_aggregates(
        voyage_transactions, ["flight_transid"], "voyageid", target="min(voyageid)"
    )
    components = connected_components(edges.selectExpr("voyageid AS source", "target"))
    groups = with_group_aggregates(
        materialize(components.toDF("voyageid", "component")),
        ["component"],
        spread_by="voyageid",
        smallest="min(voyageid)",
        members="count(1)",
    )
    return (
        voyage_transactions.select("voyageid")
        .distinct()
        .join(groups, "voyageid", "left")
        .selectExpr(
            "voyageid",
            "coalesce(smallest, voyageid) AS group_id",
            "coalesce(members, 1) AS group_size",
        )
    )


def compute_codeshare_stats(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Count flights per marketing/operating carrier pair, with their share of operator flights."""
    flight_cols = ["flight_id", "flight_transid"]
    carrier_roles = materialize(
        carriers.groupBy(
            *aliased_columns(flight_id="carrier_flight_id"), "carrier_code"
        )
        .agg(
            *aliased_columns(
                sells=f"bool_or({IS_MARKETING_CARRIER})",
                flies=f"bool_or({IS_OPERATING_CARRIER})",
            )
        )
        .join(flights.select(*flight_cols), "flight_id")
    )
    operating_carriers = carrier_roles.filter("flies").selectExpr(
        *flight_cols, "carrier_code AS operating_code"
    )
    marketing_carriers = carrier_roles.filter("sells").selectExpr(
        "flight_id", "carrier_code AS marketing_code"
    )
    flight_count = "count(DISTINCT flight_transid)"
    operator_totals = operating_carriers.groupBy("operating_code").agg(
        *aliased_columns(programme=flight_count)
    )
    return (
        marketing_carriers.join(operating_carriers, "flight_id")
        .groupBy("marketing_code", "operating_code")
        .agg(*aliased_columns(flights=flight_count))
        .join(operator_totals, "operating_code")
        .selectExpr(
            "marketing_code",
            "operating_code",
            "flights",
            "flights / programme AS operator_share",
        )
    )


def compute_earliest_arrivals(
    legs: DataFrame,
    origins: DataFrame,
    start: datetime,
    min_connection_minutes: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Compute the earliest scheduled arrival at every airport from each ``dep_apt`` in ``origins``.

    Each iteration keeps the best arrival per origin and destination, and extends only the newly
    improved ones by one leg, until convergence. Each leg joins to at most one arrival per origin.
    """
    timetable = materialize(
        legs.filter(
            f"flight_kind = 'U' AND NOT (dep_status <=> 'CX') AND std >= {literal(start)}"
            " AND sta > std AND dep_apt != arr_apt"
        )
        .groupBy("dep_apt", "arr_apt", "std")
        .agg(*aliased_columns(sta="min(sta)"))
    )
    candidates = timetable.join(origins, "dep_apt", "left_semi").selectExpr(
        "dep_apt AS origin",
        "arr_apt AS destination",
        "sta AS earliest_arrival",
        "true AS is_new",
    )
    while True:
        checkpoint = save_to_scratch(
            candidates.groupBy("origin", "destination")
            .agg(*aliased_columns(best="min(struct(earliest_arrival, is_new))"))
            .select("origin", "destination", "best.*"),
            improved="count_if(is_new)",
        )
        best_arrivals = checkpoint.rows.drop("is_new")
        if not checkpoint.totals["improved"]:
            return best_arrivals
        frontier = checkpoint.rows.filter("is_new").withColumnRenamed(
            "destination", "dep_apt"
        )
        onward_arrivals = (
            timetable.join(broadcast_if_small(frontier), "dep_apt")
            .filter(f"std >= {add_minutes('earliest_arrival', min_connection_minutes)}")
            .filter("arr_apt != origin")
            .selectExpr(
                "origin", "arr_apt AS destination", "sta AS earliest_arrival", "is_new"
            )
        )
        candidates = union_all(
            [best_arrivals.selectExpr("*", "false AS is_new"), onward_arrivals]
        )


def compute_airport_pagerank(
    flights: DataFrame, legs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute airport PageRank, weighting routes by their number of distinct updated flights."""
    updates = flights.filter("flight_kind = 'U'").selectExpr(
        "flight_id AS leg_flight_id", "flight_transid"
    )
    routes = (
        legs.selectExpr("leg_flight_id", *_ROUTE_COLUMNS)
        .filter("source != target")
        .join(updates, "leg_flight_id")
        .groupBy("source", "target")
        .agg(*aliased_columns(weight="count(DISTINCT flight_transid)"))
    )
    return pagerank(routes, iterations, damping).toDF("airport", "score")


def voyage_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group voyage keys for the same physical flight across codeshares, legs and retimings."""
    return group_linked_voyages(read_table(spark, location, "schedule_log"))


def codeshare_partners(spark: SparkSession, location: str) -> DataFrame:
    """Report which marketing carriers sell seats on each operating carrier's flights."""
    tables = open_tables(spark, location)
    return compute_codeshare_stats(
        tables.read("status_flights"), tables.read("status_carriers")
    )


def airport_reachability(spark: SparkSession, location: str) -> DataFrame:
    """Report each airport's nearest airport of interest and the number of hops to reach it."""
    tables = open_tables(spark, location)
    routes = (
        tables.read("status_legs")
        .selectExpr(*_ROUTE_COLUMNS)
        .filter("source != target")
        .distinct()
    )
    targets = CodeLists.read(tables).airports_of_interest("node")
    return find_nearest_targets(routes, targets).toDF("airport", "hops", "gateway")


def earliest_arrival_journeys(
    spark: SparkSession, location: str, start: datetime = defaults.OUTLOOK_FROM
) -> DataFrame:
    """Report the earliest arrival per airport of interest and destination, allowing connections."""
    tables = open_tables(spark, location)
    origins = CodeLists.read(tables).airports_of_interest("dep_apt")
    return compute_earliest_arrivals(leg_states(legs_in_utc(tables)), origins, start)


def airport_traffic_rank(spark: SparkSession, location: str) -> DataFrame:
    """Report each airport's PageRank in the flight network, which accounts for indirect traffic."""
    tables = open_tables(spark, location)
    return compute_airport_pagerank(
        tables.read("status_flights"), tables.read("status_legs")
    )
