"""Trace schedule values back to their raw source rows and detect withdrawn slots."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from flightfold.feeds import STATUS
from flightfold.functions.sql import literal, aliased_columns, records, union_all
from flightfold.operators.grouping import aggregate_by_key
from flightfold.operators.joins import broadcast_if_small, lookup, splittable_join
from flightfold.plans.voyages import LOG_ORDER, filter_keyed_rows
from flightfold.schemas import VOYAGE_FACTS
from flightfold.storage.scratch import materialize
from flightfold.storage.warehouse import open_tables

_LINEAGE_FIELDS = {
    name: dtype for name, dtype in VOYAGE_FACTS.items() if name != "lastupdated"
}
_SOURCE_COLUMNS = (
    "feed",
    "slot_id",
    "flight_id",
    "carrier_id",
    "leg_id",
    "lastupdated",
)

# Files whose names differ only in date and suffix form a series that lists the same slots daily.
_FILE_SERIES_EXPR = f"translate(left(file_name, length(file_name) - 12), '{ascii_uppercase}', '{ascii_lowercase}')"
_SLOT_KEY_EXPR = (
    "struct(airport, arrdep, operator_code, flightnumber, last_next_iata, slot_date)"
)


def _get_fields_by_source(log: DataFrame) -> DataFrame:
    """Return one row per log row that supplies at least one field of its voyage's state.

    ``supplied`` is a bitmask of those fields, and ``overriding`` is a bitmask of the voyage's
    fields on which the other feeds disagree. Bitmasks defer exploding the fields until output.

    The latest non-null value of each field is first selected per feed. The latest of these
    candidates is the final value, and the second latest is what the other feeds alone would give.
    """
    latest_value_exprs = {
        name: f"max(struct(struct({', '.join(LOG_ORDER)}) AS source, {name} AS value))"
        f" FILTER (WHERE {name} IS NOT NULL)"
        for name in _LINEAGE_FIELDS
    }
    candidates_expr = records(
        dict(
            source=f"{name}.source",
            value=f"string({'unix_micros' if dtype == 'timestamp' else ''}({name}.value))",
        )
        for name, dtype in _LINEAGE_FIELDS.items()
    )
    ranked_expr = "transform(feeds[0], (field, i) -> sort_array(transform(feeds, it -> it[i]), false))"
    sources_expr = (
        "array_distinct(array_compact(transform(ranked, claims -> claims[0].source)))"
    )

    def build_bitmask(condition: str) -> str:
        flags = (
            f"transform(ranked, (claims, i) -> IF({condition}, shiftleft(1L, i), 0L))"
        )
        return f"aggregate({flags}, 0L, (so_far, flag) -> so_far | flag)"

    return (
        log.groupBy("voyageid", "feed")
        .agg(*aliased_columns(**latest_value_exprs))
        .groupBy("voyageid")
        .agg(*aliased_columns(feeds=f"collect_list({candidates_expr})"))
        .selectExpr("voyageid", f"{ranked_expr} AS ranked")
        .select(
            "*",
            *aliased_columns(
                overriding=build_bitmask("get(claims, 1).value != claims[0].value")
            ),
        )
        .selectExpr("*", f"explode({sources_expr}) AS source")
        .select(
            "*", *aliased_columns(supplied=build_bitmask("claims[0].source <=> source"))
        )
        .select("voyageid", "source.*", "supplied", "overriding")
    )


def trace_field_lineage(
    log: DataFrame, slot_lines: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return the source log row for each non-null field of each voyage's state.

    ``raw_kept`` indicates whether that row's slot line or status flight is still stored, and
    ``overrides_other_feed`` whether the other feeds alone would have given a different value.
    """
    fields_by_source = aggregate_by_key(
        filter_keyed_rows(log), ["voyageid"], _get_fields_by_source
    )
    sources = lookup(
        fields_by_source, slot_lines.select("slot_id", "file_name"), ["slot_id"]
    )
    field_names_sql = ", ".join(map(literal, _LINEAGE_FIELDS))
    return (
        lookup(
            sources,
            flights.selectExpr("flight_id", "true AS has_flight"),
            ["flight_id"],
        )
        .selectExpr("*", f"posexplode(array({field_names_sql})) AS (field, field_name)")
        .filter("bit_get(supplied, field) = 1")
        .selectExpr(
            "voyageid",
            "field_name",
            *_SOURCE_COLUMNS,
            "file_name AS slot_file",
            "file_name IS NOT NULL OR has_flight IS TRUE AS raw_kept",
            "bit_get(overriding, field) = 1 AS overrides_other_feed",
        )
    )


def find_withdrawn_voyages(
    log: DataFrame, staging: DataFrame, slot_lines: DataFrame
) -> DataFrame:
    """Return voyages whose slot is missing from the latest subsequent file that should list it.

    A voyage's slot comes from its latest slot line. The slot key excludes the time of day, so a
    retimed slot does not count as withdrawn. Neither does one that was dropped and then relisted.
    """
    listings = slot_lines.select(
        "slot_id",
        "file_date",
        *aliased_columns(series=_FILE_SERIES_EXPR, slot=_SLOT_KEY_EXPR),
    )
    logged_slots = log.selectExpr(
        "voyageid", "slot_id", f"feed = '{STATUS.code}' AS has_status"
    )
    voyage_slots = (
        filter_keyed_rows(
            union_all([logged_slots, staging.select("voyageid", "slot_id")])
        )
        .groupBy("voyageid", "slot_id")
        .agg(*aliased_columns(has_status="bool_or(has_status)"))
    )
    latest_line_expr = "max(struct(file_date AS listed_on, slot_id, series, slot))"
    voyages = (
        lookup(voyage_slots, listings, ["slot_id"])
        .groupBy("voyageid")
        .agg(
            *aliased_columns(
                line=latest_line_expr, has_status="bool_or(has_status) IS TRUE"
            )
        )
        .select("voyageid", "has_status", "line.*")
    )
    # Each set holds at most one entry per calendar day, so it is small enough for a single row.
    series_dates = materialize(
        listings.groupBy("series").agg(*aliased_columns(days="collect_set(file_date)"))
    )
    check_date_expr = (
        "array_max(filter(days, day -> day > listed_on AND day <= slot.slot_date))"
    )
    expected_listings = (
        splittable_join(voyages, broadcast_if_small(series_dates), ["series"])
        .selectExpr(*voyages.columns, f"{check_date_expr} AS file_date")
        .filter("file_date IS NOT NULL")
    )
    join_keys = ["series", "file_date", "slot"]
    withdrawn = expected_listings.join(
        listings.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return withdrawn.withColumnRenamed("file_date", "checked_on").select(
        "voyageid", "slot_id", "slot.slot_date", "listed_on", "checked_on", "has_status"
    )


def export_value_lineage(spark: SparkSession, location: str) -> DataFrame:
    """Report the source feed, raw row and slot file of each exported value, for consumer inquiries."""
    tables = open_tables(spark, location)
    return trace_field_lineage(
        *map(tables.read, ["schedule_log", "slot_rows", "status_flights"])
    )


def withdrawn_slot_voyages(spark: SparkSession, location: str) -> DataFrame:
    """Report voyages that remain in the schedule although their slot has been withdrawn."""
    tables = open_tables(spark, location)
    return find_withdrawn_voyages(
        *map(tables.read, ["schedule_log", "slot_staging", "slot_rows"])
    )
