"""Standalone queries for each pipeline stage between the inbox and the export.

They run the same code as the jobs without persisting results, so a file, line or voyage can be
traced stage by stage to see why it did or did not reach the consumer.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flightfold import defaults
from flightfold.feeds import FEEDS
from flightfold.functions.identifiers import uuid5
from flightfold.functions.sql import literal, aliased_columns, union_all
from flightfold.operators.ordered import Ordered, preceding
from flightfold.plans import schedule, voyages
from flightfold.plans.backlog import waiting_lines
from flightfold.plans.inbox import complete_files, get_loaded_file_names
from flightfold.plans.marks import SlotProgress, get_status_watermark
from flightfold.plans.update_index import log_updated_on
from flightfold.schemas import SCHEDULE
from flightfold.sources.codes import CodeLists
from flightfold.sources.file_store import ENTRY_KEY
from flightfold.storage.warehouse import open_tables, read_table


def file_name_parts(spark: SparkSession, location: str) -> DataFrame:
    """Parse the name of every file, in any folder, that matches a feed's naming pattern."""
    files = read_table(spark, location, "stored_files").filter("NOT is_folder")
    return union_all(
        files.filter(feed.has_feed_name).select(
            *ENTRY_KEY,
            *aliased_columns(
                feed_name=literal(feed.name),
                name_number=feed.name_number,
                name_stamp=feed.name_stamp,
                file_date=feed.file_date,
            ),
        )
        for feed in FEEDS
    )


def marked_files(spark: SparkSession, location: str) -> DataFrame:
    """Return inbox files that have a completion marker."""
    listing = read_table(spark, location, "stored_files")
    return union_all(complete_files(listing, feed).select(*ENTRY_KEY) for feed in FEEDS)


def unloaded_files(spark: SparkSession, location: str) -> DataFrame:
    """Return complete inbox files that have not been loaded yet, matching by file name."""
    tables = open_tables(spark, location)
    return union_all(
        complete_files(tables.read("stored_files"), feed)
        .join(get_loaded_file_names(tables, feed), "file_name", "left_anti")
        .select(*ENTRY_KEY, "size_bytes")
        for feed in FEEDS
    )


def waiting_slot_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the loaded slot lines that the next run will try to stage."""
    tables = open_tables(spark, location)
    return waiting_lines(tables, SlotProgress.read(tables))


def slot_airlines(spark: SparkSession, location: str) -> DataFrame:
    """Join each slot line to every airline whose IATA or ICAO code matches its operator code."""
    tables = open_tables(spark, location)
    matched = tables.read("slot_rows").join(
        CodeLists.read(tables).operators(), "operator_code"
    )
    return matched.select("slot_id", "operator_code", "airline_iata", "airline_icao")


def slot_routes(spark: SparkSession, location: str) -> DataFrame:
    """Return each slot line's origin, destination and scheduled time."""
    tables = open_tables(spark, location)
    routes = schedule.with_slot_routes(tables.read("slot_rows"), CodeLists.read(tables))
    route_columns = (
        "origin_iata",
        "origin_icao",
        "destination_iata",
        "destination_icao",
    )
    return routes.select("slot_id", *route_columns, "std", "sta")


def waiting_status_flights(spark: SparkSession, location: str) -> DataFrame:
    """Return loaded status flights sent after the watermark, which the next run will schedule."""
    tables = open_tables(spark, location)
    return schedule.status_backlog(
        tables.read("status_flights"), get_status_watermark(tables)
    )


def passed_over_flights(spark: SparkSession, location: str) -> DataFrame:
    """Return status flights sent at or before the watermark that are missing from the log."""
    tables = open_tables(spark, location)
    flights = tables.read("status_flights")
    log = tables.read("schedule_log")
    return schedule.find_skipped_flights(flights, log, get_status_watermark(tables))


def movements_of_interest(spark: SparkSession, location: str) -> DataFrame:
    """Return status leg departures and arrivals at airports of interest, with codes resolved."""
    tables = open_tables(spark, location)
    movements = schedule.leg_movements(
        tables.read("status_flights"),
        tables.read("status_legs"),
        CodeLists.read(tables),
    )
    return movements.select(*(name for name in SCHEDULE if name in movements.columns))


def sellers_and_operators(spark: SparkSession, location: str) -> DataFrame:
    """Return each status flight's carriers, with the operating flight number for codeshares."""
    tables = open_tables(spark, location)
    return schedule.resolve_carriers(
        tables.read("status_carriers"), CodeLists.read(tables)
    )


def rebuilt_schedule(
    spark: SparkSession, location: str, run_at: datetime = defaults.NOW
) -> DataFrame:
    """Recompute all schedule rows from the raw tables, ignoring watermarks, to rebuild the log."""
    tables = open_tables(spark, location)
    codes = CodeLists.read(tables)
    lines = schedule.slot_backlog(tables.read("slot_rows"), date.min)
    status_tables = map(
        tables.read, ["status_flights", "status_carriers", "status_legs"]
    )
    return union_all(
        [
            schedule.slot_schedule_rows(lines, codes, run_at),
            schedule.status_schedule_rows(*status_tables, codes),
        ]
    )


def exportable_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return log rows that trigger an export: keyed rows whose service type is not excluded."""
    tables = open_tables(spark, location)
    log = voyages.filter_keyed_rows(tables.read("schedule_log"))
    flagged = voyages.with_exportable(log, CodeLists.read(tables))
    return flagged.filter("exportable").drop("exportable")


def changed_voyages(
    spark: SparkSession, location: str, watermark: datetime = defaults.EXPORT_WATERMARK
) -> DataFrame:
    """Return the voyages an export from the watermark would select, with their last change time."""
    tables = open_tables(spark, location)
    return voyages.changed_since(
        tables.read("schedule_log"), CodeLists.read(tables), watermark
    )


def changed_voyage_rows(
    spark: SparkSession, location: str, watermark: datetime = defaults.EXPORT_WATERMARK
) -> DataFrame:
    """Return the export input: all log rows of changed voyages, including old and excluded rows."""
    changed = changed_voyages(spark, location, watermark)
    return voyages.read_voyage_rows(open_tables(spark, location), changed)


def voyages_last_changed(
    spark: SparkSession, location: str, dates: Sequence[date] = defaults.BACKDATED_DATES
) -> DataFrame:
    """Return the voyages that a backdated export for ``dates`` would select."""
    return voyages.last_changed_on(
        log_updated_on(open_tables(spark, location), dates), dates
    )


def voyage_timelines(spark: SparkSession, location: str) -> DataFrame:
    """Number each voyage's rows in fold order; rows that tie on all sort keys share a ``step``."""
    log = voyages.filter_keyed_rows(read_table(spark, location, "schedule_log"))
    steps = log.groupBy("voyageid", *voyages.LOG_ORDER).agg(
        *aliased_columns(log_rows="count(1)")
    )
    numbered = Ordered.of(steps, ["voyageid"], voyages.LOG_ORDER).add(
        earlier=preceding("sum", "1L")
    )
    return numbered.rows.selectExpr(*steps.columns, "earlier + 1 AS step")


def voyage_guids(spark: SparkSession, location: str) -> DataFrame:
    """Map each voyage key to its GUID, for looking up a voyage that a consumer asks about."""
    keys = (
        voyages.filter_keyed_rows(read_table(spark, location, "schedule_log"))
        .select("voyageid")
        .distinct()
    )
    return keys.selectExpr("voyageid", f"{uuid5('voyageid')} AS voyage_guid")
