"""Builds voyage states by folding the schedule log to each column's latest non-null value."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from flightfold.functions.identifiers import uuid5
from flightfold.functions.sql import literal, aliased_columns, is_in
from flightfold.functions.times import utc_date
from flightfold.operators.fold import fold
from flightfold.operators.joins import semi_join_stored
from flightfold.schemas import SCHEDULE, VOYAGE_FACTS
from flightfold.sources.codes import CodeLists
from flightfold.storage.layouts import VOYAGE_LAYOUT
from flightfold.storage.scratch import save_to_scratch
from flightfold.storage.tables import Snapshot
from flightfold.storage.warehouse import read_table

# Rows from the same file or merge share an update time; the ids break ties in load order.
LOG_ORDER = ("lastupdated", "feed", "flight_id", "leg_id", "carrier_id", "slot_id")

STATE_COLUMNS = tuple(name for name in SCHEDULE if name != "voyageid")


def filter_keyed_rows(log: DataFrame) -> DataFrame:
    """Return rows with a non-null voyage key."""
    return log.filter("voyageid IS NOT NULL")


def fold_voyages(
    log: DataFrame,
    columns: Iterable[str] = STATE_COLUMNS,
    per: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Compute the state of each voyage, additionally grouped by any ``per`` columns."""
    return fold(
        filter_keyed_rows(log), ["voyageid", *per], LOG_ORDER, columns, **aggregates
    )


def read_voyage_rows(
    tables: Snapshot, voyages: DataFrame, table_name: str = "schedule_log"
) -> DataFrame:
    """Read a table's rows for the given voyages, scanning only their date partitions."""
    keys = save_to_scratch(
        voyages.select("voyageid"), tables.spark, days=VOYAGE_LAYOUT.partitions
    )
    return semi_join_stored(
        tables.read(table_name, keys.totals["days"]), keys.rows, "voyageid"
    )


def with_exportable(log: DataFrame, codes: CodeLists) -> DataFrame:
    """Add ``exportable``: false for excluded service types, true for others, even unknown ones."""
    flagged = log.join(codes.excluded_types(), "flight_type", "left")
    return flagged.selectExpr(*log.columns, "excluded IS NULL AS exportable")


def exportable_voyages(df: DataFrame, codes: CodeLists) -> DataFrame:
    """Return the distinct keys of voyages with at least one exportable row."""
    return (
        with_exportable(filter_keyed_rows(df), codes)
        .filter("exportable")
        .select("voyageid")
        .distinct()
    )


def rows_after_watermark(log: DataFrame, watermark: datetime) -> DataFrame:
    return filter_keyed_rows(log).filter(f"lastupdated > {literal(watermark)}")


def changed_since(log: DataFrame, codes: CodeLists, watermark: datetime) -> DataFrame:
    """Return voyages with an exportable row after the watermark, and their ``last_change``."""
    return (
        with_exportable(rows_after_watermark(log, watermark), codes)
        .groupBy("voyageid")
        .agg(
            *aliased_columns(
                last_change="max(lastupdated)", changed="bool_or(exportable)"
            )
        )
        .filter("changed")
        .drop("changed")
    )


def last_changed_on(log: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return voyages last updated on one of the given UTC dates, with that ``change_date``."""
    earliest = datetime.combine(min(dates), time(), timezone.utc)
    return (
        filter_keyed_rows(log)
        .filter(f"lastupdated >= {literal(earliest)}")
        .groupBy("voyageid")
        .agg(*aliased_columns(change_date=utc_date("max(lastupdated)")))
        .filter(is_in("change_date", dates))
    )


def to_export_rows(states: DataFrame, *extra_columns: str) -> DataFrame:
    """Project to the export schema: the fact columns and a GUID derived from the voyage key."""
    return states.selectExpr(
        *VOYAGE_FACTS, f"{uuid5('voyageid')} AS voyage_guid", *extra_columns
    )


def voyage_states(spark: SparkSession, location: str) -> DataFrame:
    """Return the current state of every voyage, with all schedule columns.

    Reports build on this; column pruning ensures unused columns are never read or aggregated.
    """
    return fold_voyages(read_table(spark, location, "schedule_log"))
