"""Repair jobs: roll back faulty deliveries and rebuild a corrupted schedule log."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from flightfold import defaults
from flightfold.feeds import FEEDS, SLOT, STATUS
from flightfold.functions.identifiers import uuid5
from flightfold.functions.sql import literal, aliased_columns, is_in
from flightfold.jobs.exports import publish_run, trial_destination
from flightfold.jobs.table_upkeep import delete_flights
from flightfold.operators.bloom import with_bloom_flag
from flightfold.operators.joins import broadcast_if_small, lookup, splittable_join
from flightfold.plans import marks
from flightfold.plans.backlog import flight_ranges
from flightfold.plans.history import matching_field_names, old_and_new_states
from flightfold.plans.schedule import (
    IS_SCHEDULED_SLOT,
    slot_schedule_rows,
    status_schedule_rows,
)
from flightfold.plans.voyages import (
    to_export_rows,
    fold_voyages,
    filter_keyed_rows,
    read_voyage_rows,
)
from flightfold.schemas import FLIGHT_LINKS, SCHEDULE, VOYAGE_FACTS
from flightfold.session import run_concurrently
from flightfold.sources.codes import CodeLists
from flightfold.storage.csv_export import Destination, publish
from flightfold.storage.layouts import DEFAULT_PARTITION
from flightfold.storage.scratch import materialize, save_to_scratch
from flightfold.storage.tables import Snapshot, Transaction
from flightfold.storage.warehouse import Warehouse, trial_warehouse

log = logging.getLogger(__name__)

# Retraction files are written to a subfolder so that they are never mistaken for exports.
RETRACTIONS_NAME_FORMAT = "retractions/schedule_retract_%Y-%m-%d_%H-%M-%S"

# A repair is mutually exclusive with every load, scheduling and export run.
_WRITERS = (
    marks.ROW_REMOVAL_WRITER,
    marks.EXPORT_WRITER,
    *(writer for feed in FEEDS for writer in (feed.loader, feed.scheduler)),
)
# Lineage columns that link a schedule row to its delivery.
_LINK_COLUMNS = ("slot_id", "flight_id", "feed", "lastupdated")
_COMPARED_FIELDS = tuple(name for name in VOYAGE_FACTS if name != "lastupdated")

# Identifies the raw rows that a schedule row was built from; null if any id is missing.
_SOURCE_KEY_EXPR = f"""concat(feed, CASE feed
    WHEN '{SLOT.code}' THEN string(slot_id)
    WHEN '{STATUS.code}' THEN concat(flight_id, '/', leg_id, '/', carrier_id)
END) AS origin"""


@dataclass(frozen=True)
class Deliveries:
    """Selects slot files by file date, and status messages by sent time in ``[start, end)``."""

    file_dates: Sequence[date] = ()
    sent_between: Sequence[datetime] | None = None

    def covers(self, instant: str) -> str:
        start, end = map(literal, self.sent_between or (None, None))
        return f"({instant} >= {start} AND {instant} < {end}) IS TRUE"


@dataclass(frozen=True)
class RebuildResult:
    """The rebuilt log with a ``row_source`` column, the changed voyages, and row counts per feed."""

    rows: DataFrame
    voyages: DataFrame
    report: DataFrame


def _recover_feed_watermarks(tables: Transaction) -> None:
    run_concurrently(
        tables.spark,
        lambda: marks.SlotProgress.recover(tables).store(tables),
        lambda: marks.recover_status_watermark(tables),
    )


def _compute_rollback_actions(df: DataFrame) -> DataFrame:
    """Return the consumer's action for each voyage once the rows flagged ``doomed`` are deleted."""
    state_flags = aliased_columns(in_old="true", in_new="NOT doomed")
    states = old_and_new_states(df.select("*", *state_flags), _COMPARED_FIELDS)
    changed = matching_field_names(
        "NOT (old.{field} <=> new.{field})", _COMPARED_FIELDS
    )
    cleared = matching_field_names(
        "old.{field} IS NOT NULL AND new.{field} IS NULL", _COMPARED_FIELDS
    )
    return states.selectExpr("*", f"IF(new IS NULL, '', {changed}) AS changed").select(
        "voyageid",
        *aliased_columns(
            voyage_guid=uuid5("voyageid"),
            action="IF(new IS NULL, 'retract', IF(changed = '', 'keep', 'correct'))",
            rows_removed="old.log_rows - coalesce(new.log_rows, 0)",
            changed_fields="changed",
            cleared_fields=f"IF(new IS NULL, '', {cleared})",
        ),
    )


def remove_deliveries(warehouse: Warehouse, selection: Deliveries) -> DataFrame:
    """Delete the selected deliveries from the raw tables, staging and the log, and report the impact.

    Returns each voyage that loses log rows, with the ``action`` to take: ``retract``, ``correct``
    or ``keep``. The same commit queues the first two kinds in ``voyages_to_correct`` and rewinds
    the feed watermarks so that corrected deliveries can be imported. A corrected status file must
    have a new file name.
    """
    with warehouse.transaction(*_WRITERS) as tables:
        snapshot = tables.frozen()
        date_filter = is_in("file_date", selection.file_dates)
        partitions = [
            *(f"{day:%Y%m%d}" for day in selection.file_dates),
            DEFAULT_PARTITION,
        ]
        selected_flights = snapshot.read("status_flights").filter(
            selection.covers("flight_sent_utc_datetime")
        )
        slot_ids, flight_ids = run_concurrently(
            tables.spark,
            lambda: save_to_scratch(
                snapshot.read("slot_rows", partitions)
                .filter(date_filter)
                .select("slot_id")
            ),
            lambda: save_to_scratch(
                selected_flights.select("flight_id"), ranges=flight_ranges(snapshot)
            ),
        )

        def flag_for_deletion(df: DataFrame) -> DataFrame:
            for ids, key in ((slot_ids, "slot_id"), (flight_ids, "flight_id")):
                delete_keys = broadcast_if_small(
                    ids.rows.selectExpr(key, f"true AS by_{key}")
                )
                df = lookup(df, delete_keys, [key])
            time_filter = (
                f"feed = '{STATUS.code}' AND {selection.covers('lastupdated')}"
            )
            should_delete = f"(by_slot_id OR by_flight_id OR {time_filter}) IS TRUE"
            return df.selectExpr("*", f"{should_delete} AS doomed")

        def queue_corrections() -> DataFrame:
            flagged = flag_for_deletion(
                filter_keyed_rows(snapshot.read("schedule_log")).select(
                    "voyageid", *_LINK_COLUMNS
                )
            )
            affected_ids = flagged.filter("doomed").select("voyageid").distinct()
            voyages = materialize(
                _compute_rollback_actions(
                    flag_for_deletion(read_voyage_rows(snapshot, affected_ids))
                )
            )
            tables.append("voyages_to_correct", voyages.filter("action != 'keep'"))
            return voyages

        def flag_slot_rows(df: DataFrame) -> DataFrame:
            return df.selectExpr("*", f"{date_filter} AS doomed")

        schedule_tables = ("schedule_log", "slot_staging", "unexported_rows")
        actions, *_ = run_concurrently(
            tables.spark,
            queue_corrections,
            lambda: delete_flights(tables, flight_ids),
            lambda: tables.delete(
                "slot_rows", flag_slot_rows, ["file_date"], partitions
            ),
            *(
                partial(tables.delete, name, flag_for_deletion, _LINK_COLUMNS)
                for name in schedule_tables
            ),
        )
        _recover_feed_watermarks(tables)
    log.info("%d slot lines and %d flights removed", slot_ids.count, flight_ids.count)
    return actions


def export_corrections(
    warehouse: Warehouse, destination: Destination, run_at: datetime
) -> None:
    """Export the state of each voyage in ``voyages_to_correct``, or retract it if it has none.

    The queue is cleared last, so an interrupted run leads to redelivery rather than data loss.
    """
    with warehouse.transaction(marks.EXPORT_WRITER) as tables:
        pending = tables.read("voyages_to_correct").distinct()
        corrected = save_to_scratch(
            to_export_rows(fold_voyages(read_voyage_rows(tables, pending)), "voyageid")
        )
        deleted_voyages = pending.join(corrected.rows, "voyageid", "left_anti")
        retracted = save_to_scratch(
            deleted_voyages.selectExpr(f"{uuid5('voyageid')} AS csv_line")
        )
        publish_run(corrected, destination, run_at)
        if retracted.count:
            name = run_at.astimezone(timezone.utc).strftime(RETRACTIONS_NAME_FORMAT)
            publish(retracted.rows, name, destination, header='"voyageid"')
        tables.clear("voyages_to_correct")
    log.info("%d voyages corrected and %d retracted", corrected.count, retracted.count)


def roll_back(
    warehouse: Warehouse,
    selection: Deliveries,
    destination: Destination,
    run_at: datetime,
) -> DataFrame:
    """Run ``remove_deliveries`` and then ``export_corrections``. Rerun it if interrupted."""
    actions = remove_deliveries(warehouse, selection)
    export_corrections(warehouse, destination, run_at)
    return actions


def _rebuild_log_rows(tables: Snapshot) -> DataFrame:
    """Build log rows from raw slots and timestamped flights. Logged slots keep their last merge time."""
    codes = CodeLists.read(tables)
    logged_slots = tables.read("schedule_log").filter(f"feed = '{SLOT.code}'")
    merge_times = logged_slots.groupBy("slot_id").agg(
        *aliased_columns(merged_at="max(lastupdated)")
    )
    slot_schedule = (
        slot_schedule_rows(
            tables.read("slot_rows").filter(IS_SCHEDULED_SLOT), codes, None
        )
        .join(merge_times, "slot_id", "left")
        .withColumn("lastupdated", coalesce("merged_at", "lastupdated"))
    )
    flights, carriers, legs = map(tables.read, FLIGHT_LINKS)
    timestamped_flights = flights.filter("flight_sent_utc_datetime IS NOT NULL")
    return status_schedule_rows(timestamped_flights, carriers, legs, codes).union(
        slot_schedule.select(*SCHEDULE)
    )


def _split_log(
    old_log: DataFrame, rebuilt_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the log into definitely unaffected rows and the rest, flagged with ``is_replaced``.

    Voyages that gain or lose a row are identified from key columns alone, so only their rows need
    to be joined and compared in full.
    """
    log_keys = old_log.selectExpr("voyageid", _SOURCE_KEY_EXPR).filter(
        "origin IS NOT NULL"
    )
    rebuilt_keys = rebuilt_rows.selectExpr(_SOURCE_KEY_EXPR).distinct()
    replaced = materialize(
        splittable_join(log_keys, rebuilt_keys, ["origin"], "left_semi")
    )
    affected_ids = save_to_scratch(
        replaced.select("voyageid").union(rebuilt_rows.select("voyageid")).distinct()
    )
    flagged = with_bloom_flag(old_log, "voyageid", affected_ids)
    replaced_keys = broadcast_if_small(
        replaced.selectExpr("origin", "true AS is_replaced").distinct()
    )
    affected = lookup(
        flagged.filter("maybe").selectExpr(*SCHEDULE, _SOURCE_KEY_EXPR),
        replaced_keys,
        ["origin"],
    )
    return flagged.filter("NOT maybe").drop("maybe"), materialize(
        affected.drop("origin")
    )


def _build_rebuild_report(new_log: DataFrame, replaced: DataFrame) -> DataFrame:
    row_sources = new_log.select("feed", "row_source").union(
        replaced.selectExpr("feed", "'replaced'")
    )
    counts = {
        source: f"count_if(row_source = '{source}')"
        for source in ("rebuilt", "replaced", "kept")
    }
    return row_sources.groupBy("feed").agg(*aliased_columns(**counts))


def rebuild_log(warehouse: Warehouse, run_at: datetime = defaults.NOW) -> RebuildResult:
    """Rebuild the schedule log from the full raw tables, ignoring watermarks.

    Rebuilt rows are upserted by source key: the slot id, or the flight, leg and carrier ids. All
    other history is preserved. The same commit removes the rebuilt slot rows from staging and
    updates the watermarks, so later runs do not create duplicates. ``rebuilt_voyages`` lists the
    voyages whose state ``changed`` or ``vanished``; the next export sends the former, and
    ``export_corrections`` retracts the latter.
    """
    with warehouse.transaction(*_WRITERS) as tables:
        old_log = tables.read("schedule_log")
        rebuilt_rows = materialize(_rebuild_log_rows(tables))
        unaffected, affected = _split_log(old_log, rebuilt_rows)
        old_rows = affected.select(
            *SCHEDULE, *aliased_columns(in_old="true", in_new="is_replaced IS NULL")
        )
        combined = old_rows.union(
            rebuilt_rows.select(
                *SCHEDULE, *aliased_columns(in_old="false", in_new="true")
            )
        )

        def record_changed_voyages() -> DataFrame:
            has_changed = " OR ".join(
                f"NOT (old.{field} <=> new.{field})" for field in VOYAGE_FACTS
            )
            changed = old_and_new_states(combined, list(VOYAGE_FACTS)).filter(
                has_changed
            )
            change_type = "IF(new IS NULL, 'vanished', 'changed') AS change"
            voyages = tables.overwrite(
                "rebuilt_voyages", changed.selectExpr("voyageid", change_type)
            )
            tables.append(
                "voyages_to_export", voyages.rows.filter("change = 'changed'")
            )
            tables.append(
                "voyages_to_correct", voyages.rows.filter("change = 'vanished'")
            )
            return voyages.rows

        def flag_rebuilt(staged: DataFrame) -> DataFrame:
            delete_keys = (
                rebuilt_rows.selectExpr("slot_id", "true AS doomed").dropna().distinct()
            )
            return lookup(staged, delete_keys, ["slot_id"])

        new_flight_ids = (
            rebuilt_rows.select("flight_id")
            .dropna()
            .subtract(old_log.select("flight_id").dropna())
        )
        flight_loads = new_flight_ids.selectExpr(
            "flight_id", f"{literal(run_at)} AS loaded_at"
        )
        row_source = "IF(in_old, 'kept', 'rebuilt') AS row_source"
        new_log = unaffected.selectExpr(*SCHEDULE, "'kept' AS row_source").union(
            combined.filter("in_new").selectExpr(*SCHEDULE, row_source)
        )
        log_rows, voyages, *_ = run_concurrently(
            tables.spark,
            lambda: tables.overwrite("schedule_log", new_log).rows,
            record_changed_voyages,
            lambda: tables.append("flight_loads", flight_loads),
            lambda: tables.delete("slot_staging", flag_rebuilt, ["slot_id"]),
        )
        counts = _build_rebuild_report(log_rows, affected.filter("is_replaced"))
        report = tables.overwrite("rebuild_report", counts).rows
        _recover_feed_watermarks(tables)
    return RebuildResult(log_rows, voyages, report)


def delivery_rollback(
    spark: SparkSession,
    location: str,
    selection: Deliveries = Deliveries(
        defaults.FAULTY_FILE_DATES, defaults.FAULTY_PERIOD
    ),
    run_at: datetime = defaults.NOW,
) -> DataFrame:
    """Return the voyages to correct, retract or keep when faulty deliveries are rolled back."""
    warehouse = trial_warehouse(spark, location)
    return roll_back(warehouse, selection, trial_destination(warehouse), run_at)


def schedule_log_rebuild(spark: SparkSession, location: str) -> DataFrame:
    """Return the full log after a rebuild, with each row labelled as rebuilt or kept."""
    return rebuild_log(trial_warehouse(spark, location)).rows
