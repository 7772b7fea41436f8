"""Table maintenance: row retention, message deduplication, compaction and watermark recovery."""

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flightfold import defaults
from flightfold.feeds import SLOT, STATUS
from flightfold.functions.sql import (
    literal,
    create_local_df,
    aliased_columns,
    union_all,
)
from flightfold.operators.joins import (
    broadcast_if_small,
    lookup,
    splittable_join,
    with_group_aggregates,
)
from flightfold.plans import marks
from flightfold.plans.backlog import flight_ranges
from flightfold.plans.history import compacted
from flightfold.plans.schedule import slot_backlog, status_backlog
from flightfold.plans.update_index import refresh_index
from flightfold.plans.voyages import changed_since
from flightfold.schemas import FLIGHT_LINKS, columns
from flightfold.session import run_concurrently
from flightfold.sources.codes import CodeLists
from flightfold.storage.footers import ExpiryBounds, read_expiry_bounds
from flightfold.storage.layouts import (
    EXPIRY_COLUMN,
    FLIGHT_EXPIRY_EXPR,
    LAYOUTS,
    NEVER,
    DEFAULT_PARTITION,
    PARTITION,
    UNCHECKED,
)
from flightfold.storage.paths import SharedPath
from flightfold.storage.scratch import WriteResult, materialize
from flightfold.storage.tables import Snapshot, Transaction, partition_of
from flightfold.storage.warehouse import Warehouse, trial_warehouse

log = logging.getLogger(__name__)

_EXPIRING_TABLES = ("slot_rows", "schedule_log", *FLIGHT_LINKS)
_FLIGHT_CHILD_TABLES = ("status_carriers", "status_legs")
_EPOCH = date(1970, 1, 1)

_HOUSEKEEPING_REPORT_SCHEMA = columns(
    "table_name, rows_before bigint, rows_deleted bigint, rows_kept bigint, oldest_kept date"
)


def _with_flight_expiry(
    df: DataFrame, join_key: str, folders: Sequence[str], tables: Snapshot
) -> DataFrame:
    """Add the flight's expiry to carriers or legs and drop orphans, pruning to the folders' id ranges."""
    id_ranges = set(map(partition_of, folders))
    flights = tables.read(
        "status_flights", None if id_ranges & {None, DEFAULT_PARTITION} else id_ranges
    )
    parents = flights.selectExpr(
        f"flight_id AS {join_key}", f"{FLIGHT_EXPIRY_EXPR} AS {EXPIRY_COLUMN}"
    )
    return splittable_join(
        df.drop(EXPIRY_COLUMN), broadcast_if_small(parents), [join_key]
    )


def _delete_expired_rows(
    tables: Transaction, before: Snapshot, name: str, oldest: date, recheck: bool
) -> tuple:
    """Delete one table's expired rows and return its row of the housekeeping report."""
    cutoff_day = (oldest - _EPOCH).days
    folders = before.folders(name)
    bounds = read_expiry_bounds(tables.spark, folders)
    rows_before = sum(stats.rows for stats in bounds.values())
    if name in _FLIGHT_CHILD_TABLES:
        id_ranges = before.partitions("status_flights")
        bounds = {
            folder: stats
            for folder, stats in bounds.items()
            if not recheck
            and stats.first_day != UNCHECKED
            and partition_of(folder) in id_ranges
        }
    unchecked = [folder for folder in folders if folder not in bounds]
    partly_expired = [
        folder
        for folder, stats in bounds.items()
        if stats.first_day < cutoff_day <= stats.last_day
    ]
    retained_stats = [
        stats for stats in bounds.values() if stats.first_day >= cutoff_day
    ]
    tables.clear(
        name,
        [folder for folder, stats in bounds.items() if stats.last_day < cutoff_day],
    )

    def drop_expired(df: DataFrame) -> DataFrame:
        if name not in _FLIGHT_CHILD_TABLES:
            df = df.withColumn(EXPIRY_COLUMN, expr(LAYOUTS[name].expiry))
        elif unchecked:
            df = _with_flight_expiry(
                df, FLIGHT_LINKS[name], unchecked + partly_expired, before
            )
        return df.filter(f"{EXPIRY_COLUMN} >= {cutoff_day}")

    rewritten, unpartitioned_count = run_concurrently(
        tables.spark,
        lambda: tables.rewrite(
            name,
            unchecked + partly_expired,
            drop_expired,
            first=f"min({EXPIRY_COLUMN})",
        ),
        lambda: (
            before.read(name, partitions=()).count() if before.folders(name, ()) else 0
        ),
    )
    if rewritten and rewritten.count:
        retained_stats.append(
            ExpiryBounds(rewritten.count, rewritten.totals["first"], NEVER)
        )
    rows_before = rows_before + unpartitioned_count
    rows_kept = sum(stats.rows for stats in retained_stats)
    log.info("%s: %d of %d rows deleted", name, rows_before - rows_kept, rows_before)
    min_dates = (
        _EPOCH + timedelta(stats.first_day)
        for stats in retained_stats
        if stats.first_day != NEVER
    )
    return (
        name,
        rows_before,
        rows_before - rows_kept,
        rows_kept,
        min(min_dates, default=None),
    )


def delete_old_rows(
    warehouse: Warehouse, oldest: date, recheck_links: bool = False
) -> DataFrame:
    """Delete rows dated before ``oldest`` from the raw tables and the log; return per-table counts.

    Undated rows are retained. Parquet footer statistics identify folders that can be dropped or
    retained entirely, so only those spanning the cutoff are read. Carriers and legs are retained
    only with their parent flight, whose date is stored with them at load time. Those written any
    other way are joined to the flights once. Set ``recheck_links`` to join all of them, which is
    needed after flights are deleted manually.
    """
    with warehouse.transaction(marks.ROW_REMOVAL_WRITER) as tables:
        before = tables.frozen()
        tasks = (
            partial(_delete_expired_rows, tables, before, name, oldest, recheck_links)
            for name in _EXPIRING_TABLES
        )
        report = create_local_df(
            tables.spark,
            _HOUSEKEEPING_REPORT_SCHEMA,
            run_concurrently(tables.spark, *tasks),
        )
        return tables.overwrite("housekeeping_report", report).rows


def find_duplicate_flights(
    flights: DataFrame, carriers: DataFrame, legs: DataFrame
) -> DataFrame:
    """Return each message's duplicates and the flight to keep, chosen by most legs, then lowest id."""

    def count_per_flight(children: DataFrame, join_key: str, name: str) -> DataFrame:
        return children.groupBy(join_key).count().toDF("flight_id", name)

    with_leg_counts = (
        flights.select("flight_id", "flight_transid", "flight_sent_utc_datetime")
        .join(
            count_per_flight(legs, "leg_flight_id", "legs_removed"), "flight_id", "left"
        )
        .fillna(0, "legs_removed")
    )
    with_group_stats = with_group_aggregates(
        with_leg_counts,
        ["flight_transid", "flight_sent_utc_datetime"],
        spread_by="flight_id",
        kept_flight_id="min(struct(-legs_removed, flight_id)).flight_id",
        copies="count(1)",
    )
    return (
        with_group_stats.filter("copies > 1 AND flight_id != kept_flight_id")
        .select("flight_id", "kept_flight_id", "legs_removed")
        .join(
            count_per_flight(carriers, "carrier_flight_id", "carriers_removed"),
            "flight_id",
            "left",
        )
        .fillna(0, "carriers_removed")
    )


def delete_flights(tables: Transaction, flights: WriteResult) -> None:
    """Delete flights and their carriers and legs. ``flights.totals`` must list their id ``ranges``."""

    def delete_from_table(name: str, join_key: str) -> None:
        delete_keys = flights.rows.selectExpr(
            f"flight_id AS {join_key}", "true AS doomed"
        )
        flag_for_deletion = partial(
            lookup, other=broadcast_if_small(delete_keys), keys=[join_key]
        )
        tables.delete(name, flag_for_deletion, [join_key], flights.totals["ranges"])

    if flights.count:
        run_concurrently(
            tables.spark,
            *(partial(delete_from_table, *link) for link in FLIGHT_LINKS.items()),
        )


def deduplicate_flights(warehouse: Warehouse) -> DataFrame:
    """Delete duplicate flights from retried or re-sent files, along with their carriers and legs."""
    with warehouse.transaction(STATUS.loader, STATUS.scheduler) as tables:
        duplicates = find_duplicate_flights(*map(tables.read, FLIGHT_LINKS))
        removed = tables.append(
            "removed_flights", duplicates, ranges=flight_ranges(tables)
        )
        delete_flights(tables, removed)
    log.info("%d repeated flights removed", removed.count)
    return removed.rows


def compact_log(warehouse: Warehouse) -> DataFrame:
    """Compact the log to the rows that determine voyage state, and quarantine rows with a null key."""
    with warehouse.transaction(marks.ROW_REMOVAL_WRITER) as tables:
        schedule = tables.read("schedule_log")
        retained, quarantined = run_concurrently(
            tables.spark,
            lambda: tables.overwrite("schedule_log", compacted(schedule)),
            lambda: tables.append(
                "keyless_schedule_rows", schedule.filter("voyageid IS NULL")
            ),
        )
    log.info(
        "log compacted to %d rows; %d without a key set aside",
        retained.count,
        quarantined.count,
    )
    return retained.rows


def compact_tables(warehouse: Warehouse, threshold_bytes: int = 128 * 2**20) -> None:
    """Partition tables supplied as plain Parquet, and compact partitions that frequent imports
    have fragmented into several small folders. Row contents are unchanged."""
    for name in warehouse.snapshot().tables.keys() - {"unexported_rows"}:
        warehouse.lay_out(name)
        with warehouse.transaction() as tables:
            folders = tables.folders(name)
            small_folders = [
                folder
                for folder in folders
                if SharedPath(tables.spark, folder).size() < threshold_bytes
            ]
            folder_counts = Counter(map(partition_of, small_folders))
            fragmented = [
                folder
                for folder in small_folders
                if folder_counts[partition_of(folder)] > 1
            ]
            tables.rewrite(name, fragmented, lambda df: df.hint("rebalance", PARTITION))
        log.info("%s: %d folders packed", name, len(fragmented))
    with warehouse.transaction() as tables:
        refresh_index(tables)


def recover_watermarks(
    warehouse: Warehouse, initial_export_watermark: datetime = marks.INITIAL_WATERMARK
) -> DataFrame:
    """Recompute the watermarks from the tables, store them, and report the backlog for each.

    The stored export watermark reflects only what was actually exported; ``next_export_mark`` is
    the value that the next export will advance it to.
    """
    with warehouse.transaction(
        SLOT.scheduler, STATUS.scheduler, marks.EXPORT_WRITER
    ) as tables:
        export_watermark = marks.export_mark(tables, initial_export_watermark)
        progress, status_watermark = run_concurrently(
            tables.spark,
            lambda: marks.SlotProgress.recover(tables),
            lambda: marks.recover_status_watermark(tables),
        )
        progress.store(tables)
        cutoff = progress.cutoff
        changed = changed_since(
            tables.read("schedule_log"), CodeLists.read(tables), export_watermark
        )
        backlog = union_all(
            [
                slot_backlog(tables.read("slot_rows"), cutoff).selectExpr(
                    "true AS line"
                ),
                tables.read("slot_staging").selectExpr("true AS staged"),
                status_backlog(tables.read("status_flights"), status_watermark).select(
                    "flight_id"
                ),
                changed.select("last_change"),
            ]
        )
        report = backlog.agg(
            *aliased_columns(
                slot_cutoff=literal(cutoff),
                slot_backlog="count(line)",
                staged_rows="count(staged)",
                status_mark=literal(status_watermark),
                status_backlog="count(flight_id)",
                export_backlog="count(last_change)",
                next_export_mark=f"coalesce(max(last_change), {literal(export_watermark)})",
            )
        )
        watermarks = {
            SLOT.code: datetime.combine(cutoff, time(), timezone.utc),
            marks.EXPORT_SOURCE: export_watermark,
        }
        marks.upsert_watermarks(tables, watermarks)
        return materialize(report)


def table_housekeeping(
    spark: SparkSession, location: str, oldest: date = defaults.RETAIN_FROM
) -> DataFrame:
    """Return per-table deleted and retained row counts after purging rows dated before ``oldest``."""
    return delete_old_rows(trial_warehouse(spark, location), oldest)


def retried_flight_cleanup(spark: SparkSession, location: str) -> DataFrame:
    """Return each removed duplicate of a status message, mapped to the retained copy."""
    return deduplicate_flights(trial_warehouse(spark, location))


def log_compaction(spark: SparkSession, location: str) -> DataFrame:
    """Return the schedule log after compaction."""
    return compact_log(trial_warehouse(spark, location))


def feed_marks(
    spark: SparkSession,
    location: str,
    initial_export_watermark: datetime = defaults.EXPORT_WATERMARK,
) -> DataFrame:
    """Return one row with the watermarks of both feeds and the export, and the backlog for each."""
    return recover_watermarks(
        trial_warehouse(spark, location), initial_export_watermark
    )
