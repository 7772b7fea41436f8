"""Select inbox files for import and determine their load order and disposition."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightfold.feeds import (
    FEEDS,
    IS_MARKER,
    DATA_FILE_NAME_EXPR,
    SLOT,
    STATUS_LOADED_LEDGER,
    Feed,
)
from flightfold.functions.sql import literal, aliased_columns, is_in, union_all
from flightfold.operators.joins import semi_join_stored
from flightfold.operators.ordered import Ordered, preceding
from flightfold.sources.file_store import ENTRY_KEY, filter_files_in_folder
from flightfold.storage.layouts import (
    DEFAULT_PARTITION,
    SLOT_FILE_DAY_EXPR,
    PartitionLayout,
    build_ledger_layout,
)
from flightfold.storage.paths import SharedPath
from flightfold.storage.scratch import save_to_scratch
from flightfold.storage.tables import Snapshot
from flightfold.storage.warehouse import open_tables

log = logging.getLogger(__name__)


def load_record_partitions(feed: Feed) -> str:
    """Build an aggregate over ``file_name`` listing the partitions that would hold load records."""
    is_slot = feed.code == SLOT.code
    layout = (
        PartitionLayout(SLOT_FILE_DAY_EXPR)
        if is_slot
        else build_ledger_layout(literal(STATUS_LOADED_LEDGER))
    )
    return f"collect_set(IF({feed.has_feed_name}, {layout.partition}, NULL))"


def get_loaded_file_names(
    tables: Snapshot, feed: Feed, partitions: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct names of the feed's previously loaded files.

    Pass ``partitions`` from ``load_record_partitions`` to prune the scan. The result is then only
    guaranteed to cover the file names those partitions were computed from.
    """
    if feed.code == SLOT.code:
        records_df = tables.read(
            "slot_rows", partitions and {*partitions, DEFAULT_PARTITION}
        )
    else:
        records_df = tables.read("file_ledger", partitions).filter(
            f"ledger = '{STATUS_LOADED_LEDGER}'"
        )
    return records_df.select("file_name").distinct()


def decide_file_admission(
    listing_df: DataFrame, loaded_df: DataFrame, feed: Feed
) -> DataFrame:
    """Assign a ``decision`` to each name with an inbox file or marker, without reading contents."""
    decision = f"""CASE
        WHEN NOT {feed.has_feed_name} THEN 'bad_name'
        WHEN NOT has_file THEN 'missing_file'
        WHEN NOT has_marker THEN 'no_marker'
        WHEN was_loaded THEN 'already_loaded'
        ELSE 'ready'
    END"""
    return (
        filter_files_in_folder(listing_df, feed.inbox)
        .select(*aliased_columns(is_marker=IS_MARKER, file_name=DATA_FILE_NAME_EXPR))
        .groupBy("file_name")
        .agg(
            *aliased_columns(
                has_file="bool_or(NOT is_marker)", has_marker="bool_or(is_marker)"
            )
        )
        .join(
            loaded_df.selectExpr("file_name", "true AS was_loaded"), "file_name", "left"
        )
        .select(
            *aliased_columns(
                feed_name=literal(feed.name),
                file_name="file_name",
                decision=decision,
                name_stamp=feed.name_stamp,
                file_type=(
                    feed.name_number if feed.code == SLOT.code else "string(NULL)"
                ),
            )
        )
    )


def complete_files(listing_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the inbox files that match the feed's naming pattern and have a marker file."""
    inbox_df = filter_files_in_folder(listing_df, feed.inbox)
    markers_df = inbox_df.filter(IS_MARKER).selectExpr(
        f"{DATA_FILE_NAME_EXPR} AS file_name"
    )
    return inbox_df.filter(feed.has_feed_name).join(
        markers_df, "file_name", "left_semi"
    )


@dataclass(frozen=True)
class Intake:
    """The complete ``files`` with their contents, their total size, and previously ``loaded`` names.

    ``in_place`` lists the physical paths of files that are too large to store inline.
    """

    files: DataFrame
    total_bytes: int
    loaded: DataFrame
    in_place: list[str]

    @classmethod
    def of(cls, tables: Snapshot, listing_df: DataFrame, feed: Feed) -> "Intake":
        """Select files by name only, so their contents are read once and need not be shuffled."""
        complete_df = with_locations(tables, complete_files(listing_df, feed))
        clamped_size = f"least(greatest(size_bytes, 0), {2**31})"
        manifest = save_to_scratch(
            complete_df.select("file_name", "size_bytes", "location"),
            size=f"coalesce(sum(IF(location IS NULL, {clamped_size}, 0)), 0)",
            partitions=load_record_partitions(feed),
            in_place="collect_set(location)",
        )
        inline_df = manifest.rows.filter("location IS NULL")
        files_df = semi_join_stored(
            filter_files_in_folder(listing_df, feed.inbox), inline_df, "file_name"
        )
        loaded_df = get_loaded_file_names(tables, feed, manifest.totals["partitions"])
        return cls(
            files_df,
            manifest.totals["size"],
            loaded_df,
            sorted(manifest.totals["in_place"]),
        )


def with_locations(tables: Snapshot, files_df: DataFrame) -> DataFrame:
    """Add the physical ``location`` of files whose contents are not stored inline.

    If such a file is missing or was modified after it was received, it is excluded because its
    marker is stale. It stays in the inbox, without blocking other files, until it is restored or
    gets a new marker.
    """
    located_df = files_df.join(
        tables.read("files_in_place"), [*ENTRY_KEY, "modified_at"], "left"
    )
    if not tables.has("files_in_place"):
        return located_df
    received_df = located_df.selectExpr(
        "location", "size_bytes", "unix_seconds(modified_at)"
    )
    stale_locations = [
        location
        for location, size, mtime in received_df.filter(
            "location IS NOT NULL"
        ).collect()
        if SharedPath(tables.spark, location).state() != (size, mtime)
    ]
    for location in stale_locations:
        log.warning("%s is no longer as it was received, and waits", location)
    return located_df.filter(
        f"location IS NULL OR NOT {is_in('location', stale_locations)}"
    )


def assign_load_dispositions(
    verdicts_df: DataFrame,
    loaded_df: DataFrame,
    feed: Feed,
    stop_at_failure: bool = False,
) -> DataFrame:
    """Order validated files by the timestamp in their names and assign each a ``disposition``.

    The disposition is ``rejected``, ``skipped`` (already loaded), ``failed`` or ``loaded``. With
    ``stop_at_failure``, all files after the first failure are ``pending``. Each loaded file gets
    the offset ``ids_before``, the sum of ``ids_needed`` over the preceding loaded files, so that
    executors can assign row ids independently while preserving load order.
    """
    base_disposition = """CASE
        WHEN verdict = 'rejected' THEN 'rejected'
        WHEN was_loaded THEN 'skipped'
        WHEN verdict = 'failed' THEN 'failed'
        ELSE 'loaded'
    END"""
    files_df = verdicts_df.join(
        loaded_df.selectExpr("file_name", "true AS was_loaded"), "file_name", "left"
    ).select(
        *verdicts_df.columns,
        *aliased_columns(name_stamp=feed.name_stamp, fate=base_disposition),
    )
    ordered = Ordered.of(files_df, [], ["name_stamp", "file_name"]).add(
        files_before=preceding("sum", "1L"),
        ids_before=preceding("sum", "IF(fate = 'loaded', ids_needed, 0L)"),
        follows_failure=preceding("max", "fate = 'failed'"),
    )
    return ordered.rows.select(
        *verdicts_df.columns,
        "ids_before",
        *aliased_columns(
            feed_name=literal(feed.name),
            run_position="files_before + 1",
            disposition=(
                "IF(follows_failure, 'pending', fate)" if stop_at_failure else "fate"
            ),
        ),
    )


def inbox_admission(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each inbox file is ready to import and, if not, why."""
    tables = open_tables(spark, location)
    listing_df = tables.read("stored_files")
    return union_all(
        decide_file_admission(listing_df, get_loaded_file_names(tables, feed), feed)
        for feed in FEEDS
    )
