"""End-to-end streaming pipeline, from landing directories to change exports.

Stages communicate only through the warehouse: each streams the commits of the upstream stage, as
well as those of concurrent batch jobs. Each stage resumes independently after a restart.
"""

from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightfold.feeds import SLOT, STATUS, Feed
from flightfold.functions.sql import aliased_columns, is_in, union_all
from flightfold.jobs.exports import trial_destination
from flightfold.jobs.imports import schedule_at_once
from flightfold.jobs.intake import receive_deliveries
from flightfold.operators.fold import fold
from flightfold.operators.joins import lookup
from flightfold.plans.marks import EXPORT_WRITER
from flightfold.plans.schedule import IS_SCHEDULED_SLOT
from flightfold.plans.update_index import index_folders
from flightfold.plans.voyages import (
    LOG_ORDER,
    to_export_rows,
    filter_keyed_rows,
    read_voyage_rows,
    with_exportable,
)
from flightfold.schemas import TABLES, VOYAGE_FACTS
from flightfold.sources.codes import CodeLists
from flightfold.sources.file_store import FileChanged
from flightfold.storage.csv_export import Destination, csv_lines, publish
from flightfold.storage.layouts import LAYOUTS
from flightfold.storage.scratch import materialize, save_to_scratch
from flightfold.storage.tables import Snapshot, Transaction
from flightfold.storage.warehouse import Warehouse, WriteConflict, trial_warehouse
from flightfold.streaming.ingest import SOURCES, start_slot_ingest, start_status_ingest
from flightfold.streaming.runner import start_stream
from flightfold.streaming.table_source import BATCH_BYTES, Follower, stream_tables

DELIVERED_TABLE = "delivered_voyages"

# Same as log order, but ids from streamed files sort by file name instead of arrival order.
_FILE_NAME_ORDER_COLUMNS = (
    "lastupdated",
    "feed",
    "flight_file",
    "flight_id",
    "leg_id",
    "carrier_id",
    "slot_file",
    "slot_id",
)


def start_file_ingestion(
    warehouse: Warehouse, feed: Feed, directory: str, interval: str
) -> StreamingQuery:
    """Poll a filesystem directory and ingest newly marked files into the feed's inbox."""

    def poll_directory(_: DataFrame, __: int) -> None:
        # Files left unprocessed by either error are retried on the next poll.
        with suppress(WriteConflict, FileChanged):
            receive_deliveries(warehouse, directory, feed, datetime.now(timezone.utc))

    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return (
        trigger_df.writeStream.foreachBatch(poll_directory)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{feed.name}_intake")
        .trigger(processingTime=interval)
        .start()
    )


def start_scheduling(
    warehouse: Warehouse, interval: str | None = None, batch_bytes: int = BATCH_BYTES
) -> StreamingQuery:
    """Load raw slot rows and flights not yet logged, plus all staged rows, into the log."""
    table_names = ("slot_rows", "status_flights", "slot_staging")
    slots_df, flights_df, staged_df = stream_tables(
        warehouse, "scheduling", *table_names, batch_bytes=batch_bytes
    )
    # Staged rows only trigger a batch, which reads them from the staging table and truncates it.
    incoming_df = union_all(
        [slots_df.filter(IS_SCHEDULED_SLOT), flights_df, staged_df.select("voyageid")]
    )

    def write_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        schedule_at_once(
            txn,
            batch_df.filter("slot_id IS NOT NULL").select(*TABLES["slot_rows"]),
            batch_df.filter("flight_id IS NOT NULL").select(*TABLES["status_flights"]),
        )

    writers = (SLOT.scheduler, STATUS.scheduler)
    return start_stream(
        "scheduling", incoming_df, warehouse, write_batch, interval, writers
    )


def _find_voyages_to_export(snapshot: Snapshot) -> DataFrame:
    """Return ids of voyages with new exportable rows, or with updates to a previous delivery."""
    changed_df = materialize(
        with_exportable(
            filter_keyed_rows(snapshot.read("unexported_rows")),
            CodeLists.read(snapshot),
        )
        .groupBy("voyageid")
        .agg(*aliased_columns(exportable="bool_or(exportable)"))
    )
    delivered_df = read_voyage_rows(
        snapshot, changed_df.filter("NOT exportable"), DELIVERED_TABLE
    )
    return (
        changed_df.filter("exportable")
        .select("voyageid")
        .union(delivered_df.select("voyageid"))
    )


def _compute_states_by_file_name(
    snapshot: Snapshot, voyages_df: DataFrame
) -> DataFrame:
    """Compute each voyage's latest state, breaking ties by source file name.

    The log is scanned once, and only rows with ids from streamed files are joined to their file.
    """
    source_id_expr = f"IF(feed = '{SLOT.code}', slot_id, flight_id) AS source_id"
    id_range_expr = f"{LAYOUTS[SOURCES].partition} AS id_range"
    has_known_ranges = not snapshot.folders(SOURCES, partitions=())
    is_streamed = (
        is_in("id_range", snapshot.partitions(SOURCES)) if has_known_ranges else "true"
    )
    required_columns = dict.fromkeys(["voyageid", *LOG_ORDER, *VOYAGE_FACTS])
    saved_log = save_to_scratch(
        read_voyage_rows(snapshot, voyages_df)
        .selectExpr(*required_columns, source_id_expr)
        .selectExpr("*", id_range_expr),
        ranges=f"collect_set(IF({is_streamed}, id_range, NULL))",
    )
    sources_df = snapshot.read(SOURCES, saved_log.totals["ranges"])
    streamed_df = lookup(
        saved_log.rows.filter(is_streamed), sources_df, ["feed", "source_id"]
    )
    enriched_df = union_all(
        [streamed_df, saved_log.rows.filter(f"NOT ({is_streamed})")]
    ).selectExpr(
        "*",
        f"IF(feed = '{SLOT.code}', file_order, NULL) AS slot_file",
        f"IF(feed = '{STATUS.code}', file_order, NULL) AS flight_file",
    )
    return fold(enriched_df, ["voyageid"], _FILE_NAME_ORDER_COLUMNS, VOYAGE_FACTS)


def start_delivery(
    warehouse: Warehouse, destination: Destination, interval: str | None = None
) -> StreamingQuery:
    """Export changed voyages whenever rows are appended to the log, replacing the batch export.

    ``delivered_voyages`` mirrors a consumer's state after applying the exports in name order.
    A batch that is interrupted before it commits is exported again.
    """

    def write_batch(txn: Transaction, _: DataFrame, batch_id: int) -> None:
        export_df = to_export_rows(
            _compute_states_by_file_name(txn, _find_voyages_to_export(txn)), "voyageid"
        )
        upserted = txn.upsert(DELIVERED_TABLE, export_df, ["voyageid"])
        if upserted.count:
            publish(
                csv_lines(upserted.rows),
                f"schedule_changes_{batch_id:010d}",
                destination,
            )
        index_folders(txn, txn.folders("unexported_rows"))
        txn.clear("unexported_rows")

    # These rows only trigger a batch, which reads the pending rows from the table and truncates it.
    follower = Follower.of(warehouse, "delivery", "schedule_log")
    new_rows_df = union_all(
        [*follower.stored("unexported_rows"), follower.changes("schedule_log")]
    )
    trigger_df = new_rows_df.select("feed")
    return start_stream(
        "delivery", trigger_df, warehouse, write_batch, interval, [EXPORT_WRITER]
    )


def run_streaming_pipeline(
    warehouse: Warehouse,
    destination: Destination,
    directories: Mapping[Feed, str] | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> list[StreamingQuery]:
    """Start all stages, reading from the feeds' landing ``directories`` and the file store.

    With an ``interval``, the queries run until stopped. Otherwise, the stages process the available
    data in sequence and all terminate before this returns. A backlog is loaded and scheduled in
    batches of ``batch_bytes`` per table; this value can be changed between runs.
    """
    warehouse.lay_out("stored_files")
    queries = []
    for feed, directory in (directories or {}).items():
        if interval:
            queries.append(start_file_ingestion(warehouse, feed, directory, interval))
        else:
            receive_deliveries(warehouse, directory, feed, datetime.now(timezone.utc))
    read_streams = partial(stream_tables, warehouse, batch_bytes=batch_bytes)
    ingest_starters = [
        partial(start_query, *read_streams(start_query.__name__, "stored_files"))
        for start_query in (start_slot_ingest, start_status_ingest)
    ]
    scheduling_starter = partial(start_scheduling, batch_bytes=batch_bytes)
    for stage in (
        ingest_starters,
        [scheduling_starter],
        [partial(start_delivery, destination=destination)],
    ):
        queries += [start_query(warehouse, interval=interval) for start_query in stage]
        for query in [] if interval else queries:
            query.awaitTermination()
    return queries


def stream_feeds_to_export(spark: SparkSession, location: str) -> DataFrame:
    """Run the pipeline over all pending files and rows and return the delivered voyages."""
    warehouse = trial_warehouse(spark, location)
    with warehouse.transaction() as txn:
        txn.clear("unexported_rows")
    run_streaming_pipeline(warehouse, trial_destination(warehouse))
    return warehouse.read(DELIVERED_TABLE).drop("voyageid")
