"""Maintain voyage states incrementally from a stream of log rows and export them continuously.

Running aggregates are stored in warehouse tables and committed with each batch's output. Spark's
state store fixes its partition count at first start, so its task size would grow with batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightfold.jobs.exports import trial_destination
from flightfold.jobs.voyage_tables import merge_states
from flightfold.operators.fold import VALUE_POSITIONS_COLUMN
from flightfold.plans.voyages import (
    STATE_COLUMNS,
    to_export_rows,
    filter_keyed_rows,
    with_exportable,
)
from flightfold.schemas import VOYAGE_FACTS
from flightfold.sources.codes import CodeLists
from flightfold.storage.csv_export import Destination, csv_lines, publish
from flightfold.storage.tables import Transaction
from flightfold.storage.warehouse import Warehouse
from flightfold.streaming.runner import run_stream_to_completion, start_stream

LIVE_STATES_TABLE = "live_voyage_state"
LIVE_AGGREGATES_TABLE = "live_voyage_folds"
EXPORTED_TABLE = "exported_voyages"
EXPORT_AGGREGATES_TABLE = "change_export_folds"


def start_voyage_states(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each voyage's latest state and log row count in ``live_voyage_state``.

    ``live_voyage_folds`` additionally tracks the log position of each value.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        updates_df = batch_df.selectExpr("*", "1L AS log_rows")
        merged = merge_states(
            txn,
            LIVE_AGGREGATES_TABLE,
            updates_df,
            STATE_COLUMNS,
            log_rows="sum(log_rows)",
        )
        txn.upsert(
            LIVE_STATES_TABLE, merged.rows.drop(VALUE_POSITIONS_COLUMN), ["voyageid"]
        )

    return start_stream(
        LIVE_STATES_TABLE, filter_keyed_rows(log), warehouse, write_batch, interval
    )


def start_change_export(
    log: DataFrame,
    warehouse: Warehouse,
    destination: Destination,
    interval: str | None = None,
) -> StreamingQuery:
    """Export the voyages updated in each batch, provided they have ever had an exportable row.

    Exports are numbered by batch id, and ``exported_voyages`` mirrors a consumer's state after
    applying them in name order. A batch that is interrupted before it commits is exported again.
    ``change_export_folds`` stores the states of all voyages, exportable or not.
    """
    flagged_df = with_exportable(log, CodeLists.read(warehouse.snapshot()))

    def write_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        merged = merge_states(
            txn,
            EXPORT_AGGREGATES_TABLE,
            batch_df,
            list(VOYAGE_FACTS),
            exportable="bool_or(exportable)",
        )
        export_df = to_export_rows(merged.rows.filter("exportable"), "voyageid")
        upserted = txn.upsert(EXPORTED_TABLE, export_df, ["voyageid"])
        if upserted.count:
            publish(
                csv_lines(upserted.rows),
                f"schedule_changes_{batch_id:010d}",
                destination,
            )

    return start_stream(
        "change_export", filter_keyed_rows(flagged_df), warehouse, write_batch, interval
    )


def stream_voyage_state(spark: SparkSession, location: str) -> DataFrame:
    """Stream the schedule log and return each voyage's latest known values."""
    return run_stream_to_completion(
        start_voyage_states, spark, location, "schedule_log"
    ).read(LIVE_STATES_TABLE)


def stream_change_export(spark: SparkSession, location: str) -> DataFrame:
    """Stream the schedule log and return a consumer's state after applying all exports."""

    def start_query(log: DataFrame, warehouse: Warehouse) -> StreamingQuery:
        return start_change_export(log, warehouse, trial_destination(warehouse))

    return (
        run_stream_to_completion(start_query, spark, location, "schedule_log")
        .read(EXPORTED_TABLE)
        .drop("voyageid")
    )
