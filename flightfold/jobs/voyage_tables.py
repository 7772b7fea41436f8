"""Tables derived from the schedule log: the current state of each voyage, and its history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightfold.operators.fold import VALUE_POSITIONS_COLUMN, resumable_fold
from flightfold.plans.history import plan_versions
from flightfold.plans.voyages import LOG_ORDER, STATE_COLUMNS, filter_keyed_rows
from flightfold.session import run_concurrently
from flightfold.storage.scratch import WriteResult, materialize
from flightfold.storage.tables import Transaction
from flightfold.storage.warehouse import Warehouse, trial_warehouse

STATE_TABLE = "voyage_state"


def merge_states(
    txn: Transaction,
    table: str,
    batch: DataFrame,
    columns: Sequence[str],
    **aggregates: str,
) -> WriteResult:
    """Merge log rows into a resumable state table and return the states of the batch's voyages.

    Any folder containing one of these voyages has to be rewritten anyway. Passing all of its
    states through the fold avoids two joins between the wide rows and the batch's keys.
    """
    keyed_df = filter_keyed_rows(batch)
    fold_args = (["voyageid"], LOG_ORDER, columns)
    if not (folders := txn.folders_holding(table, keyed_df.select("voyageid"))):
        return txn.append(table, resumable_fold(keyed_df, *fold_args, **aggregates))
    new_df = keyed_df.selectExpr("*", "true AS touched")
    existing_df = txn.read_folders(table, folders)
    merged_df = materialize(
        resumable_fold(
            new_df, *fold_args, existing_df, touched="bool_or(touched)", **aggregates
        )
    )
    touched_df, untouched_df = (
        merged_df.filter(cond).drop("touched")
        for cond in ("touched", "touched IS NULL")
    )
    write_result, _ = run_concurrently(
        txn.spark,
        lambda: txn.append(table, touched_df),
        lambda: txn.overwrite_folders(table, folders, untouched_df),
    )
    return write_result


def upsert_states(warehouse: Warehouse, batch: DataFrame) -> int:
    """Upsert log rows into the state table, field by field, and return the affected voyage count.

    The table tracks the log position of each value, so batches may be late, out of order or
    replayed. Only the date partitions of the batch's voyages are read and written.
    """
    with warehouse.transaction(STATE_TABLE) as txn:
        return merge_states(txn, STATE_TABLE, batch, STATE_COLUMNS).count


def read_states(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(STATE_TABLE).drop(VALUE_POSITIONS_COLUMN)


def rebuild_history(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``voyage_versions`` with every version of each voyage's plan."""
    with warehouse.transaction("voyage_versions") as txn:
        return txn.overwrite(
            "voyage_versions", plan_versions(txn.read("schedule_log"))
        ).rows


def voyage_versions(spark: SparkSession, location: str) -> DataFrame:
    """Return every version of each voyage's plan with its validity period."""
    return rebuild_history(trial_warehouse(spark, location))
