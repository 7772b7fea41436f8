"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightfold.schemas import Schema, to_ddl
from flightfold.session import get_parallelism
from flightfold.storage.scratch import passing_scratch, save_to_scratch
from flightfold.storage.tables import Transaction
from flightfold.storage.warehouse import (
    STREAM_WRITER,
    Warehouse,
    WriteConflict,
    trial_warehouse,
)
from flightfold.streaming.table_source import stream_tables

# State is never evicted, so use RocksDB to keep it on executor disks rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a folder outside the warehouse."""
    reader = spark.readStream.schema(to_ddl(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@contextmanager
def _use_default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; a query copies the session config on start."""
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark))
    }
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[Transaction, DataFrame, int], object],
    interval: str | None = None,
    writers: Sequence[str] = (),
) -> StreamingQuery:
    """Run ``write_batch(txn, batch_df, batch_id)`` in one transaction per micro-batch.

    Each commit records the batch id, so a committed batch that Spark replays after a restart is
    skipped. A batch is retried on a write conflict. Empty batches are not committed, which prevents
    streams from triggering each other indefinitely. With an ``interval`` such as ``"1 minute"``,
    the query runs until stopped; otherwise it terminates after processing the available data.
    Scratch data created by ``write_batch`` is cleaned up after each batch.
    """
    writer = f"{STREAM_WRITER} {name}"
    last_batch_key = f"{writer} last batch"

    @passing_scratch(warehouse.spark)
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark saves state only when a batch is consumed, so even a replayed batch is read once.
        saved_batch = save_to_scratch(batch_df, warehouse.spark)
        while (
            saved_batch.count
            and warehouse.snapshot().counters.get(last_batch_key, -1) < batch_id
        ):
            with suppress(WriteConflict), warehouse.transaction(
                writer, *writers
            ) as txn:
                write_batch(txn, saved_batch.rows, batch_id)
                txn.counters[last_batch_key] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_default_settings(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )


def start_upserts(
    table_name: str,
    keys: Sequence[str],
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only the partitions that change."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        txn.upsert(table_name, batch_df, keys)

    return start_stream(table_name, aggregated_df, warehouse, upsert_batch, interval)


def run_stream_to_completion(
    start_query: Callable[..., StreamingQuery],
    spark: SparkSession,
    location: str,
    *table_names: str,
) -> Warehouse:
    """Stream all available data from the named tables in a folder; return the trial warehouse."""
    warehouse = trial_warehouse(spark, location)
    start_query(
        *stream_tables(warehouse, "trial", *table_names), warehouse
    ).awaitTermination()
    return warehouse
