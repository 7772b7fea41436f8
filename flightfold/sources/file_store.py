"""File store backed by the ``stored_files`` table: one row per entry, including inbox file text.

Jobs archive, quarantine and delete files by updating this listing in the same commit as the rows
they load. Physical directories are never modified.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from flightfold.feeds import IS_MARKER, Feed
from flightfold.functions.sql import (
    literal,
    create_local_df,
    aliased_columns,
    union_all,
)
from flightfold.operators.joins import broadcast_if_small
from flightfold.schemas import ENTRIES, STORED_FILES
from flightfold.storage.layouts import partition_may_contain
from flightfold.storage.paths import SharedPath
from flightfold.storage.real_files import (
    list_tree,
    scan_files,
    is_executor_accessible,
    with_contents,
)
from flightfold.storage.scratch import WriteResult, new_scratch_path
from flightfold.storage.tables import Snapshot, Transaction
from flightfold.storage.warehouse import Warehouse

ENTRY_KEY = ("folder", "file_name")

_FILES_PER_SCAN = 10_000
# Above this file count, Spark launches one task per file just to plan the scan.
_FEW_FILES_THRESHOLD = 32


class FileChanged(OSError):
    """A file was modified between listing and reading. Nothing was stored, so callers can retry."""


def is_below(folder: str) -> str:
    """Return a SQL predicate matching entries in the folder or any of its subfolders."""
    return (
        f"(folder = {literal(folder)} OR startswith(folder, {literal(folder + '/')}))"
    )


def filter_files_in_folder(listing_df: DataFrame, folder: str) -> DataFrame:
    return listing_df.filter(f"NOT is_folder AND folder = {literal(folder)}")


def filter_files_under_folder(listing_df: DataFrame, folder: str) -> DataFrame:
    return listing_df.filter(f"NOT is_folder AND {is_below(folder)}")


def read_inbox(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Return the files in a feed's inbox, pruning unrelated partitions of the listing."""
    partitions = [
        p
        for p in snapshot.partitions("stored_files")
        if partition_may_contain(p, feed.inbox)
    ]
    return filter_files_in_folder(snapshot.read("stored_files", partitions), feed.inbox)


def move_entries(
    txn: Transaction, entries_df: DataFrame, table_name: str = "stored_files"
) -> None:
    """Move listing entries to their ``target_folder``, deleting those where it is null.

    A moved entry overwrites an existing one with the same name. If several entries have the same
    destination, the most recently modified one is kept.
    """
    affected_folders = "explode(array_compact(array(folder, target_folder))) AS place"
    metadata = "struct(modified_at, size_bytes, is_folder)"
    changes_df = (
        entries_df.filter("NOT (target_folder <=> folder)")
        .selectExpr("*", affected_folders)
        .groupBy("place", "file_name")
        .agg(
            *aliased_columns(
                arrival=f"max({metadata}) FILTER (WHERE place = target_folder)"
            )
        )
        .selectExpr(
            "place AS folder", "file_name", "arrival.*", "arrival IS NULL AS _deleted"
        )
    )
    txn.upsert(table_name, changes_df, ENTRY_KEY)


def list_directory(spark: SparkSession, directory: str, folder: str = "") -> DataFrame:
    """List a directory recursively as file store entries, each with its physical ``location``.

    The directory maps to ``folder`` in the store, or to the store root by default.
    """
    root = SharedPath(spark, directory)
    relative_path = f"nullif(substr(parent, {len(str(root)) + 2}), '')"
    folder_expr = (
        f"concat_ws('/', nullif({literal(folder)}, ''), {relative_path}) AS folder"
    )
    return (
        list_tree(spark, root).selectExpr("*", folder_expr).select(*ENTRIES, "location")
    )


def _scan_file_contents(files_df: DataFrame, file_count: int) -> DataFrame:
    """Return each ``file_name`` with its ``content``. Large backlogs are scanned in batches because
    the driver holds each scan's file list in memory."""
    spark = files_df.sparkSession
    locations = (
        location for (location,) in files_df.select("location").toLocalIterator()
    )
    batch_dfs = (
        scan_files(spark, "binaryFile", batch).select("file_name", "content")
        for batch in batched(locations, _FILES_PER_SCAN)
    )
    if file_count <= _FILES_PER_SCAN:
        return union_all(batch_dfs)
    staging_path = new_scratch_path(spark)
    for batch_df in batch_dfs:
        batch_df.write.parquet(staging_path, mode="append")
    return spark.read.parquet(staging_path)


def _read_texts(files_df: DataFrame) -> DataFrame:
    """Add ``file_text`` to the entries, dropping files whose size changed since listing."""
    stats_df = files_df.selectExpr("count(1)", "sum(size_bytes)", "min(location)")
    [(file_count, total_bytes, first_path)], spark = (
        stats_df.collect(),
        files_df.sparkSession,
    )
    if not file_count:
        return create_local_df(spark, STORED_FILES, [])
    if file_count > _FEW_FILES_THRESHOLD and is_executor_accessible(
        SharedPath(spark, first_path[: first_path.rindex("/") + 1])
    ):
        contents_df = with_contents(files_df.select(*ENTRIES, "location"), total_bytes)
    else:
        contents_df = _scan_file_contents(files_df, file_count).join(
            broadcast_if_small(files_df.select(*ENTRIES)), "file_name"
        )
    text_expr = "make_valid_utf8(string(content)) AS file_text"
    return contents_df.filter("length(content) = size_bytes").selectExpr(
        *ENTRIES, text_expr
    )


def store_entries(txn: Transaction, entries: WriteResult, read_condition: str) -> None:
    """Upsert file system entries into the store, with text for files matching ``read_condition``.

    Matching files must be in a single folder and are read on executors. Invalid UTF-8 is replaced.
    Raises ``FileChanged`` if a file's size has changed since it was listed.
    """
    has_content = f"({read_condition}) AND size_bytes > 0"
    to_read_df = entries.rows.filter(has_content)
    skipped_df = entries.rows.filter(f"NOT ({has_content})")
    metadata_only_df = skipped_df.selectExpr(
        *ENTRIES, f"IF({read_condition}, '', NULL) AS file_text"
    )
    upsert_result = txn.upsert(
        "stored_files",
        union_all([metadata_only_df, _read_texts(to_read_df)]),
        ENTRY_KEY,
    )
    if upsert_result.count != entries.count:
        raise FileChanged("a file changed while it was being received; run again")


def receive_files(
    warehouse: Warehouse, directory: str, folder: str, with_text: bool = True
) -> int:
    """Ingest new entries from a directory tree into a store folder and return their count.

    An entry is new if its name or modification time is new. Executors read the text of top-level
    files only. The source directory is not modified.
    """
    read_condition = f"{with_text} AND NOT is_folder AND NOT {IS_MARKER} AND folder = {literal(folder)}"
    with warehouse.transaction(f"intake of {folder}") as txn:
        listing_df = list_directory(txn.spark, directory, folder)
        new_entries_df = listing_df.join(
            txn.read("received_entries"), [*ENTRY_KEY, "modified_at"], "anti"
        )
        append_result = txn.append("received_entries", new_entries_df)
        if append_result.count:
            store_entries(txn, append_result, read_condition)
    return append_result.count
