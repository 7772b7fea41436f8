"""Read and write tables that are stored as lists of Parquet folders.

Every write is a regular partitioned Spark write to a new *segment*, which adds one folder per
partition to the table. Updates are copy-on-write: folders are rewritten, never modified in place.
"""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flightfold.functions.sql import create_local_df, aliased_columns
from flightfold.operators.joins import broadcast_if_small
from flightfold.schemas import FLIGHT_LINKS, TABLES, Schema, to_ddl
from flightfold.session import run_concurrently
from flightfold.storage.flight_ranges import (
    INPUT_BOUNDS_KEY,
    FlightRanges,
    compute_input_bounds,
)
from flightfold.storage.layouts import (
    EXPIRY_COLUMN,
    LAYOUTS,
    DEFAULT_PARTITION,
    PARTITION,
    SEGMENT,
    PartitionLayout,
)
from flightfold.storage.scratch import WriteResult, save, save_to_scratch

# Matches the path suffix of a segment folder. Group 1 is the partition, if the table is partitioned.
_SEGMENT_FOLDER_PATTERN = f"{SEGMENT}=[0-9a-f]{{32}}(?:/{PARTITION}=([^/]+))?"


def extract_folder_name(path: str) -> str:
    match = re.search(_SEGMENT_FOLDER_PATTERN, path)
    return match[0] if match else ""


def partition_of(folder: str) -> str | None:
    """Return the folder's partition, or None if it may contain rows from any partition."""
    match = re.search(_SEGMENT_FOLDER_PATTERN, folder)
    return match and match[1]


@dataclass(frozen=True)
class Table:
    schema: Schema
    folders: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """A view of all tables as of one commit.

    ``counters`` holds integers that must be updated atomically with the tables: the commit count
    of each named writer and the last id assigned by a load. ``staged`` records the names under
    which the commit's new rows were staged in the change folders.
    """

    spark: SparkSession
    tables: dict[str, Table]
    counters: dict[str, int]
    staged: dict[str, str] = field(default_factory=dict, kw_only=True)

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the table's folders, optionally pruned to those that may contain ``partitions``."""
        all_folders = self.tables[name].folders if name in self.tables else []
        if partitions is None:
            return all_folders
        target_partitions = {None, *partitions}
        if partitions and name in LAYOUTS and LAYOUTS[name].by_flight:
            target_partitions.add(DEFAULT_PARTITION)
        return [
            folder
            for folder in all_folders
            if partition_of(folder) in target_partitions
        ]

    def partitions(self, name: str) -> set[str]:
        return set(map(partition_of, self.folders(name))) - {None}

    def layout(self, name: str) -> PartitionLayout | None:
        layout = LAYOUTS.get(name)
        if layout and layout.by_flight:
            return replace(
                layout, value=FlightRanges.of(self.counters).of_id(layout.value)
            )
        return layout

    def has(self, name: str) -> bool:
        """Return whether the table has any data, without running a Spark job."""
        return bool(self.folders(name))

    def schema(self, name: str) -> Schema:
        if name not in self.tables and name not in TABLES:
            raise KeyError(f"no table named {name}")
        return self.tables[name].schema if name in self.tables else TABLES[name]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. Pruning by ``partitions`` may still return rows of other partitions."""
        return self._scan(name, self.folders(name, partitions)).drop(EXPIRY_COLUMN)

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read folders, adding each row's source as ``_folder`` (see ``extract_folder_name``)."""
        folder_expr = f"regexp_extract(_metadata.file_path, '{_SEGMENT_FOLDER_PATTERN}', 0) AS _folder"
        return self._scan(name, folders).selectExpr("*", folder_expr)

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = dict(self.schema(name))
        if name in LAYOUTS and LAYOUTS[name].expiry:
            schema[EXPIRY_COLUMN] = "int"
        if not folders:
            return create_local_df(self.spark, schema, [])
        return self.spark.read.schema(to_ddl(schema)).parquet(*folders)


@dataclass
class Transaction(Snapshot):
    """A snapshot plus the transaction's own writes, which may run concurrently.

    ``appended`` lists the folders that contain new rows, as opposed to rewritten existing rows.
    """

    root: str
    appended: dict[str, list[str]] = field(default_factory=dict)
    _lock: Lock = field(default_factory=Lock)

    def frozen(self) -> Snapshot:
        """Return a snapshot of the current state that is unaffected by later writes."""
        return Snapshot(self.spark, dict(self.tables), dict(self.counters))

    def append(self, name: str, df: DataFrame, **metrics: str) -> WriteResult:
        """Append rows. Columns outside the table schema appear only in the returned rows."""
        result, new_folders = self._write(name, df, [], metrics)
        self.appended.setdefault(name, []).extend(new_folders)
        return result

    def read_appended(self, name: str) -> DataFrame:
        """Read the rows that this transaction has appended to a table."""
        return self.spark.read.schema(to_ddl(self.schema(name))).parquet(
            *self.appended[name]
        )

    def share_appended(self, name: str, other: str) -> None:
        """Register this transaction's appends to ``name`` in ``other`` without copying data."""
        self._swap(other, self.schema(name), self.appended[name], self.appended[name])

    def overwrite(self, name: str, df: DataFrame, **metrics: str) -> WriteResult:
        """Overwrite the rows visible to this transaction, preserving concurrent appends."""
        return self._write(name, df, self.folders(name), metrics)[0]

    def overwrite_folders(
        self, name: str, folders: Sequence[str], df: DataFrame
    ) -> WriteResult:
        """Replace the given folders with ``df``, without marking its rows as appended."""
        return self._write(name, df, folders, {})[0]

    def clear(self, name: str, folders: Collection[str] | None = None) -> None:
        """Drop the given folders (by default, all visible ones), preserving concurrent appends."""
        if self.has(name):
            folders_to_drop = self.folders(name) if folders is None else folders
            self._swap(name, self.schema(name), folders_to_drop, [])

    def rewrite(
        self,
        name: str,
        folders: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        **metrics: str,
    ) -> WriteResult | None:
        """Rewrite the given folders by applying ``transform``. Return None if there are none."""
        if not folders:
            return None
        if name in FLIGHT_LINKS and not all(map(partition_of, folders)):
            with self._lock:
                if INPUT_BOUNDS_KEY not in self.counters:
                    self.counters.update(
                        compute_input_bounds(self.read("status_flights", partitions=()))
                    )
        partition_expr = f"nullif(regexp_extract(_metadata.file_path, '{_SEGMENT_FOLDER_PATTERN}', 1), '')"
        existing_df = self._scan(name, folders)
        rewritten_df = transform(
            existing_df.selectExpr("*", f"{partition_expr} AS {PARTITION}")
        )
        columns = [*existing_df.columns, *([PARTITION] if name in LAYOUTS else [])]
        return self._write(name, rewritten_df.select(*columns), folders, metrics)[0]

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> WriteResult:
        """Replace all existing rows for each key in ``df``, in a table partitioned by its keys.

        Keys must not be null. A row whose optional ``_deleted`` column is true deletes its key.
        Only the keys' partitions are scanned, and only folders with a matching key are rewritten.
        """
        is_deleted = "_deleted" if "_deleted" in df.columns else "false"
        if not self.has(name):
            return self.append(
                name, df.filter(f"{is_deleted} IS NOT TRUE").drop("_deleted")
            )
        changes = save_to_scratch(df, self.spark, partitions=LAYOUTS[name].partitions)
        changed_keys_df = broadcast_if_small(changes.rows.select(*keys))
        candidate_folders = self.folders(name, changes.totals["partitions"])

        def delete_matched_rows() -> None:
            matched_folders = self._holding(name, candidate_folders, changed_keys_df)
            self.rewrite(
                name,
                matched_folders,
                lambda old_df: old_df.join(changed_keys_df, list(keys), "left_anti"),
            )

        if changes.count:
            inserts_df = changes.rows.filter(f"{is_deleted} IS NOT TRUE").drop(
                "_deleted"
            )
            run_concurrently(
                self.spark, delete_matched_rows, lambda: self.append(name, inserts_df)
            )
        return changes

    def delete(
        self,
        name: str,
        flag_deletes: Callable[[DataFrame], DataFrame],
        predicate_columns: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> int:
        """Delete the rows marked by ``flag_deletes`` and return the number deleted.

        ``flag_deletes`` may read only ``predicate_columns`` and must add a ``doomed`` column that
        is true for rows to delete. Only the given partitions are scanned, and only partially
        deleted folders are rewritten.
        """
        if not (folders := self.folders(name, partitions)):
            return 0
        folder_counts = (
            flag_deletes(
                self.read_folders(name, folders).select("_folder", *predicate_columns)
            )
            .groupBy("_folder")
            .agg(*aliased_columns(stored="count(1)", deleted="count_if(doomed)"))
            .filter("deleted > 0")
            .collect()
        )
        remaining_counts = {
            row["_folder"]: row.stored - row.deleted for row in folder_counts
        }
        self.clear(
            name,
            [
                folder
                for folder in folders
                if remaining_counts.get(extract_folder_name(folder)) == 0
            ],
        )
        folders_to_rewrite = [
            folder
            for folder in folders
            if remaining_counts.get(extract_folder_name(folder))
        ]
        self.rewrite(
            name,
            folders_to_rewrite,
            lambda df: flag_deletes(df).filter("doomed IS NOT TRUE"),
        )
        return sum(row.deleted for row in folder_counts)

    def folders_holding(self, name: str, keys: DataFrame) -> list[str]:
        """Return the folders that contain any of ``keys``, in a table partitioned by its keys."""
        if not self.has(name):
            return []
        distinct_keys = save_to_scratch(
            keys.distinct(), self.spark, partitions=LAYOUTS[name].partitions
        )
        candidate_folders = self.folders(name, distinct_keys.totals["partitions"])
        return self._holding(
            name, candidate_folders, broadcast_if_small(distinct_keys.rows)
        )

    def _holding(self, name: str, folders: Sequence[str], keys: DataFrame) -> list[str]:
        """Return the folders that contain any of ``keys``, plus any not yet partitioned."""
        matched_names = set()
        if partitioned_folders := list(filter(partition_of, folders)):
            matched_df = self.read_folders(name, partitioned_folders).join(
                keys, keys.columns, "left_semi"
            )
            matched_names = {
                folder
                for (folder,) in matched_df.select("_folder").distinct().collect()
            }
        return [
            path
            for path in folders
            if not partition_of(path) or extract_folder_name(path) in matched_names
        ]

    def _write(
        self,
        name: str,
        df: DataFrame,
        old_folders: Sequence[str],
        metrics: dict[str, str],
    ) -> tuple[WriteResult, list[str]]:
        segment_path = f"{self.root}/{name}/{SEGMENT}={uuid4().hex}"
        if layout := self.layout(name):
            metrics = metrics | {"partitions": f"collect_set({PARTITION})"}
            result = save(
                self.spark,
                layout.deal(df),
                segment_path,
                PARTITION,
                *layout.order,
                **metrics,
            )
            new_folders = [
                f"{segment_path}/{PARTITION}={value}"
                for value in sorted(result.totals["partitions"])
            ]
        else:
            result = save(self.spark, df, segment_path, **metrics)
            new_folders = [segment_path] if result.count else []
        result = replace(result, rows=result.rows.drop(PARTITION, EXPIRY_COLUMN))
        self._swap(
            name, TABLES.get(name) or dict(result.rows.dtypes), old_folders, new_folders
        )
        return result, new_folders

    def _swap(
        self,
        name: str,
        schema: Schema,
        old_folders: Collection[str],
        new_folders: Sequence[str],
    ) -> None:
        with self._lock:
            table = self.tables.get(name) or Table(schema)
            removed_folders = set(old_folders)
            retained_folders = [
                folder for folder in table.folders if folder not in removed_folders
            ]
            self.tables[name] = replace(
                table, folders=[*retained_folders, *new_folders]
            )
