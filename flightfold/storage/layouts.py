"""Partitioning and sort order for growing tables, so that jobs scan only the data they need.

Tables that are looked up or updated by key are partitioned by a value derived from the key. The
schedule log is partitioned by the flight date *embedded* in the voyage key, which colocates a
voyage's rows even when their ``flight_date`` is null or wrong. Flights, carriers and legs are
co-partitioned by flight ID range, so a flight has the same partition key in each table.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flightfold.functions.times import format_yyyymmdd, utc_date
from flightfold.storage.flight_ranges import ID_RANGE_SIZE

SEGMENT, PARTITION = "segment", "partition_key"

# Partition for rows whose partition value is null or empty.
DEFAULT_PARTITION = "other"

# Characters that are not allowed in partition names.
_UNSAFE_CHARS_PATTERN = "[^0-9A-Za-z]"

# First column of every file in tables with expiring rows: the date that determines expiry, in days
# since the Unix epoch. It is never null, so the Parquet footer always has its min/max statistics.
EXPIRY_COLUMN = "expiry_day"
# Sentinel expiry days for undated rows, and for carriers or legs whose flight is not yet looked up.
NEVER, UNCHECKED = 2**31 - 1, 1 - 2**31


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning and sort order of a table.

    ``gathered`` rebalances rows by partition key, for writes that span many partitions.
    ``expiry`` is the SQL expression for ``EXPIRY_COLUMN``, if the table has one. ``by_flight``
    indicates that ``value`` is a flight ID, which the warehouse maps to a range.
    """

    value: str
    order: tuple[str, ...] = ()
    gathered: bool = True
    expiry: str | None = None
    by_flight: bool = False

    @property
    def partition(self) -> str:
        """SQL expression for a row's partition key, as a path-safe string."""
        return f"coalesce(nullif(regexp_replace({self.value}, '{_UNSAFE_CHARS_PATTERN}', '-'), ''), '{DEFAULT_PARTITION}')"

    @property
    def partitions(self) -> str:
        """SQL aggregate expression that collects the distinct partition keys."""
        return f"collect_set({self.partition})"

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the partition and expiry columns, preserving any existing non-null values."""

        def coalesce_with_default(column: str, default_expr: str) -> str:
            return f"coalesce({column if column in df.columns else 'NULL'}, {default_expr}) AS {column}"

        keyed_df = df.selectExpr(
            *(
                [coalesce_with_default(EXPIRY_COLUMN, self.expiry)]
                if self.expiry
                else []
            ),
            *(
                column
                for column in df.columns
                if column not in (EXPIRY_COLUMN, PARTITION)
            ),
            coalesce_with_default(PARTITION, self.partition),
        )
        return keyed_df.hint("rebalance", PARTITION) if self.gathered else keyed_df


VOYAGE_LAYOUT = PartitionLayout(
    "regexp_extract(voyageid, '20[0-9]{2}[01][0-9][0-3][0-9]', 0)", ("voyageid",)
)

SLOT_FILE_DAY_EXPR = "substr(file_name, -12, 8)"
_FILE_MONTH_EXPR = "regexp_extract(file_name, '20[0-9]{2}_?[01][0-9]', 0)"


def build_ledger_layout(ledger_expr: str = "ledger") -> PartitionLayout:
    return PartitionLayout(
        f"concat({ledger_expr}, '-', {_FILE_MONTH_EXPR})", ("file_name",)
    )


def build_expiry_expr(date_expr: str) -> str:
    return f"coalesce(unix_date({date_expr}), {NEVER})"


def _build_flight_layout(
    flight_id_column: str, expiry_expr: str | None = None
) -> PartitionLayout:
    return PartitionLayout(
        flight_id_column,
        (flight_id_column,),
        gathered=False,
        expiry=expiry_expr,
        by_flight=True,
    )


FLIGHT_EXPIRY_EXPR = build_expiry_expr("date(flight_sent_datetime)")

# Archives grow without bound, so they are also partitioned by the month in the file name.
_TOP_FOLDER_LAYOUT = PartitionLayout(
    "concat(substring_index(folder, '/', IF(folder RLIKE '^(inbox|archive)/', 2, 1)),"
    f" IF(startswith(folder, 'archive/'), {_FILE_MONTH_EXPR}, ''))",
    ("folder", "file_name"),
    gathered=False,
)


def partition_may_contain(partition: str, folder: str) -> bool:
    """Return whether a partition of the file store listing can contain entries of the folder."""
    sanitized_folder = re.sub(_UNSAFE_CHARS_PATTERN, "-", folder)
    return partition == DEFAULT_PARTITION or sanitized_folder.startswith(
        partition.rstrip("0123456789-")
    )


LAYOUTS = {
    "schedule_log": PartitionLayout(
        f"coalesce({VOYAGE_LAYOUT.value}, {format_yyyymmdd('flight_date')})",
        ("voyageid",),
        expiry=build_expiry_expr("flight_date"),
    ),
    # Rows are looked up by both file name and file date, so mismatches go to the default partition.
    "slot_rows": PartitionLayout(
        f"IF({SLOT_FILE_DAY_EXPR} = {format_yyyymmdd('file_date')}, {SLOT_FILE_DAY_EXPR}, NULL)",
        ("slot_id",),
        gathered=False,
        expiry=build_expiry_expr("slot_date"),
    ),
    "status_flights": _build_flight_layout("flight_id", FLIGHT_EXPIRY_EXPR),
    # Carriers and legs have no date, so their writers propagate the parent flight's expiry.
    "status_carriers": _build_flight_layout("carrier_flight_id", str(UNCHECKED)),
    "status_legs": _build_flight_layout("leg_flight_id", str(UNCHECKED)),
    "flight_loads": _build_flight_layout("flight_id"),
    "stored_files": _TOP_FOLDER_LAYOUT,
    "nested_files": _TOP_FOLDER_LAYOUT,
    "received_files": PartitionLayout(
        "concat(feed_name, '-', name_day)", ("file_name",)
    ),
    "streamed_sources": PartitionLayout(
        f"concat(feed, source_id DIV {ID_RANGE_SIZE})", ("source_id",), False
    ),
    "file_ledger": build_ledger_layout(),
    "marks": PartitionLayout("source", gathered=False),
    "model_reports": PartitionLayout("model", gathered=False),
    "streamed_status_rows": _build_flight_layout("owner_id"),
    "distinct_messages": PartitionLayout(
        format_yyyymmdd(utc_date("flight_sent_utc_datetime"))
    ),
    "update_rates": PartitionLayout(format_yyyymmdd(utc_date("window_start"))),
    "streamed_schedule": PartitionLayout(
        format_yyyymmdd(utc_date("lastupdated")), ("flight_id",)
    ),
    "voyage_state": VOYAGE_LAYOUT,
    "live_voyage_folds": VOYAGE_LAYOUT,
    "live_voyage_state": VOYAGE_LAYOUT,
    "change_export_folds": VOYAGE_LAYOUT,
    "exported_voyages": VOYAGE_LAYOUT,
    "delivered_voyages": VOYAGE_LAYOUT,
    "voyage_active_periods": VOYAGE_LAYOUT,
    "delay_alerts": VOYAGE_LAYOUT,
    "overdue_arrivals": VOYAGE_LAYOUT,
}
