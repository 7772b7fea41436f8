"""Watermarks that track how far each feed has been scheduled and changes have been exported.

Jobs keep their watermarks up to date, so only a first run or a recovery needs to scan the log.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from flightfold.defaults import utc
from flightfold.feeds import SLOT, STATUS
from flightfold.functions.sql import create_local_df, union_all
from flightfold.functions.times import format_yyyymmdd
from flightfold.schemas import TABLES
from flightfold.storage.flight_ranges import LAST_LOADED_ID
from flightfold.storage.layouts import DEFAULT_PARTITION
from flightfold.storage.tables import Snapshot, Transaction
from flightfold.storage.warehouse import STREAM_WRITER

# Default watermark for a feed that has not delivered any data.
INITIAL_WATERMARK = utc(2015, 1, 1)

# Key of the export's row in the marks table. Feed rows are keyed by feed code.
EXPORT_SOURCE = "S"
EXPORT_WRITER = "export"

# Writer name shared by all jobs that delete rows from the raw slot table, staging or the log.
ROW_REMOVAL_WRITER = "row removal"

# No flight with an id below this counter was sent after the status watermark.
_MIN_PENDING_ID_COUNTER = "lowest waiting flight id"

# Stored as microseconds since INITIAL_WATERMARK.
_FIRST_STREAM_WATERMARK_COUNTER = f"{STREAM_WRITER} first status mark"

_PROGRESS_COUNTERS = (
    "last scheduled slot id",
    "slot cut-off day",
    "highest scheduled slot id",
)
_REMOVALS_SEEN_COUNTER = "row removals before the slot cut-off"
_NO_ID = -(2**63)


@dataclass(frozen=True)
class IdSequence:
    """The id sequence for a feed's raw rows: its counter and every column that holds its ids."""

    counter: str
    columns: Mapping[str, str]

    def last_used(self, tables: Snapshot) -> int:
        """Return the last allocated id, falling back to the maximum in any column (at least 0)."""
        if self.counter in tables.counters:
            return tables.counters[self.counter]
        ids_df = union_all(
            tables.read(name).selectExpr(f"greatest(0L, {columns}) AS id")
            for name, columns in self.columns.items()
        )
        [(max_id,)] = ids_df.selectExpr("max(id)").collect()
        return max_id or 0


SLOT_IDS = IdSequence(
    "last slot id",
    dict.fromkeys(["slot_rows", "slot_staging", "schedule_log"], "slot_id"),
)
STATUS_IDS = IdSequence(
    LAST_LOADED_ID,
    {
        "status_flights": "flight_id",
        "status_carriers": "carrier_id, carrier_flight_id",
        "status_legs": "leg_id, leg_flight_id",
        "schedule_log": "flight_id, carrier_id, leg_id",
    },
)


def read_watermarks(tables: Snapshot) -> dict[str, datetime]:
    """Read the watermarks from the ``marks`` table, which has one row per source."""
    rows = tables.read("marks").collect() if tables.has("marks") else []
    return {
        source: watermark.astimezone(timezone.utc)
        for source, watermark in rows
        if watermark
    }


def upsert_watermarks(tables: Transaction, watermarks: Mapping[str, datetime]) -> None:
    tables.upsert(
        "marks",
        create_local_df(tables.spark, TABLES["marks"], list(watermarks.items())),
        ["source"],
    )


@dataclass(frozen=True)
class SlotProgress:
    """Progress of loading slot lines into staging and the log.

    ``last_id`` is the maximum id of the slot feed's rows in those tables, and ``cutoff`` is that
    line's file date. ``highest_id`` also covers other feeds' rows, so neither table contains a
    higher slot id.
    """

    last_id: int
    cutoff: date
    highest_id: int

    @classmethod
    def read(cls, tables: Snapshot) -> "SlotProgress":
        """Read the saved progress, or recover it if it is missing or its rows have been deleted."""
        counters = tables.counters
        if _PROGRESS_COUNTERS[0] in counters:
            last_id, cutoff_ordinal, highest_id = map(counters.get, _PROGRESS_COUNTERS)
            saved = cls(last_id, date.fromordinal(cutoff_ordinal), highest_id)
            if counters.get(_REMOVALS_SEEN_COUNTER, 0) == counters.get(
                ROW_REMOVAL_WRITER, 0
            ) or saved._holds(tables):
                return saved
        return cls.recover(tables)

    @classmethod
    def recover(cls, tables: Snapshot) -> "SlotProgress":
        """Recompute the progress with a full scan of the tables."""
        scheduled_df = union_all(
            [tables.read("schedule_log"), tables.read("slot_staging")]
        )
        [(last_id, highest_id)] = scheduled_df.selectExpr(
            f"coalesce(max(IF(feed = '{SLOT.code}', slot_id, NULL)), {_NO_ID}L)",
            f"coalesce(max(slot_id), {_NO_ID}L)",
        ).collect()
        rows = (
            tables.read("slot_rows")
            .filter(f"slot_id = {last_id}")
            .select("file_date")
            .collect()
        )
        return cls(
            last_id, rows[0].file_date if rows else INITIAL_WATERMARK.date(), highest_id
        )

    def _holds(self, tables: Snapshot) -> bool:
        """Check that the last slot line still exists and has a row in staging or the log."""
        is_last = f"slot_id = {self.last_id}"
        last_line_df = tables.read(
            "slot_rows", [f"{self.cutoff:%Y%m%d}", DEFAULT_PARTITION]
        ).filter(is_last)
        days = [
            day
            for (day,) in last_line_df.selectExpr(
                format_yyyymmdd("slot_date")
            ).collect()
        ]
        scheduled_df = tables.read(
            "schedule_log", [*days, DEFAULT_PARTITION]
        ).unionByName(tables.read("slot_staging"))
        return (
            bool(days)
            and not scheduled_df.filter(f"{is_last} AND feed = '{SLOT.code}'").isEmpty()
        )

    def advanced(self, slot_id: int, file_date: date) -> "SlotProgress":
        """Return the progress after scheduling a batch, given its line with the highest id."""
        last_id, cutoff = max((self.last_id, self.cutoff), (slot_id, file_date))
        return SlotProgress(last_id, cutoff, max(self.highest_id, slot_id))

    def store(self, tables: Transaction) -> None:
        values = (self.last_id, self.cutoff.toordinal(), self.highest_id)
        tables.counters.update(zip(_PROGRESS_COUNTERS, values))
        tables.counters[_REMOVALS_SEEN_COUNTER] = tables.counters.get(
            ROW_REMOVAL_WRITER, 0
        )


def get_slot_cutoff(tables: Snapshot) -> date:
    """Return the file date of the last slot line written to staging or the log."""
    return SlotProgress.read(tables).cutoff


def get_latest_logged_status_time(tables: Snapshot) -> datetime:
    """Return the send time of the latest status message in the log."""
    status_df = tables.read("schedule_log").filter(f"feed = '{STATUS.code}'")
    [(latest_time,)] = status_df.selectExpr("max(lastupdated)").collect()
    return latest_time.astimezone(timezone.utc) if latest_time else INITIAL_WATERMARK


def get_status_watermark(tables: Snapshot) -> datetime:
    """Return the send time up to which status messages have been scheduled."""
    return read_watermarks(tables).get(STATUS.code) or get_latest_logged_status_time(
        tables
    )


def get_first_stream_watermark(tables: Transaction, watermark: datetime) -> datetime:
    """Return the status watermark from before streaming began, saving it on the first batch."""
    tables.counters.setdefault(
        _FIRST_STREAM_WATERMARK_COUNTER,
        (watermark - INITIAL_WATERMARK) // timedelta.resolution,
    )
    return INITIAL_WATERMARK + timedelta(
        microseconds=tables.counters[_FIRST_STREAM_WATERMARK_COUNTER]
    )


def recover_status_watermark(tables: Transaction) -> datetime:
    """Recompute the watermark from the log. It may move back, so any stored flight may be pending."""
    watermark = get_latest_logged_status_time(tables)
    upsert_watermarks(tables, {STATUS.code: watermark})
    set_min_pending_flight_id(tables, _NO_ID)
    return watermark


def get_min_pending_flight_id(tables: Snapshot) -> int:
    """Return a lower bound on the ids of stored flights that are pending scheduling."""
    return tables.counters.get(_MIN_PENDING_ID_COUNTER, _NO_ID)


def set_min_pending_flight_id(tables: Transaction, flight_id: int) -> None:
    tables.counters[_MIN_PENDING_ID_COUNTER] = flight_id


def export_mark(
    tables: Snapshot, initial_watermark: datetime = INITIAL_WATERMARK
) -> datetime:
    """Return the stored export watermark, or ``initial_watermark`` before the first export."""
    return read_watermarks(tables).get(EXPORT_SOURCE, initial_watermark)
