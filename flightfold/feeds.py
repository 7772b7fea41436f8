"""Configuration for the two feeds: file name patterns, folders, ledgers and alert thresholds."""

from dataclasses import dataclass

from flightfold.functions.sql import literal
from flightfold.functions.text import parse_date, parse_int

MARKER_SUFFIX = ".done"

# An empty "<name>.done" marker next to a data file signals that the file is complete.
IS_MARKER = f"endswith(lower(file_name), '{MARKER_SUFFIX}')"
DATA_FILE_NAME_EXPR = f"IF({IS_MARKER}, left(file_name, length(file_name) - {len(MARKER_SUFFIX)}), file_name)"


@dataclass(frozen=True)
class Feed:
    """Configuration for one feed. Use ``dataclasses.replace`` to override folders or file names.

    In ``name_pattern``, group 1 captures the file type or sender number and group 2 the timestamp.
    The SQL expression properties reference the ``file_name`` column.
    """

    name: str
    code: str
    name_pattern: str
    inbox: str
    archive: str
    remote: str
    warning_minutes: int
    critical_minutes: int

    @property
    def loader(self) -> str:
        """The writer name a run uses to claim the feed's raw tables."""
        return f"{self.name} load"

    @property
    def scheduler(self) -> str:
        """The writer name a run uses to promote raw rows to staging or the schedule log."""
        return f"{self.name} scheduling"

    @property
    def download_ledger(self) -> str:
        return f"{self.name}_download"

    @property
    def has_feed_name(self) -> str:
        return f"file_name RLIKE {literal(self.name_pattern)}"

    @property
    def name_number(self) -> str:
        return self._name_part(1)

    @property
    def name_stamp(self) -> str:
        """The date or timestamp in the file name, as digits only."""
        return f"replace({self._name_part(2)}, '_', '')"

    @property
    def name_day(self) -> str:
        """The first eight digits of ``name_stamp``, not validated as a date."""
        return f"left({self.name_stamp}, 8)"

    @property
    def file_date(self) -> str:
        return parse_date(self.name_day, separator="")

    @property
    def file_type(self) -> str:
        return parse_int(self.name_number)

    def _name_part(self, group: int) -> str:
        return f"nullif(regexp_extract(file_name, {literal(self.name_pattern)}, {group}), '')"


SLOT = Feed(
    name="slot",
    code="A",
    name_pattern=r"(?i)SLOTROLL([0-9]+)_([0-9]{8})\.CSV\z",
    inbox="inbox/slot",
    archive="archive/slot",
    remote="remote/slot",
    warning_minutes=3000,
    critical_minutes=3000,
)

STATUS = Feed(
    name="status",
    code="O",
    name_pattern=r"(?is)\A([0-9]+)_(?:SH)?([0-9]{4}(?:_[0-9]{2}){5}).*\.xml\z",
    inbox="inbox/status",
    archive="archive/status",
    remote="remote/status",
    warning_minutes=40,
    critical_minutes=60,
)

FEEDS = (SLOT, STATUS)

STATUS_STAGE = "stage/status"
STATUS_LOADED_LEDGER = "status_loaded"
