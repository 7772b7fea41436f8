"""Time arithmetic in UTC, and conversion from airport local time.

An *instant* is a ``timestamp``; a *wall-clock time* is a ``timestamp_ntz``.
"""

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 24 * 60

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def to_utc_ntz(instant: str) -> str:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH_NTZ})"


def from_utc_ntz(timestamp_ntz: str) -> str:
    """Convert a ``timestamp_ntz`` in UTC to an instant."""
    return f"timestamp_seconds(CAST({timestamp_ntz} - {_EPOCH_NTZ} AS decimal(18, 6)))"


def time_bucket(instant: str, minutes: int | str) -> str:
    """Return the index of the ``minutes``-long bucket containing the instant, from the Unix epoch."""
    return f"floor(unix_seconds({instant}) / (60D * {minutes}))"


def utc_date(instant: str) -> str:
    return f"date_from_unix_date(int({time_bucket(instant, MINUTES_PER_DAY)}))"


def format_yyyymmdd(day: str) -> str:
    """Format a date as ``YYYYMMDD``."""
    return f"replace(string({day}), '-', '')"


def week_start(day: str) -> str:
    """Return the Monday on or before the date."""
    return f"date_sub({day}, weekday({day}))"


def add_minutes(instant: str, minutes: int | str) -> str:
    return (
        f"timestamp_micros(unix_micros({instant}) + ({minutes}) * {MICROS_PER_MINUTE}L)"
    )


def minutes_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in fractional minutes."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_MINUTE}D)"


def is_time_of_day(text: str) -> str:
    """Check whether the text is a valid ``HH:MM`` or ``HH:MM:SS`` time."""
    return f"{text} RLIKE r'{_TIME_OF_DAY_PATTERN}'"


def combine_date_and_time(day: str, time_of_day: str) -> str:
    """Combine a UTC date and time of day into an instant; null if the time is malformed."""
    timestamp_ntz = (
        f"try_cast(concat(string({day}), ' ', {time_of_day}) AS timestamp_ntz)"
    )
    return f"IF({is_time_of_day(time_of_day)}, {from_utc_ntz(timestamp_ntz)}, NULL)"


def localise_timestamps(local_times: str, zone: str) -> str:
    """Convert an array of wall-clock times in the given time zone to instants.

    An ambiguous time (DST overlap) resolves to the later instant, and a nonexistent time (DST gap)
    uses the offset before the transition. Spark's built-in conversion handles gaps this way but
    picks the earlier instant in an overlap, so the next day's offset is tried first and used if it
    round-trips to the same wall-clock time. Converting an array in a loop keeps the generated code
    small enough for the JVM to compile, unlike ten separate conversions per row.
    """
    next_day_utc = (
        f"to_utc_timestamp({add_minutes('reading', MINUTES_PER_DAY)}, {zone})"
    )
    timestamps = f"transform({local_times}, clock -> {from_utc_ntz('clock')})"
    resolved = f"""transform(array({add_minutes(next_day_utc, -MINUTES_PER_DAY)}), later -> IF(
        from_utc_timestamp(later, {zone}) = reading, later, to_utc_timestamp(reading, {zone})
    ))[0]"""
    skip_conversion = f"reading IS NULL OR {zone} = 'UTC'"
    return f"transform({timestamps}, reading -> IF({skip_conversion}, reading, {resolved}))"


def utc_text(instant: str) -> str:
    """Format an instant as ``YYYY-MM-DD HH:MM:SS`` in UTC, dropping fractional seconds."""
    return f"substring_index(string({to_utc_ntz(instant)}), '.', 1)"


def format_utc_with_offset(instant: str) -> str:
    """Format an instant as ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``, omitting a zero fraction."""
    micros = f"pmod(unix_micros({instant}), 1000000)"
    fraction = f"IF({micros} = 0, '', concat('.', lpad(string({micros}), 6, '0')))"
    return f"concat({utc_text(instant)}, {fraction}, '+00:00')"
