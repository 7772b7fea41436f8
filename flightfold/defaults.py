"""Default dates and timestamps for the ``(spark, location)`` entry points.

Only streams read the wall clock, to record file and flight ingestion times, so every result is
reproducible. Scheduled runs pass their own values; the CLI passes the current time.
"""

from datetime import date, datetime, timezone


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=timezone.utc)


NOW = utc(2024, 4, 9)
TODAY = NOW.date()

MERGE_TIME = utc(2024, 3, 31)
EXPORT_WATERMARK = utc(2024, 3, 28)
CYCLE_EXPORT_WATERMARK = utc(2024, 3, 30)
BACKDATED_DATES = (
    date(2024, 1, 1),
    date(2024, 3, 10),
    date(2024, 3, 20),
    date(2024, 3, 29),
)
AS_OF_TIMES = (utc(2024, 3, 8, 12), utc(2024, 3, 15, 12), utc(2024, 3, 22, 12))

POLL_TIMES = (*(utc(2024, 4, day, hour) for day in (7, 8) for hour in (0, 12)), NOW)

FAULTY_FILE_DATES = (date(2024, 3, 28), date(2024, 3, 29))
FAULTY_PERIOD = (utc(2024, 3, 29, 6), utc(2024, 3, 29, 12))

RETAIN_FROM = date(2024, 3, 15)
FIRST_FRESHNESS_CHECK = utc(2024, 3, 1)
OUTLOOK_FROM = utc(2024, 3, 30)

DELAY_SCORING_FROM = date(2024, 3, 22)
LOAD_SCORING_FROM = date(2024, 4, 4)
