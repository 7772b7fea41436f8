"""Check scalar SQL expressions against Python's standard library."""

import uuid
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest

from flightfold.defaults import utc
from flightfold.functions import identifiers, text, times
from flightfold.functions.sql import literal, create_local_df
from tests.compare import rows


def evaluate(spark, expression: str, **columns: list) -> list:
    return [
        row["it"]
        for row in rows(create_df(spark, **columns).selectExpr(f"{expression} AS it"))
    ]


def create_df(spark, **columns: list):
    return spark.createDataFrame(pa.table(columns))


def test_literals_round_trip_through_sql(spark):
    row = (
        "it's \\ ${spark.app.name} 😀\n",
        -(2**63),
        0.1,
        True,
        date(1, 1, 1),
        utc(1969, 7, 20),
        None,
    )
    data_types = ("string", "bigint", "double", "boolean", "date", "timestamp", "int")
    schema = {f"c{index}": data_type for index, data_type in enumerate(data_types)}
    assert rows(create_local_df(spark, schema, [row])) == [dict(zip(schema, row))]
    assert rows(create_local_df(spark, schema, [])) == []


def test_guids_are_version_5_uuids(spark):
    keys = ["", "é😀", *(f"AAABBB20240101XA{number:04d}D" for number in range(200))]
    expected = [str(uuid.uuid5(uuid.NAMESPACE_DNS, key)) for key in keys]
    assert evaluate(spark, identifiers.uuid5("key"), key=[*keys, None]) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    "zone",
    [
        "America/New_York",
        "Europe/London",
        "Australia/Lord_Howe",
        "Antarctica/Troll",
        "UTC",
    ],
)
def test_dst_overlaps_use_later_instant_and_gaps_use_prior_offset(spark, zone):
    local_times = [
        datetime(2024, 1, 1) + timedelta(minutes=15 * step) for step in range(366 * 96)
    ]
    expected = [
        max(
            ts.replace(tzinfo=ZoneInfo(zone), fold=f).astimezone(timezone.utc)
            for f in (0, 1)
        )
        for ts in local_times
    ]
    utc_expr = (
        times.localise_timestamps("array(CAST(clock AS timestamp_ntz))", literal(zone))
        + "[0]"
    )
    assert evaluate(spark, utc_expr, clock=[str(ts) for ts in local_times]) == expected


def test_timestamp_formatting_and_date_extraction_use_utc(spark):
    timestamps = [
        utc(2024, 3, 10, 2, 30),
        utc(2024, 11, 3, 5, 30) + timedelta(milliseconds=120),
        utc(1970, 1, 1) - timedelta(microseconds=1),
    ]
    formatted = evaluate(spark, times.format_utc_with_offset("at"), at=timestamps)
    assert formatted == [str(ts) for ts in timestamps]
    assert evaluate(spark, times.utc_date("at"), at=timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_flight_numbers_are_padded_truncated_and_normalised(spark):
    numbers = ["7", "12345", " 0070 ", "0"]
    designators = evaluate(
        spark, identifiers.flight_designator("'XA'", "number"), number=numbers
    )
    assert designators == ["XA 0007", "XA 1234", "XA  007", "XA 0000"]
    assert evaluate(spark, identifiers.normalise_flight_number("n"), n=numbers) == [
        "7",
        "12345",
        "70",
        "",
    ]


def test_file_name_date_prefers_eight_consecutive_digits_even_if_invalid(spark):
    names = [
        "a_2024-01-02_20230304",
        "2024_01_02-2023-05-06",
        "x99999999_2024-01-02",
        "00000101",
        "x",
    ]
    date_expr = text.parse_date(text.extract_date_digits("name"), separator="")
    assert evaluate(spark, date_expr, name=names) == [
        date(2023, 3, 4),
        date(2023, 5, 6),
        None,
        None,
        None,
    ]
