"""Convert raw status legs to UTC and merge them into one current record per flight leg."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from flightfold.functions.sql import aliased_columns, all_not_null
from flightfold.functions.times import localise_timestamps
from flightfold.operators.fold import fold
from flightfold.sources.codes import CodeLists
from flightfold.storage.tables import Snapshot
from flightfold.storage.warehouse import open_tables

# Source column for each leg time field, grouped by the endpoint where the event occurs.
LEG_TIMES = {
    "origin": {
        "std": "leg_dep_datetime_schd_datetime",
        "etd": "leg_dep_datetime_est_datetime",
        "atd": "leg_dep_datetime_act_datetime",
        "off_time": "leg_dep_offblock_act_datetime",
        "out_time": "leg_dep_airborne_act_datetime",
    },
    "destination": {
        "down_time": "leg_arr_down_act_datetime",
        "on_time": "leg_arr_onblock_act_datetime",
        "sta": "leg_arr_datetime_schd_datetime",
        "eta": "leg_arr_datetime_est_datetime",
        "ata": "leg_arr_datetime_act_datetime",
    },
}
ALL_TIMES = tuple(name for times in LEG_TIMES.values() for name in times)
STATE_TIME_COLUMNS = ("std", "atd", "sta", "eta", "ata")

LEG_KEY = ("flight_transid", "dep_apt", "arr_apt")

_LEG_DETAILS = {
    "aircraft_reg": "leg_aircraft_reg_act",
    "dep_gate": "leg_dep_gate_act",
    "arr_gate": "leg_arr_gate_act",
    "dep_status": "leg_dep_delay_stat",
    "arr_status": "leg_arr_delay_stat",
    "delay_category": "leg_dep_delay_catid",
    "divert_apt": "leg_arr_divert_apt",
}


def with_utc_times(legs_df: DataFrame, time_fields: Collection[str]) -> DataFrame:
    """Add ``time_fields`` as UTC timestamps, using ``origin_zone`` and ``destination_zone``.

    Unless the message specifies exactly ``UTC``, each source time is local to its endpoint.
    """
    zone_exprs, array_exprs, time_exprs = {}, {}, {}
    for endpoint, columns in LEG_TIMES.items():
        if names := [name for name in columns if name in time_fields]:
            local_times = f"array({', '.join(columns[name] for name in names)})"
            zone_exprs[f"{endpoint}_clock_zone"] = (
                f"IF(flight_utcloc = 'UTC', 'UTC', {endpoint}_zone)"
            )
            array_exprs[f"{endpoint}_times"] = localise_timestamps(
                local_times, f"{endpoint}_clock_zone"
            )
            time_exprs |= {
                name: f"{endpoint}_times[{index}]" for index, name in enumerate(names)
            }
    converted_df = legs_df.select("*", *aliased_columns(**zone_exprs)).select(
        "*", *aliased_columns(**array_exprs)
    )
    return converted_df.select("*", *aliased_columns(**time_exprs)).drop(
        *zone_exprs, *array_exprs
    )


def legs_in_utc(
    tables: Snapshot, time_fields: Collection[str] = STATE_TIME_COLUMNS
) -> DataFrame:
    """Return one row per leg that has a matching flight, with ``time_fields`` as UTC timestamps."""
    codes = CodeLists.read(tables)
    legs_df = (
        tables.read("status_legs")
        .withColumnRenamed("leg_flight_id", "flight_id")
        .join(tables.read("status_flights"), "flight_id")
        .join(codes.airport_zone("leg_dep_apt", "origin"), "leg_dep_apt", "left")
        .join(codes.airport_zone("leg_arr_apt", "destination"), "leg_arr_apt", "left")
    )
    return with_utc_times(legs_df, time_fields)


def leg_states(legs_df: DataFrame) -> DataFrame:
    """Merge each leg's reports in send-time order, keeping the fields that the schedule drops.

    These are the registration, gates, reported arrival estimate, delay cause and diversion.
    """
    reports_df = legs_df.filter(all_not_null("leg_dep_apt", "leg_arr_apt")).select(
        "*",
        *aliased_columns(dep_apt="leg_dep_apt", arr_apt="leg_arr_apt", **_LEG_DETAILS),
    )
    return fold(
        reports_df,
        LEG_KEY,
        ["flight_sent_utc_datetime", "leg_id"],
        ["flight_kind", *STATE_TIME_COLUMNS, *_LEG_DETAILS],
        reports="count(1)",
        dep_gates="count(DISTINCT dep_gate)",
    )


def leg_times_utc(spark: SparkSession, location: str) -> DataFrame:
    """Return every leg's scheduled, estimated and actual times in UTC."""
    return legs_in_utc(open_tables(spark, location), ALL_TIMES).select(
        "leg_id", *ALL_TIMES
    )


def leg_current_state(spark: SparkSession, location: str) -> DataFrame:
    """Return one current record per transaction id and airport pair."""
    return leg_states(legs_in_utc(open_tables(spark, location)))
