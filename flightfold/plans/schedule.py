"""Transforms raw slot lines and status flights into the common 44-column schedule schema."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flightfold.feeds import SLOT, STATUS
from flightfold.functions.identifiers import (
    flight_designator,
    pad_flight_number,
    voyage_key,
)
from flightfold.functions.sql import literal, aliased_columns
from flightfold.functions.times import combine_date_and_time, utc_date, from_utc_ntz
from flightfold.operators.joins import broadcast_if_small, splittable_join
from flightfold.plans.legs import ALL_TIMES, with_utc_times
from flightfold.schemas import SCHEDULE
from flightfold.sources.codes import CodeLists

# A slot file's type is the number of days it covers; only three-day files are scheduled.
SCHEDULED_FILE_TYPE = 3

# Slot files arrive late in the day, so slots on the file date are already in the past.
IS_FUTURE_SLOT = "slot_date > file_date"
IS_SCHEDULED_SLOT = f"file_type = {SCHEDULED_FILE_TYPE} AND {IS_FUTURE_SLOT}"

IS_OPERATING_CARRIER = "coalesce(carrier_codeshare_type, 0) = 0"
IS_MARKETING_CARRIER = "carrier_codeshare_type = 1"

_VOYAGE_KEY = voyage_key(
    "origin_iata",
    "destination_iata",
    "flight_date",
    "coalesce(airline_iata, airline_icao)",
    "flightnumber",
    "arr_dep",
)


def to_schedule_rows(facts: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Project to the schedule schema, adding the voyage key and nulls for missing columns."""
    exprs = {
        name: f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in SCHEDULE.items()
    }
    exprs |= {name: name for name in facts.columns if name in SCHEDULE}
    exprs["voyageid"] = f"{_VOYAGE_KEY} AS voyageid"
    return facts.selectExpr(*extra_columns, *exprs.values())


def slot_backlog(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return the lines to schedule: future slots from three-day files dated after the cutoff."""
    return lines.filter(f"{IS_SCHEDULED_SLOT} AND file_date > {literal(cutoff)}")


def with_slot_routes(lines: DataFrame, codes: CodeLists) -> DataFrame:
    """Derive origin, destination and scheduled time from each line's airport and direction."""
    scheduled_time = combine_date_and_time("slot_date", "slot_time")
    airports = codes.airport_details("airport", "airport").drop("airport_zone")
    return lines.join(airports, "airport", "left").select(
        "*",
        *aliased_columns(
            origin_iata="IF(arrdep = 'D', airport, last_next_iata)",
            origin_icao="IF(arrdep = 'D', airport_icao, last_next_icao)",
            destination_iata="IF(arrdep = 'A', airport, last_next_iata)",
            destination_icao="IF(arrdep = 'A', airport_icao, last_next_icao)",
            std=f"IF(arrdep = 'D', {scheduled_time}, NULL)",
            sta=f"IF(arrdep = 'A', {scheduled_time}, NULL)",
        ),
    )


def slot_schedule_rows(
    lines: DataFrame,
    codes: CodeLists,
    loaded_at: datetime | None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one schedule row per slot line and combination of lookup matches, without a shuffle.

    Lines with an unknown operator are dropped; an unknown airport or service type yields nulls.
    A slot's requested seat count is not exposed to consumers. Without ``loaded_at``,
    ``lastupdated`` defaults to the start of the file date.
    """
    file_midnight = from_utc_ntz("CAST(file_date AS timestamp_ntz)")
    matched = (
        lines.drop("seats")
        .join(codes.operators(), "operator_code")
        .join(codes.service_types("service_type"), "service_type", "left")
    )
    facts = with_slot_routes(matched, codes).select(
        "*",
        *aliased_columns(
            feed=literal(SLOT.code),
            arr_dep="arrdep",
            codeshare="0",
            flight_date="slot_date",
            airport_iata="airport",
            lastupdated=literal(loaded_at) if loaded_at else file_midnight,
            flight_type="service_type",
            pax_flight="servicetype_pax",
        ),
    )
    return to_schedule_rows(facts, extra_columns)


def status_backlog(flights: DataFrame, watermark: datetime) -> DataFrame:
    return flights.filter(f"flight_sent_utc_datetime > {literal(watermark)}")


def prune_by_min_flight_id(
    df: DataFrame, flight_id_col: str, flights: DataFrame
) -> DataFrame:
    """Filter out rows whose flight id is below the minimum in ``flights``.

    Ids increase with load order, so for recent flights the scan skips nearly all row groups.
    """
    return df.filter(col(flight_id_col) >= flights.agg(F.min("flight_id")).scalar())


def find_skipped_flights(
    flights: DataFrame, log: DataFrame, watermark: datetime
) -> DataFrame:
    """Return flights sent at or before the watermark that are missing from the log."""
    candidates = flights.filter(f"flight_sent_utc_datetime <= {literal(watermark)}")
    logged_ids = prune_by_min_flight_id(
        log.select("flight_id"), "flight_id", candidates
    ).distinct()
    return candidates.join(logged_ids, "flight_id", "left_anti")


def leg_movements(flights: DataFrame, legs: DataFrame, codes: CodeLists) -> DataFrame:
    """Return one row per leg departure or arrival at an airport of interest.

    Legs with an unknown airport or service type are dropped. Exploding the directions before the
    lookup avoids an OR join condition. A leg that returns to its origin counts as a departure only.
    """
    directions = "IF(leg_dep_apt = leg_arr_apt, array('D'), array('D', 'A'))"
    resolved = (
        legs.withColumnRenamed("leg_flight_id", "flight_id")
        .transform(splittable_join, flights, ["flight_id"])
        .join(codes.airport_details("leg_dep_apt", "origin"), "leg_dep_apt")
        .join(codes.airport_details("leg_arr_apt", "destination"), "leg_arr_apt")
        .join(codes.service_types("leg_service_type"), "leg_service_type")
        .join(
            codes.aircraft_types("leg_aircraft_act", "actual_icao"),
            "leg_aircraft_act",
            "left",
        )
        .join(
            codes.aircraft_types("leg_aircraft_schd", "planned_icao"),
            "leg_aircraft_schd",
            "left",
        )
        .selectExpr("*", f"explode({directions}) AS arr_dep")
        .selectExpr("*", "IF(arr_dep = 'D', leg_dep_apt, leg_arr_apt) AS airport_iata")
        .join(codes.airports_of_interest("airport_iata"), "airport_iata", "left_semi")
    )
    # Consumers expect the scheduled arrival under "eta", not the feed's estimate.
    return with_utc_times(resolved, set(ALL_TIMES) - {"eta"}).select(
        "*",
        *aliased_columns(
            feed=literal(STATUS.code),
            message_kind="flight_kind",
            flight_date=utc_date("IF(arr_dep = 'D', std, sta)"),
            eta="sta",
            origin_iata="leg_dep_apt",
            destination_iata="leg_arr_apt",
            airport_icao="IF(arr_dep = 'D', origin_icao, destination_icao)",
            last_next_iata="IF(arr_dep = 'D', leg_arr_apt, leg_dep_apt)",
            last_next_icao="IF(arr_dep = 'D', destination_icao, origin_icao)",
            aircraft_iata="IF(leg_aircraft_ch = 'Y', leg_aircraft_act, leg_aircraft_schd)",
            aircraft_icao="IF(leg_aircraft_ch = 'Y', actual_icao, planned_icao)",
            lastupdated="flight_sent_utc_datetime",
            flight_type="leg_service_type",
            pax_flight="servicetype_pax",
            origin_status="leg_dep_delay_stat",
            destination_status="leg_arr_delay_stat",
        ),
    )


def _active_carriers(carriers: DataFrame, codes: CodeLists) -> DataFrame:
    return (
        carriers.filter("carrier_codeshare_type IS NOT NULL")
        .join(codes.active_airlines(), expr("carrier_code = airline_iata"))
        .selectExpr(
            "carrier_flight_id AS flight_id",
            "carrier_id",
            "airline_iata",
            "airline_icao",
            f"{pad_flight_number('carrier_flightnumber')} AS flightnumber",
            "carrier_codeshare_type AS codeshare",
            f"{IS_MARKETING_CARRIER} AS only_sells",
        )
    )


def _with_operating_carriers(df: DataFrame, carriers: DataFrame) -> DataFrame:
    operators = carriers.filter(IS_OPERATING_CARRIER).selectExpr(
        "carrier_flight_id AS flight_id",
        "true AS only_sells",
        f"{flight_designator('carrier_code', 'carrier_flightnumber')} AS operating_flightnumber",
    )
    join_keys = ["flight_id", "only_sells"]
    return splittable_join(df, broadcast_if_small(operators), join_keys, "left").drop(
        "only_sells"
    )


def resolve_carriers(carriers: DataFrame, codes: CodeLists) -> DataFrame:
    """Return carriers that have a codeshare type and match an active airline.

    A marketing carrier is repeated for each operating carrier of its flight.
    """
    return _with_operating_carriers(_active_carriers(carriers, codes), carriers)


def status_schedule_rows(
    flights: DataFrame,
    carriers: DataFrame,
    legs: DataFrame,
    codes: CodeLists,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one schedule row per leg movement, carrier and combination of lookup matches.

    The narrow flight and carrier rows are joined first. If a size check shows they are small, they
    are broadcast to avoid shuffling the wide leg rows; otherwise the legs are shuffled once.
    Operating carriers are joined last, so flights that are filtered out or have no leg of interest
    produce no marketing/operating carrier pairs.
    """
    flight_carriers = splittable_join(
        _active_carriers(carriers, codes), broadcast_if_small(flights), ["flight_id"]
    )
    is_file_backed = bool(flights.inputFiles() and carriers.inputFiles())
    movements = leg_movements(
        broadcast_if_small(flight_carriers) if is_file_backed else flight_carriers,
        legs,
        codes,
    )
    return to_schedule_rows(
        _with_operating_carriers(movements, carriers), extra_columns
    )
