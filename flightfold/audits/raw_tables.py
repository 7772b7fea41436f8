"""Audit the raw tables for loaded rows that did not, or might not, reach the schedule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightfold.feeds import SLOT, STATUS
from flightfold.functions.sql import literal, aliased_columns, records, union_all
from flightfold.functions.times import minutes_between
from flightfold.operators.joins import splittable_join
from flightfold.operators.ordered import Ordered, preceding
from flightfold.plans.marks import INITIAL_WATERMARK, get_slot_cutoff
from flightfold.plans.schedule import IS_FUTURE_SLOT, SCHEDULED_FILE_TYPE
from flightfold.sources.codes import CodeLists
from flightfold.storage.tables import Snapshot
from flightfold.storage.warehouse import open_tables, read_table

# Columns that hold flight ids or slot ids, as alias -> (table, id type, id column).
_ID_REFERENCES = {
    "flight": ("status_flights", "flight", "flight_id"),
    "leg": ("status_legs", "flight", "leg_flight_id"),
    "carrier": ("status_carriers", "flight", "carrier_flight_id"),
    "logged_flight": ("schedule_log", "flight", "flight_id"),
    "slot": ("slot_rows", "slot", "slot_id"),
    "staged": ("slot_staging", "slot", "slot_id"),
    "logged_slot": ("schedule_log", "slot", "slot_id"),
}

# Check name -> (alias of the table to check, violation condition on an id's row counts).
_INTEGRITY_CHECKS = {
    "leg_without_flight": ("leg", "flight = 0"),
    "carrier_without_flight": ("carrier", "flight = 0"),
    "flight_without_leg": ("flight", "leg = 0"),
    "flight_without_carrier": ("flight", "carrier = 0"),
    "log_without_flight": ("logged_flight", "flight = 0"),
    "log_without_slot": ("logged_slot", "slot = 0"),
    "staged_without_slot": ("staged", "slot = 0"),
    "staged_and_logged": ("staged", "logged_slot > 0"),
}


def _flag_known_codes(
    df: DataFrame, column: str, reference_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true if the value of ``column`` is in ``reference_df``'s first column."""
    known_codes = reference_df.selectExpr(
        f"{reference_df.columns[0]} AS {column}", "true AS _known"
    ).distinct()
    joined = df.join(known_codes, column, "left")
    return joined.selectExpr(*df.columns, f"_known IS TRUE AS {flag_column}")


def _with_known_operator(slot_lines: DataFrame, codes: CodeLists) -> DataFrame:
    return _flag_known_codes(
        slot_lines, "operator_code", codes.operators(), "known_operator"
    )


def find_late_arriving_flights(flights: DataFrame) -> DataFrame:
    """Return flights sent before ``prior_mark``, the latest send time of any flight loaded earlier."""
    send_times = flights.selectExpr(
        "flight_id", "flight_transid", "flight_sent_utc_datetime AS sent"
    )
    return (
        Ordered.of(send_times.filter("sent IS NOT NULL"), [], ["flight_id"])
        .add(prior_mark=preceding("max", "sent"))
        .rows.filter("sent < prior_mark")
        .selectExpr(
            "* EXCEPT (sent)",
            f"{minutes_between('sent', 'prior_mark')} AS minutes_late",
        )
    )


def replay_slot_files(slot_lines: DataFrame, codes: CodeLists) -> DataFrame:
    """Return the outcome of each three-day file, assuming the cutoff advances after every file.

    A file is ``shadowed`` if a previously loaded file with the same or a later date had usable lines.
    """
    files = (
        _with_known_operator(
            slot_lines.filter(f"file_type = {SCHEDULED_FILE_TYPE}"), codes
        )
        .groupBy("file_name", "file_date")
        .agg(
            *aliased_columns(
                first_id="min(slot_id)",
                usable_lines=f"count_if({IS_FUTURE_SLOT} AND known_operator)",
            )
        )
    )
    replayed = Ordered.of(files, [], ["first_id"]).add(
        newest=preceding("max", "IF(usable_lines > 0, file_date, NULL)")
    )
    outcome_expr = """CASE
        WHEN usable_lines = 0 THEN 'unusable' WHEN file_date > cutoff THEN 'staged' ELSE 'shadowed'
    END"""
    return replayed.rows.select(
        "file_name",
        "file_date",
        "usable_lines",
        *aliased_columns(
            cutoff=f"greatest(newest, {literal(INITIAL_WATERMARK.date())})",
            outcome=outcome_expr,
        ),
    )


def count_line_outcomes(
    slot_lines: DataFrame,
    staging: DataFrame,
    log: DataFrame,
    codes: CodeLists,
    cutoff: date,
) -> DataFrame:
    """Count each file's lines by the pipeline stage reached, or by the first reason for exclusion."""
    progress = (
        union_all(
            [
                log.selectExpr("slot_id", "true AS logged"),
                staging.selectExpr("slot_id", "false AS logged"),
            ]
        )
        .groupBy("slot_id")
        .agg(*aliased_columns(logged="bool_or(logged)"))
    )
    outcome_expr = f"""CASE
        WHEN logged THEN 'logged'
        WHEN NOT logged THEN 'staged'
        WHEN file_type != {SCHEDULED_FILE_TYPE} THEN 'wrong_type'
        WHEN ({IS_FUTURE_SLOT}) IS NOT TRUE THEN 'not_future'
        WHEN NOT known_operator THEN 'unknown_airline'
        WHEN file_date > {literal(cutoff)} THEN 'pending'
        ELSE 'missed'
    END"""
    return (
        _with_known_operator(slot_lines, codes)
        .join(progress, "slot_id", "left")
        .groupBy("file_name", *aliased_columns(outcome=outcome_expr))
        .agg(*aliased_columns(line_count="count(1)"))
    )


def classify_dropped_legs(
    flights: DataFrame, carriers: DataFrame, legs: DataFrame, codes: CodeLists
) -> DataFrame:
    """Return each leg that cannot produce a schedule row, with the first check that it fails."""
    typed_carriers = carriers.filter("carrier_codeshare_type IS NOT NULL")
    airline_flags = (
        _flag_known_codes(
            typed_carriers, "carrier_code", codes.active_airlines(), "is_airline"
        )
        .groupBy("carrier_flight_id")
        .agg(*aliased_columns(has_airline="bool_or(is_airline)"))
        .withColumnRenamed("carrier_flight_id", "leg_flight_id")
    )
    send_time_flags = flights.selectExpr(
        "flight_id AS leg_flight_id",
        "flight_sent_utc_datetime IS NOT NULL AS has_send_time",
    )
    airports = codes.airport_details("airport_iata", "airport")
    airports_of_interest = codes.airports_of_interest("airport_iata")
    flagged_legs = legs.select(
        "leg_id", "leg_flight_id", "leg_dep_apt", "leg_arr_apt", "leg_service_type"
    )
    for column, reference_df, flag_column in (
        ("leg_dep_apt", airports, "known_origin"),
        ("leg_arr_apt", airports, "known_destination"),
        ("leg_dep_apt", airports_of_interest, "from_interest"),
        ("leg_arr_apt", airports_of_interest, "to_interest"),
        ("leg_service_type", codes.service_types("service_type"), "known_service"),
    ):
        flagged_legs = _flag_known_codes(
            flagged_legs, column, reference_df, flag_column
        )
    reason_expr = """CASE
        WHEN has_send_time IS NULL THEN 'no_flight'
        WHEN NOT has_send_time THEN 'no_send_time'
        WHEN has_airline IS NULL THEN 'no_carrier'
        WHEN NOT has_airline THEN 'unknown_airline'
        WHEN NOT known_origin THEN 'unknown_origin'
        WHEN NOT known_destination THEN 'unknown_destination'
        WHEN NOT known_service THEN 'unknown_service'
        WHEN NOT (from_interest OR to_interest) THEN 'not_of_interest'
    END"""
    flight_flags = send_time_flags.join(airline_flags, "leg_flight_id", "left")
    return (
        splittable_join(flagged_legs, flight_flags, ["leg_flight_id"], "left")
        .selectExpr("leg_id", "leg_flight_id", f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
    )


def find_reference_code_gaps(
    slot_lines: DataFrame, carriers: DataFrame, legs: DataFrame, codes: CodeLists
) -> DataFrame:
    """Return feed codes that have no match or multiple matches in the reference code lists."""

    def unpivot_codes(
        df: DataFrame, feeds: list[str], *code_columns: tuple[str, str]
    ) -> DataFrame:
        entries = (
            dict(feed=literal(feed), code_kind=literal(code_kind), code=column)
            for feed in feeds
            for code_kind, column in code_columns
        )
        return df.selectExpr(f"inline({records(entries)})").filter("code IS NOT NULL")

    slot_feed = [SLOT.code]
    status_feed = [STATUS.code]
    both_feeds = [SLOT.code, STATUS.code]
    feed_codes = [
        unpivot_codes(
            slot_lines,
            slot_feed,
            ("airline", "operator_code"),
            ("airport", "airport"),
            ("service", "service_type"),
        ),
        unpivot_codes(carriers, status_feed, ("airline", "carrier_code")),
        unpivot_codes(
            legs,
            status_feed,
            ("airport", "leg_dep_apt"),
            ("airport", "leg_arr_apt"),
            ("service", "leg_service_type"),
            ("aircraft", "leg_aircraft_schd"),
            ("aircraft", "leg_aircraft_act"),
        ),
    ]
    active_iata_expr = "IF(airline_active = 'Y', airline_iata, NULL)"
    reference_codes = [
        unpivot_codes(codes.airlines, both_feeds, ("airline", active_iata_expr)),
        unpivot_codes(
            codes.airlines,
            slot_feed,
            ("airline", f"nullif(airline_icao, {active_iata_expr})"),
        ),
        unpivot_codes(codes.airports, both_feeds, ("airport", "airport_iata")),
        unpivot_codes(
            codes.type_codes.filter("code_kind = 'service'"),
            both_feeds,
            ("service", "type_code"),
        ),
        unpivot_codes(
            codes.type_codes.filter("code_kind = 'aircraft'"),
            status_feed,
            ("aircraft", "type_code"),
        ),
    ]
    return (
        union_all(
            [union_all(feed_codes).selectExpr("*", "true AS is_use"), *reference_codes]
        )
        .groupBy("feed", "code_kind", "code")
        .agg(*aliased_columns(uses="count(is_use)", matches="count_if(is_use IS NULL)"))
        .filter("uses > 0 AND matches != 1")
    )


def check_referential_integrity(tables: Snapshot) -> DataFrame:
    """Return one row per integrity check, using one aggregation by id instead of eight anti joins."""
    ids = union_all(
        tables.read(table)
        .filter(f"{column} IS NOT NULL")
        .selectExpr(f"'{alias}' AS holder", f"'{id_type}' AS kind", f"{column} AS id")
        for alias, (table, id_type, column) in _ID_REFERENCES.items()
    )
    checks_expr = records(
        dict(
            check_name=literal(name),
            checked_rows=f"coalesce(sum({alias}), 0)",
            broken_rows=f"coalesce(sum({alias}) FILTER (WHERE {violation_condition}), 0)",
            broken_ids=f"count_if({alias} > 0 AND {violation_condition})",
        )
        for name, (alias, violation_condition) in _INTEGRITY_CHECKS.items()
    )
    return (
        ids.groupBy("kind", "id")
        .agg(
            *aliased_columns(
                **{alias: f"count_if(holder = '{alias}')" for alias in _ID_REFERENCES}
            )
        )
        .agg(*aliased_columns(checks=checks_expr))
        .selectExpr("inline(checks)")
    )


def late_status_flights(spark: SparkSession, location: str) -> DataFrame:
    """Report status flights loaded out of send order, which a send-time watermark can silently skip."""
    return find_late_arriving_flights(read_table(spark, location, "status_flights"))


def shadowed_slot_files(spark: SparkSession, location: str) -> DataFrame:
    """Report which slot files would be loaded but never scheduled under a per-file cutoff."""
    tables = open_tables(spark, location)
    return replay_slot_files(tables.read("slot_rows"), CodeLists.read(tables))


def slot_line_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Count the loaded slot lines of each file as logged, staged, pending, filtered or missed."""
    tables = open_tables(spark, location)
    stage_dfs = map(tables.read, ["slot_rows", "slot_staging", "schedule_log"])
    return count_line_outcomes(
        *stage_dfs, CodeLists.read(tables), get_slot_cutoff(tables)
    )


def status_drop_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Report the drop reason for each status leg that cannot reach the schedule."""
    tables = open_tables(spark, location)
    raw_dfs = map(tables.read, ["status_flights", "status_carriers", "status_legs"])
    return classify_dropped_legs(*raw_dfs, CodeLists.read(tables))


def reference_code_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Report unmatched or ambiguous feed codes, which cause dropped rows, nulls or join fan-out."""
    tables = open_tables(spark, location)
    raw_dfs = map(tables.read, ["slot_rows", "status_carriers", "status_legs"])
    return find_reference_code_gaps(*raw_dfs, CodeLists.read(tables))


def raw_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check referential integrity across the raw tables, staging and the log."""
    return check_referential_integrity(open_tables(spark, location))
