"""Boundary tests for each report, using hand-written rows at and just beyond its thresholds."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from uuid import NAMESPACE_DNS, uuid5

import pytest

from flightfold.catalog import find_queries
from flightfold.defaults import EXPORT_WATERMARK, utc
from flightfold.feeds import SLOT
from tests.compare import assert_same_rows, rows
from tests.made_up import LOOKUP_TABLES, delivery, entry, write_tables

SECOND = 1 / 60
DAY = 24 * 60


@dataclass(frozen=True)
class Case:
    """Input ``tables`` and the ``expected`` values of ``columns`` in rows matching ``where``."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


CASES: dict[str, Case] = {}


def case(build: Callable[[], Case]) -> None:
    """Register the case for the query of the same name."""
    CASES[build.__name__] = build()


def at(minutes: float) -> datetime:
    return utc(2024, 3, 30) + timedelta(seconds=round(minutes * 60))


def march_date(day: int) -> date:
    return date(2024, 3, day)


def log(*records: dict, **defaults) -> dict:
    """Build a schedule log with voyage IDs 0, 1, ... unless overridden."""
    flight = dict(
        feed="O", lastupdated=at(0), codeshare=0, pax_flight=1, airline_iata="XA"
    )
    route = dict(
        origin_iata="CCC", destination_iata="AAA", airport_iata="AAA", flightnumber="1"
    )
    numbered = (dict(voyageid=str(n)) | defaults | row for n, row in enumerate(records))
    return {"schedule_log": [flight | route | row for row in numbered]}


def slots(*records: dict, **defaults) -> dict:
    """Build slot rows with IDs 0, 1, ..."""
    file = dict(
        file_name="SLOTROLL3_20240310.CSV", file_type=3, file_date=march_date(10)
    )
    slot = dict(airport="AAA", arrdep="A", operator_code="XA", flightnumber="1")
    base = file | slot | dict(last_next_iata="CCC", slot_date=march_date(11)) | defaults
    return {
        "slot_rows": [base | row | dict(slot_id=n) for n, row in enumerate(records)]
    }


def legs(*records: tuple) -> dict:
    """Build single-leg flights T0, T1, ...

    Each record is ``(origin, destination, std, atd, sta, ata, overrides)``.
    """
    time_cols = [
        f"leg_{end}_datetime_{k}_datetime"
        for end in ("dep", "arr")
        for k in ("schd", "act")
    ]
    header = dict(flight_utcloc="UTC", flight_kind="U", flight_sent_utc_datetime=at(0))
    return {
        "status_flights": [
            header | dict(flight_id=n, flight_transid=f"T{n}") | overrides
            for n, (*_, overrides) in enumerate(records)
        ],
        "status_legs": [
            dict(leg_id=n, leg_flight_id=n, leg_dep_apt=origin, leg_arr_apt=destination)
            | {
                name: at(minutes).replace(tzinfo=None)
                for name, minutes in zip(time_cols, offsets)
            }
            | dict(leg_aircraft_reg_act="X-ONE", leg_service_type="J")
            | overrides
            for n, (origin, destination, *offsets, overrides) in enumerate(records)
        ],
    }


def carriers(*records: tuple) -> dict:
    columns = ("carrier_flight_id", "carrier_code", "carrier_codeshare_type")
    return {"status_carriers": [dict(zip(columns, row)) for row in records]}


def make_archived_files(*minutes: float) -> dict:
    return {
        "stored_files": [
            entry("archive/status", str(m), modified_at=at(m)) for m in minutes
        ]
    }


@case
def connection_options() -> Case:
    departures = [
        dict(std=at(minutes)) for minutes in (45 - SECOND, 45, 240, 240 + SECOND)
    ]
    ineligible = [
        dict(std=at(99), destination_iata="CCC"),
        dict(std=at(99), origin_status="CX"),
    ]
    arrival = dict(arr_dep="A", origin_iata="CCC", destination_iata="AAA", sta=at(0))
    departure_defaults = dict(arr_dep="D", origin_iata="AAA", destination_iata="B")
    tables = log(arrival, *departures, *ineligible, **departure_defaults)
    return Case(tables, "connections destinations first_departure", [(2, 1, at(45))])


@case
def feed_freshness() -> Case:
    tables = make_archived_files(-40, 120 - 40 + SECOND, 300 - 60, 480 - 60 + SECOND)
    levels = [
        (at(0), "WARNING"),
        (at(120), "OK"),
        (at(240), "OK"),
        (at(480), "WARNING"),
    ]
    return Case(tables, "checked_at level", levels, where="level != 'CRITICAL'")


@case
def feed_outages() -> Case:
    expected = [(at(40), "WARNING"), (at(100), "CRITICAL")]
    return Case(
        make_archived_files(0, 40, 100, 160 + SECOND), "silent_from level", expected
    )


@case
def archive_age_sweep() -> Case:
    return Case(make_archived_files(-81 * DAY, -81 * DAY + SECOND), "age_days", [(91,)])


@case
def upcoming_arrivals() -> Case:
    times = (-SECOND, 0, 2 * DAY - SECOND, 2 * DAY)
    codeshare = dict(
        sta=at(5), codeshare=1, airline_iata="XB", operating_flightnumber="XA 0001"
    )
    tables = log(
        *(dict(sta=at(m)) for m in times),
        codeshare,
        dict(sta=at(DAY), ata=at(0)),
        arr_dep="A",
    )
    expected = [(at(0), "XA 0001,XB 0001"), (at(2 * DAY - SECOND), "XA 0001")]
    return Case(tables, "due_at designators", expected)


@case
def punctuality_rollup() -> Case:
    departed = [dict(atd=at(minutes)) for minutes in (-3.5, 15, 15.5)]
    tables = log(
        *departed, dict(atd=at(0), origin_status="CX"), {}, arr_dep="D", std=at(0)
    )
    expected = [(level, 5, 1, 3, 2, 9.0) for level in ("airline", "airport", "total")]
    return Case(tables, "level voyages cancelled measured on_time mean_delay", expected)


@case
def airport_peak_hours() -> Case:
    tables = log(
        *(dict(std=at(m)) for m in (-200, -200, -30, 30 - SECOND, 30)), arr_dep="D"
    )
    expected = [(3, at(-200), 2), (2, at(30 - SECOND), 2)]
    return Case(tables, "departures peak_start peak_movements", expected)


@case
def estimate_accuracy() -> Case:
    estimates = [
        dict(lastupdated=at(sent), etd=at(etd)) for sent, etd in ((-60, -16), (-15, 15))
    ]
    late_estimate = dict(lastupdated=at(-15 + SECOND), etd=at(0))
    tables = log(*estimates, late_estimate, voyageid="V", arr_dep="D", atd=at(0))
    expected = [(15, 1, 1, 15.0), (60, 1, 0, 16.0), (180, 0, 0, None)]
    return Case(tables, "lead_minutes estimated within_15 mean_abs_error", expected)


@case
def route_block_times() -> Case:
    flights = [dict(down_time=at(m), on_time=at(m)) for m in (0, 100, 200)]
    tables = log(
        *flights, arr_dep="A", std=at(0), sta=at(90), off_time=at(0), out_time=at(0)
    )
    return Case(
        tables, "flights planned_p50 block_p50 block_p90", [(2, 90.0, 150.0, 190.0)]
    )


@case
def disruption_report() -> Case:
    tables = legs(
        ("AAA", "B", 0, 60, dict(leg_dep_delay_catid="b", leg_arr_delay_stat="CX")),
        (
            "AAA",
            "C",
            0,
            60 + SECOND,
            dict(leg_dep_delay_catid="a", leg_arr_divert_apt="D"),
        ),
    )
    columns = "legs cancelled diverted long_delays gate_changes top_delay_category"
    return Case(tables, columns, [(2, 1, 1, 1, 0, "a")])


@case
def aircraft_turnarounds() -> Case:
    tables = legs(
        ("A", "B", 0, 0, 50, 60, {}),
        ("B", "C", 90, 60, 150, 200, {}),
        ("C", "D", 180, 200 - SECOND, 250, 250, {}),
        ("X", "D", 300, 300, 350, 350, dict(leg_arr_divert_apt="E")),
        ("D", "A", 400, 400, 450, 450, {}),
    )
    return Case(tables, "airport ground_minutes planned_minutes", [("B", 0.0, 40.0)])


@case
def knock_on_delay_chains() -> Case:
    tables = legs(
        ("A", "B", 0, 15, 50, 70, {}),
        ("B", "C", 80, 100, 150, 180, {}),
        ("C", "D", 280, 300, 350, 380, {}),
        ("D", "E", 480, 500 + SECOND, 550, 565, {}),
        ("E", "F", 580, 600, 650, 680, {}),
    )
    expected = [("T1", "T1", 0), ("T2", "T1", 1), ("T3", "T3", 0), ("T4", "T4", 0)]
    return Case(tables, "flight_transid root_transid depth", expected)


@case
def earliest_arrival_journeys() -> Case:
    tables = legs(
        ("AAA", "X", -SECOND, 0, 10, {}),
        ("AAA", "X", 0, 0, 60, {}),
        ("X", "Y", 105 - SECOND, 0, 120, {}),
        ("X", "Y", 105, 0, 180, {}),
        ("Y", "AAA", 300, 0, 400, {}),
    )
    return Case(tables, "destination earliest_arrival", [("X", at(60)), ("Y", at(180))])


@case
def airport_reachability() -> Case:
    routes = [("X", "BBB"), ("X", "AAA"), ("Y", "X"), ("X", "Z"), ("Q", "Q")]
    tables = legs(*((*route, {}) for route in routes))
    reachable = [("AAA", 0, "AAA"), ("BBB", 0, "BBB"), ("X", 1, "AAA"), ("Y", 2, "AAA")]
    return Case(tables, "airport hops gateway", [*reachable, ("Z", None, None)])


@case
def leg_current_state() -> Case:
    def make_report(gate: str | None, sent_at: datetime | None) -> tuple:
        overrides = dict(
            flight_transid="T", leg_dep_gate_act=gate, flight_sent_utc_datetime=sent_at
        )
        return "A", "B", overrides

    tables = legs(
        make_report("9", at(0)),
        make_report("2", at(0)),
        make_report(None, at(5)),
        make_report("3", None),
    )
    return Case(tables, "dep_gate reports dep_gates", [("2", 4, 3)])


@case
def leg_times_utc() -> Case:
    def make_leg(origin: str, *local_time: int) -> tuple:
        overrides = dict(
            flight_utcloc=None, leg_dep_datetime_schd_datetime=datetime(*local_time)
        )
        return origin, "B", overrides

    dst_gap = (2024, 3, 10, 2, 30)
    dst_overlap = (2024, 11, 3, 1, 30)
    tables = legs(
        make_leg("AAA", *dst_gap),
        make_leg("AAA", *dst_overlap),
        make_leg("FFF", *dst_overlap),
    )
    expected = [(0, utc(2024, 3, 10, 7, 30)), (1, utc(2024, 11, 3, 6, 30)), (2, None)]
    return Case(tables, "leg_id std", expected)


@case
def codeshare_partners() -> Case:
    flights = legs(
        ("A", "B", {}), ("A", "B", dict(flight_transid="T0")), ("A", "B", {})
    )
    codeshares = [
        (0, "S", 1),
        (0, "O", None),
        (1, "S", 1),
        (1, "O", 0),
        (9, "S", 1),
        (9, "O", 0),
    ]
    return Case(
        flights | carriers(*codeshares, (2, "O", 0)),
        "flights operator_share",
        [(1, 0.5)],
    )


@case
def voyage_identity_groups() -> Case:
    links = [("b", "1"), ("c", "1"), ("c", "2"), ("Z", "2"), ("d", None), ("e", None)]
    tables = log(
        *(dict(voyageid=key, flight_transid=transid) for key, transid in links)
    )
    expected = [
        ("b", "Z", 3),
        ("c", "Z", 3),
        ("Z", "Z", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    return Case(tables, "voyageid group_id group_size", expected)


@case
def slot_file_changes() -> Case:
    older = [dict(slot_date=march_date(day), slot_time="10:00") for day in (10, 11, 12)]
    newer = [
        dict(slot_time="10:00:00"),
        dict(flightnumber="2"),
        dict(slot_date=march_date(13)),
    ]
    tables = slots(*older, *(row | dict(file_date=march_date(11)) for row in newer))
    expected = [
        (march_date(11), "changed"),
        (march_date(11), "added"),
        (march_date(12), "removed"),
    ]
    return Case(tables, "slot_date change_kind", expected)


@case
def slot_turn_pairs() -> Case:
    arrivals = [(10, "09:59:59"), (10, "10:00"), (11, "10:00"), (11, "10:00:01")]
    tables = slots(
        *[dict(arrdep="D", slot_time="10:00")] * 2,
        *(dict(slot_date=march_date(day), slot_time=time) for day, time in arrivals),
        turn_operator_code="XA",
        turn_flightnumber="1",
    )
    expected = [(2, None, None), (3, 0, 1440.0), (4, 0, 0.0), (5, None, None)]
    return Case(tables, "arrival_slot_id departure_slot_id ground_minutes", expected)


@case
def slot_adherence() -> Case:
    allocated = [dict(feed="A", std=at(m)) for m in (15, -15.5, -720, -720 - SECOND)]
    departed = [dict(atd=at(minutes), flightnumber="0001") for minutes in (0, 30)]
    expected = [
        (-15.0, "on_slot"),
        (15.5, "off_slot"),
        (720.0, "off_slot"),
        (None, "unmatched"),
    ]
    return Case(
        log(*allocated, *departed, arr_dep="D"), "offset_minutes outcome", expected
    )


@case
def inbound_capacity_ranking() -> Case:
    sunday = [
        dict(last_next_iata=origin, slot_date=march_date(10)) for origin in "FEDCBA"
    ]
    monday = [dict(loadfactor=1.0), dict(flightnumber="2", loadfactor=1.01)]
    seats_zeroed = [dict(flightnumber="3"), dict(flightnumber="3", seats=0)]
    expected = [
        (march_date(4), n, origin, 100, None) for n, origin in enumerate("ABCDE", 1)
    ]
    return Case(
        slots(*sunday, *monday, *seats_zeroed, seats=100),
        "week_start place last_next_iata total_seats expected_pax",
        [*expected, (march_date(11), 1, "CCC", 200, 100.0)],
    )


@case
def late_status_flights() -> Case:
    sent_times = (at(10), at(10), None, at(9.5))
    tables = legs(
        *(("A", "B", dict(flight_sent_utc_datetime=time)) for time in sent_times)
    )
    return Case(tables, "flight_id prior_mark minutes_late", [(3, at(10), 0.5)])


@case
def shadowed_slot_files() -> Case:
    days = dict(a=11, b=10, c=10)
    tables = slots(
        *(dict(file_name=name, file_date=march_date(day)) for name, day in days.items())
    )
    return Case(
        tables, "file_name outcome", list(zip(days, ("unusable", "staged", "shadowed")))
    )


@case
def slot_line_outcomes() -> Case:
    filtered = [
        dict(file_type=1),
        dict(slot_date=march_date(10)),
        dict(operator_code="XC"),
    ]
    tables = slots(
        {}, {}, dict(file_date=march_date(11), slot_date=march_date(12)), *filtered
    )
    outcomes = (
        "logged",
        "missed",
        "pending",
        "wrong_type",
        "not_future",
        "unknown_airline",
    )
    logged = log({}, {}, feed="A", slot_id=0)
    return Case(
        tables | logged, "outcome line_count", [(outcome, 1) for outcome in outcomes]
    )


@case
def waiting_slot_lines() -> Case:
    later = dict(file_date=march_date(11), slot_date=march_date(12))
    tables = slots(later, later, later | dict(slot_date=march_date(11)), {}, {})
    return Case(
        tables | log(dict(slot_id=0), dict(slot_id=3), feed="A"), "slot_id", [(1,)]
    )


@case
def status_drop_reasons() -> Case:
    routes = [
        ("AAA", "CCC"),
        ("AAA", "CCC"),
        ("aaa", "?"),
        ("CCC", "EEE"),
        ("CCC", "DDD"),
    ]
    carrier_table = carriers(
        (0, "XA", None), (1, "XAA", 0), (2, "XA", 0), (3, "XA", 1), (4, "XB", 0)
    )
    reasons = ("no_carrier", "unknown_airline", "unknown_origin", "not_of_interest")
    tables = legs(*((*route, {}) for route in routes)) | carrier_table
    return Case(tables, "leg_id reason", list(enumerate(reasons)))


@case
def reference_code_gaps() -> Case:
    tables = slots(
        *(dict(operator_code=code) for code in ("XB", "XB", "XC", "XCC", "XEE", None))
    )
    expected = [("A", "XB", 2, 2), ("A", "XC", 1, 0), ("O", "XCC", 1, 0)]
    return Case(tables | carriers((0, "XCC", 0)), "feed code uses matches", expected)


@case
def raw_integrity_audit() -> Case:
    tables = slots({}) | log(*(dict(slot_id=n) for n in (0, 7, 7, None)))
    columns = "check_name checked_rows broken_rows broken_ids"
    return Case(
        tables, columns, [("log_without_slot", 3, 2, 1)], where="checked_rows > 0"
    )


@case
def fold_tie_conflicts() -> Case:
    updates = [
        (0, "320"),
        (0, "320 "),
        (1, "a"),
        (1, "A"),
        (1, "a"),
        (1, None),
        (2, None),
    ]
    tables = log(
        *(dict(lastupdated=at(m), aircraft_iata=code) for m, code in updates),
        voyageid="V",
    )
    return Case(
        tables,
        "lastupdated value_count decisive",
        [(at(0), 2, False), (at(1), 2, True)],
    )


@case
def split_voyage_keys() -> Case:
    flights = (dict(flightnumber=number) for number in ("0001", " 1 ", "1A", "10"))
    tables = log(*flights, arr_dep="A", flight_date=march_date(30))
    return Case(
        tables, "voyageid canonical_id key_count", [("0", "0", 2), ("1", "0", 2)]
    )


@case
def feed_agreement() -> Case:
    updates = [
        ("a", "A", 0),
        ("a", "O", 15),
        ("b", "A", 0),
        ("b", "O", 15 + SECOND),
        ("c", "A", 0),
    ]
    records = (
        dict(voyageid=key, feed=feed, sta=at(minutes)) for key, feed, minutes in updates
    )
    tables = log(*records, flight_date=march_date(30))
    return Case(tables, "slot_only status_only in_both time_differs", [(1, 0, 2, 1)])


@case
def schedule_profile() -> Case:
    tables = log(
        *(dict(flight_type=flight_type) for flight_type in ("J", "J", "j", "", None))
    )
    columns = "row_count null_count distinct_count"
    return Case(tables, columns, [(5, 1, 3)], where="column_name = 'flight_type'")


@case
def status_file_reconciliation() -> Case:
    names = [f"{n}_2024_04_08_00_00_00.xml" for n in range(5)]
    tracked = [
        (0, "download", "R"),
        (1, "loaded", None),
        (3, "loaded", None),
        (4, "download", "N"),
    ]
    folders = {
        1: "inbox/status",
        2: "archive/status/old",
        3: "archive/statuses",
        4: "inbox/status",
    }
    tables = dict(
        file_ledger=[
            dict(file_name=names[n], ledger=f"status_{ledger}", file_status=status)
            for n, ledger, status in tracked
        ],
        stored_files=[entry(folder, names[n]) for n, folder in folders.items()],
    )
    findings = (
        "lost",
        "redelivered",
        "archived_unloaded",
        "no_archive_copy",
        "untracked",
    )
    return Case(tables, "file_name finding", list(zip(names, findings)))


def make_aircraft_change_log() -> dict:
    updates = enumerate(["320", "320", None, "738", "320"])
    return log(
        *(dict(lastupdated=at(m), aircraft_iata=code) for m, code in updates),
        voyageid="V",
    )


@case
def voyage_field_changes() -> Case:
    expected = [(at(0), None, "320"), (at(3), "320", "738"), (at(4), "738", "320")]
    return Case(make_aircraft_change_log(), "changed_at old_value new_value", expected)


@case
def voyage_versions() -> Case:
    expected = [(1, at(0), at(3)), (2, at(3), at(4)), (3, at(4), None)]
    return Case(make_aircraft_change_log(), "version_no valid_from valid_to", expected)


@case
def voyage_state_as_of() -> Case:
    noon = utc(2024, 3, 15, 12)
    updates = [dict(lastupdated=noon + timedelta(seconds=n), seats=n) for n in (0, 1)]
    return Case(
        log(*updates, voyageid="V"),
        "as_of seats",
        [(noon, 0), (utc(2024, 3, 22, 12), 1)],
    )


def make_export_watermark_log() -> dict:
    old = [
        dict(voyageid=key, lastupdated=at(-2 * DAY))
        for key in ("old", "same", "changed")
    ]
    new = [
        dict(voyageid="same"),
        dict(voyageid="changed", seats=1, flight_type="P"),
        {},
    ]
    return log(*old, *new, voyageid="new", lastupdated=at(-2 * DAY + SECOND))


@case
def export_delta() -> Case:
    expected = [
        ("same", "", False),
        ("changed", "flight_type,seats", True),
        ("new", "", False),
    ]
    return Case(
        make_export_watermark_log(), "change_kind changed_fields withheld", expected
    )


@case
def changed_voyage_rows() -> Case:
    return Case(
        make_export_watermark_log(), "voyageid", [("same",), ("same",), ("new",)]
    )


@case
def voyages_last_changed() -> Case:
    updates = [
        ("a", -DAY - SECOND),
        ("b", -DAY),
        ("c", -SECOND),
        ("d", -SECOND),
        ("d", 0),
    ]
    tables = log(
        *(dict(voyageid=key, lastupdated=at(minutes)) for key, minutes in updates)
    )
    return Case(
        tables, "voyageid change_date", [("b", march_date(29)), ("c", march_date(29))]
    )


def make_status_watermark_tables() -> dict:
    sent_times = (at(0), at(0), at(SECOND), None)
    flights = legs(
        *(("A", "B", dict(flight_sent_utc_datetime=time)) for time in sent_times)
    )
    return flights | log(dict(flight_id=0), dict(feed="A", lastupdated=at(60)))


@case
def waiting_status_flights() -> Case:
    return Case(make_status_watermark_tables(), "flight_id", [(2,)])


@case
def passed_over_flights() -> Case:
    return Case(make_status_watermark_tables(), "flight_id", [(1,)])


@case
def movements_of_interest() -> Case:
    tables = legs(
        ("AAA", "BBB", {}), ("AAA", "AAA", {}), ("CCC", "AAA", {}), ("AAA", "?", {})
    )
    return Case(tables, "leg_id arr_dep", [(0, "D"), (0, "A"), (1, "D"), (2, "A")])


@case
def export_value_lineage() -> Case:
    tables = slots({}) | log(
        dict(feed="A", slot_id=0, seats=10, pax=1, flight_type=""),
        dict(flight_id=5, seats=9, pax=2),
        dict(flight_id=5, seats=10),
        voyageid="V",
    )
    expected = [
        ("flight_type", "A", "SLOTROLL3_20240310.CSV", True, False),
        ("seats", "O", None, False, False),
        ("pax", "O", None, False, True),
    ]
    columns = "field_name feed slot_file raw_kept overrides_other_feed"
    return Case(
        tables, columns, expected, where="field_name IN ('flight_type', 'seats', 'pax')"
    )


@case
def withdrawn_slot_voyages() -> Case:
    def make_slot(number: str | None, day: int, prefix: str = "slotroll3_") -> dict:
        return dict(
            flightnumber=number,
            file_date=march_date(day),
            file_name=f"{prefix}202403{day}.csv",
        )

    initial = [dict(flightnumber=number) for number in ("gone", None, "elsewhere")]
    later = [
        make_slot("gone", 11),
        make_slot(None, 12),
        make_slot("elsewhere", 12, "B"),
        make_slot("gone", 13),
    ]
    tables = slots(*initial, *later, slot_date=march_date(12))
    scheduled = log(*(dict(feed="A", slot_id=n) for n in range(3)), dict(voyageid="2"))
    expected = [("0", march_date(12), False), ("2", march_date(12), True)]
    return Case(tables | scheduled, "voyageid checked_on has_status", expected)


def make_slot_inbox() -> dict:
    """Build slot files for 10 to 13 March; only the first two have a marker in the same folder."""
    names = [f"SLOTROLL3_202403{day}.CSV" for day in range(10, 14)]
    markers = zip((SLOT.inbox, SLOT.inbox, SLOT.archive), names)
    return {
        "stored_files": [
            *(entry(SLOT.inbox, name) for name in names),
            *(entry(folder, f"{name}.done") for folder, name in markers),
            entry(SLOT.inbox, "SLOTROLL3_20240314.CSV.done"),
            entry(SLOT.inbox, "SLOTROLL3_20240314.CSV", is_folder=True),
            *delivery(SLOT.inbox, "notes.txt", None),
        ]
    }


def make_export_watermark_changes() -> dict:
    """Build log rows at and just after the export watermark. Exports exclude service type P."""
    after_watermark = EXPORT_WATERMARK + timedelta(seconds=1)
    return log(
        dict(voyageid="on", lastupdated=EXPORT_WATERMARK),
        dict(voyageid="after", lastupdated=after_watermark),
        dict(voyageid="excluded", lastupdated=after_watermark, flight_type="P"),
        dict(voyageid="excluded", lastupdated=EXPORT_WATERMARK, flight_type="J"),
        dict(voyageid="mixed", lastupdated=after_watermark, flight_type="J"),
        dict(voyageid="mixed", lastupdated=EXPORT_WATERMARK, flight_type="P"),
        dict(voyageid=None, lastupdated=after_watermark),
    )


@case
def file_name_parts():
    return Case(
        make_slot_inbox(), "file_date", [(march_date(day),) for day in range(10, 14)]
    )


@case
def marked_files():
    expected = [("SLOTROLL3_20240310.CSV",), ("SLOTROLL3_20240311.CSV",)]
    return Case(make_slot_inbox(), "file_name", expected)


@case
def unloaded_files():
    return Case(
        make_slot_inbox() | slots({}), "file_name", [("SLOTROLL3_20240311.CSV",)]
    )


@case
def slot_airlines():
    """XB matches two airlines, XC is inactive, and XEE is one airline's IATA and ICAO code."""
    tables = slots(
        *(dict(operator_code=code) for code in ("XB", "XC", "XCC", "XEE", "xa", None))
    )
    return Case(
        tables, "slot_id airline_icao", [(0, "XBB"), (0, "XBC"), (2, "XCC"), (3, "XEE")]
    )


@case
def slot_routes():
    tables = slots(
        dict(arrdep="A"),
        dict(arrdep="D"),
        slot_date=march_date(30),
        slot_time="23:59:00",
    )
    expected = [
        (0, "CCC", "AAA", None, at(DAY - 1)),
        (1, "AAA", "CCC", at(DAY - 1), None),
    ]
    return Case(tables, "slot_id origin_iata destination_iata std sta", expected)


@case
def sellers_and_operators():
    """A null codeshare type means operating only; inactive airlines are not marketing carriers."""
    carrier_specs = [("XA", 1), ("XG", None), ("XG", 0), ("XC", 1)]
    carrier_rows = [
        dict(
            carrier_id=n,
            carrier_flight_id=0,
            carrier_code=code,
            carrier_codeshare_type=codeshare_type,
        )
        | dict(carrier_flightnumber=str(n))
        for n, (code, codeshare_type) in enumerate(carrier_specs)
    ]
    return Case(
        {"status_carriers": carrier_rows},
        "carrier_id codeshare",
        [(0, 1), (0, 1), (2, 0)],
    )


@case
def rebuilt_schedule():
    """Both feeds are rebuilt into one schema, even though the flight predates the log's watermark.

    The flight departs New York at 22:00, which is the next day in UTC. A slot dated the same day
    as its file is excluded.
    """
    slot_defaults = dict(
        file_type=3, file_date=march_date(29), arrdep="D", slot_time="06:00"
    )
    slot_defaults |= dict(operator_code="XDD", flightnumber="7 ")
    tables = log({}) | slots(
        dict(slot_date=march_date(30)), dict(slot_date=march_date(29)), **slot_defaults
    )
    tables["status_flights"] = [
        dict(
            flight_id=1,
            flight_transid="T",
            flight_kind="U",
            flight_sent_utc_datetime=at(-DAY),
        )
    ]
    tables["status_carriers"] = [
        dict(
            carrier_id=codeshare_type,
            carrier_flight_id=1,
            carrier_codeshare_type=codeshare_type,
        )
        | dict(carrier_code=code, carrier_flightnumber=number)
        for codeshare_type, (code, number) in enumerate([("XA", "12"), ("XG", "98765")])
    ]
    tables["status_legs"] = [
        dict(
            leg_id=1,
            leg_flight_id=1,
            leg_service_type="J",
            leg_dep_apt="AAA",
            leg_arr_apt="BBB",
        )
        | dict(leg_dep_datetime_schd_datetime=datetime(2024, 3, 29, 22))
        | dict(leg_arr_datetime_schd_datetime=datetime(2024, 3, 30, 9))
    ]
    expected = [("AAACCC20240330XDD7D", "A", "7 ", None, at(360), None)] + [
        (
            f"AAABBB20240330{code}{number}{arr_dep}",
            "O",
            number,
            operated_as,
            at(120),
            at(540),
        )
        for code, number, operated_as in [
            ("XA", "0012", None),
            ("XG", "9876", "XA 0012"),
        ]
        for arr_dep in "DA"
    ]
    return Case(
        tables, "voyageid feed flightnumber operating_flightnumber std sta", expected
    )


@case
def exportable_rows():
    expected = [("on", None), ("after", None), ("excluded", "J"), ("mixed", "J")]
    return Case(make_export_watermark_changes(), "voyageid flight_type", expected)


@case
def changed_voyages():
    return Case(make_export_watermark_changes(), "voyageid", [("after",), ("mixed",)])


@case
def voyage_timelines():
    tied_rows = (dict(flight_id=n) for n in (2, 1, 2))
    tables = log(*tied_rows, dict(flight_id=9, lastupdated=at(-SECOND)), voyageid="v")
    return Case(tables, "flight_id step log_rows", [(9, 1, 1), (1, 2, 1), (2, 3, 2)])


@case
def voyage_guids():
    tables = log(*(dict(voyageid=key) for key in ("v", "v", "Ærø", "", None)))
    expected = [(key, str(uuid5(NAMESPACE_DNS, key))) for key in ("v", "Ærø", "")]
    return Case(tables, "voyageid voyage_guid", expected)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected cases' result rows, keyed by query name.

    Cases run a few at a time because each one leaves most cores idle.
    """
    queries = find_queries()
    folder = tmp_path_factory.mktemp("limits")
    selected = (item for item in request.session.items if item.module is request.module)
    names = [item.callspec.params["name"] for item in selected]

    def run_case(name: str) -> list[dict]:
        location = write_tables(folder / name, **LOOKUP_TABLES, **CASES[name].tables)
        result_df = queries[name](spark, location).filter(CASES[name].where)
        return rows(result_df.select(*CASES[name].columns.split()))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_case, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_handles_boundary_values(results, name):
    columns = CASES[name].columns.split()
    expected = [dict(zip(columns, row, strict=True)) for row in CASES[name].expected]
    assert_same_rows(results[name].result(), expected)
