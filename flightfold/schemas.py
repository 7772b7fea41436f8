"""Column names and Spark types of the stored tables. Schemas are never inferred from data."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def columns(spec: str) -> dict[str, str]:
    """Parse ``"a, b int"`` into ``{"a": "string", "b": "int"}``."""
    fields = (field.split() for field in spec.split(","))
    return {name: dtype[0] if dtype else "string" for name, *dtype in fields}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


ENTRIES = columns(
    "file_name, folder, is_folder boolean, size_bytes bigint, modified_at timestamp"
)
STORED_FILES = ENTRIES | columns("file_text")

# The fields of a slot line, in positional order.
SLOT_FIELDS = columns("""
    aircraft_iata, aircraft_reg, airport, arrdep, created_date date, slot_date date, doop,
    edit_date date, aircraft_icao, last_next_icao, orig_dest_icao, last_next_iata,
    last_next_country, operator_code, operator_group_name, operator_name, orig_dest_iata,
    orig_dest_country, terminal_name, season, seats int, flightnumber, service_type, turnaround,
    terminal, slot_time, turn_operator_code, turn_flightnumber, flightdesignator, loadfactor double
""")

SLOT_ROWS = (
    columns("slot_id bigint")
    | SLOT_FIELDS
    | columns("file_name, file_date date, file_type int")
)

STATUS_FLIGHTS = columns("""
    flight_id bigint, flight_transid, flight_sent_utc_datetime timestamp, flight_utcloc,
    flight_sent_datetime timestamp_ntz, flight_kind
""")

STATUS_CARRIERS = columns("""
    carrier_id bigint, carrier_flight_id bigint, carrier_code, carrier_flightnumber,
    carrier_codeshare_type int
""")

# The XML children of a leg's departure and arrival elements, mapped to their attributes.
LEG_END_ELEMENTS = {
    "Dep": {
        "Trm": ("Schd", "Ch", "Act"),
        "CheckIn": ("Ch", "Act"),
        "Gate": ("Ch", "Act"),
        "DateTime": ("Ch", "Schd", "Est", "Act"),
        "OffBlock": ("Ch", "Est", "Act"),
        "Airborne": ("Ch", "Est", "Act"),
        "Delay": ("CatId", "Det", "Stat"),
    },
    "Arr": {
        "Trm": ("Schd", "Ch", "Act"),
        "Claim": ("Ch", "Act"),
        "Gate": ("Ch", "Act"),
        "DateTime": ("Ch", "Schd", "Est", "Act"),
        "OnBlock": ("Ch", "Est", "Act"),
        "Down": ("Ch", "Est", "Act"),
        "Delay": ("CatId", "Det", "Stat"),
        "Divert": ("Apt", "City"),
    },
}
TIME_ELEMENTS = ("DateTime", "OffBlock", "Airborne", "OnBlock", "Down")
TIME_ATTRIBUTES = ("Schd", "Est", "Act")


def _leg_attributes() -> dict[str, str]:
    paths = {
        "leg_service_type": "_SvcTypeCd",
        "leg_aircraft_schd": "Equip._Schd",
        "leg_aircraft_ch": "Equip._Ch",
        "leg_aircraft_act": "Equip._Act",
        "leg_aircraft_reg_ch": "Equip.Reg._Ch",
        "leg_aircraft_reg_act": "Equip.Reg._Act",
    }
    for direction, elements in LEG_END_ELEMENTS.items():
        for attribute in ("Apt", "City"):
            paths[f"leg_{direction}_{attribute}".lower()] = f"{direction}._{attribute}"
        for element, attributes in elements.items():
            for attribute in attributes:
                is_time = element in TIME_ELEMENTS and attribute in TIME_ATTRIBUTES
                name = f"leg_{direction}_{element}_{attribute}{'_datetime' if is_time else ''}"
                paths[name.lower()] = f"{direction}.{element}._{attribute}"
    return paths


# Maps each leg column to its source attribute path, relative to the Leg element.
LEG_ATTRIBUTES = _leg_attributes()

STATUS_LEGS = columns("leg_id bigint, leg_flight_id bigint") | {
    name: "timestamp_ntz" if name.endswith("_datetime") else "string"
    for name in LEG_ATTRIBUTES
}

# Maps each status table to its flight id column.
FLIGHT_LINKS = {
    "status_flights": "flight_id",
    "status_carriers": "carrier_flight_id",
    "status_legs": "leg_flight_id",
}

# The voyage columns delivered to consumers, in export order.
VOYAGE_FACTS = columns("""
    airline_iata, airline_icao, flightnumber, codeshare int, operating_flightnumber,
    flight_date date, std timestamp, off_time timestamp, out_time timestamp, down_time timestamp,
    on_time timestamp, sta timestamp, eta timestamp, ata timestamp, origin_iata, origin_icao,
    destination_iata, destination_icao, airport_iata, airport_icao, last_next_iata, last_next_icao,
    orig_dest_iata, orig_dest_icao, aircraft_iata, aircraft_icao, seats int, pax int,
    lastupdated timestamp, flight_type, pax_flight int, origin_status, destination_status,
    etd timestamp, atd timestamp
""")

_PROVENANCE = columns("""
    voyageid, feed, slot_id bigint, flight_id bigint, carrier_id bigint, leg_id bigint,
    message_kind, flight_transid, arr_dep
""")

SCHEDULE = _PROVENANCE | VOYAGE_FACTS

_DELIVERED_VOYAGES = VOYAGE_FACTS | columns("voyage_guid, voyageid")
_DEADLINES = columns("voyageid, deadline timestamp, resolved_at timestamp")

# Tables maintained by the streaming queries. They are only valid with the matching checkpoints.
# Like ``voyage_state``, the incremental fold tables take their schema from the first write.
STREAM_FOLD_TABLES = ("live_voyage_folds", "change_export_folds")
STREAM_TABLES: dict[str, Schema] = {
    "waiting_slot_files": STORED_FILES,
    "waiting_status_files": STORED_FILES,
    "streamed_slot_files": columns("file_name, verdict, id_offset bigint"),
    "streamed_status_files": columns(
        "file_name, verdict, flights bigint, legs bigint, carriers bigint"
    ),
    "streamed_sources": columns("feed, source_id bigint, file_order"),
    "streamed_status_rows": (
        STATUS_FLIGHTS
        | STATUS_CARRIERS
        | STATUS_LEGS
        | columns("part, owner_id bigint")
    ),
    "streamed_schedule": SCHEDULE,
    "distinct_messages": columns(
        "flight_transid, flight_sent_utc_datetime timestamp, flight_id bigint"
    ),
    "untimed_flights": STATUS_FLIGHTS,
    "live_voyage_state": SCHEDULE | columns("log_rows bigint"),
    "exported_voyages": _DELIVERED_VOYAGES,
    "delivered_voyages": _DELIVERED_VOYAGES,
    "update_rates": columns("""
        window_start timestamp, feed, airport_iata, updates bigint, keyless bigint, delayed bigint,
        last_update timestamp
    """),
    "voyage_active_periods": columns("""
        voyageid, period bigint, earliest timestamp, latest timestamp, updates bigint,
        status_updates bigint
    """),
    "delay_alerts": columns("""
        voyageid, raised_at timestamp, worst_delay double, ever_cancelled boolean,
        cleared_at timestamp
    """),
    "overdue_arrivals": _DEADLINES,
    "awaited_arrivals": _DEADLINES,
}

_CLOSED_SUBFOLDERS = columns("location, modified_at timestamp, listed_at timestamp")

TABLES: dict[str, Schema] = {
    "stored_files": STORED_FILES,
    "nested_files": ENTRIES,
    "received_entries": ENTRIES,
    "received_files": columns("""
        feed_name, file_name, found_at timestamp, name_day, known_that_day bigint,
        written_at timestamp, marked_at timestamp
    """),
    "slot_closed_subfolders": _CLOSED_SUBFOLDERS,
    "status_closed_subfolders": _CLOSED_SUBFOLDERS,
    "files_in_place": columns("folder, file_name, modified_at timestamp, location"),
    "file_ledger": columns("file_name, ledger, file_status"),
    "retention_rules": columns("line_no bigint, rule_text"),
    "slot_rows": SLOT_ROWS,
    "status_flights": STATUS_FLIGHTS,
    "status_carriers": STATUS_CARRIERS,
    "status_legs": STATUS_LEGS,
    "schedule_log": SCHEDULE,
    "slot_staging": SCHEDULE,
    "airlines": columns(
        "airline_id bigint, airline_iata, airline_icao, airline_active"
    ),
    "airports": columns(
        "airport_id bigint, airport_iata, airport_icao, airport_timezone_name, of_interest boolean"
    ),
    "type_codes": columns(
        "type_code, code_kind, servicetype_pax int, service_type_exclude, aircraft_icao"
    ),
    "marks": columns("source, mark timestamp"),
    "voyages_to_export": columns("voyageid"),
    "voyages_to_correct": columns("voyageid"),
    "unexported_rows": SCHEDULE,
    "update_days": columns("update_date date, log_folder"),
    "flight_loads": columns("flight_id bigint, loaded_at timestamp"),
    "export_runs": columns(
        "run_at timestamp, from_mark timestamp, by_mark_alone boolean"
    ),
    **STREAM_TABLES,
}
