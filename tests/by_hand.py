"""Pure-Python reference parsers for feed files, used to verify the Spark readers."""

import re
from datetime import date, datetime, time, timezone
from itertools import count
from xml.etree import ElementTree

from flightfold.defaults import NOW
from flightfold.schemas import SLOT_FIELDS, STATUS_LEGS
from tests.compare import connect_duckdb, values

FIRST_NEW_ID = 10**17

SLOT_FILE_PATTERN = re.compile(r".*slotroll(\d+)_(\d{8})\.csv", re.IGNORECASE)
STATUS_FILE_PATTERN = re.compile(
    r"(\d+)_(?:sh)?(\d{4}(?:_\d\d){5}).*\.xml", re.IGNORECASE
)


def inbox(location: str, feed: str) -> dict[str, str | None]:
    """Return the contents of the feed's inbox files, keyed by file name in load order."""
    pattern = SLOT_FILE_PATTERN if feed == "slot" else STATUS_FILE_PATTERN
    query = "SELECT file_name, file_text FROM stored_files WHERE folder = ? AND NOT is_folder"
    files = connect_duckdb(location).execute(query, [f"inbox/{feed}"]).fetchall()
    matched_files = [
        (match[2], name, text)
        for name, text in files
        if (match := pattern.fullmatch(name))
    ]
    return {name: text for _, name, text in sorted(matched_files)}


def _split_csv_line(line: str) -> list[str | None]:
    fields, value, state = [], None, "start"
    for char in line:
        if state == "quoted":
            value, state = (value, "closed") if char == '"' else (value + char, state)
        elif char == ",":
            fields = [*fields, value]
            value = None
            state = "start"
        elif char == '"' and state != "bare":
            value = "" if state == "start" else value + '"'
            state = "quoted"
        else:
            value, state = (value or "") + char, "bare"
    return [*fields, value] if line else []


def _require_match(pattern: str, text: str) -> str:
    if not re.fullmatch(pattern, text):
        raise ValueError(text)
    return text


def _parse_int(text: str) -> int:
    number = int(_require_match(r"[+-]?\d+", text))
    if not -(2**31) <= number < 2**31:
        raise ValueError(text)
    return number


def _parse_field(name: str, text: str | None):
    data_type = "time" if name == "slot_time" else SLOT_FIELDS[name]
    if data_type == "string" or not text:
        return text if data_type == "string" else None
    if data_type == "time":
        time.fromisoformat(_require_match(r"\d\d:\d\d(:\d\d)?", text))
        return text
    if data_type == "date":
        return date.fromisoformat(_require_match(r"\d{4}-\d\d-\d\d", text))
    return (
        _parse_int(text)
        if data_type == "int"
        else float(_require_match(r"[-+.\deE]+", text))
    )


def read_slot_file(name: str, text: str | None) -> tuple[dict, list[dict]]:
    """Return the slot file's validation result and, if it is valid, its parsed rows."""
    lines = re.split(r"\r?\n", text or "")
    lines = [
        _split_csv_line(line) for line in (lines[:-1] if lines[-1] == "" else lines)
    ]
    header_line = next(
        (
            n
            for n, fields in enumerate(lines, 1)
            if len(fields) == 30 and fields[0] == "A/C"
        ),
        None,
    )
    data_lines = lines[header_line:] if header_line else []
    malformed_count = sum(len(fields) != 30 for fields in data_lines)
    file_stats = dict(
        file_name=name,
        header_line=header_line,
        data_lines=len(data_lines),
        bad_width_lines=malformed_count,
    )
    if not header_line or malformed_count:
        return file_stats | {"verdict": "rejected"}, []
    try:
        file_type, file_date = SLOT_FILE_PATTERN.fullmatch(name).groups()
        metadata = dict(
            file_name=name,
            file_date=date.fromisoformat(file_date),
            file_type=_parse_int(file_type),
        )
        rows = [
            metadata
            | {"line_no": n}
            | {k: _parse_field(k, v) for k, v in zip(SLOT_FIELDS, fields)}
            for n, fields in enumerate(data_lines, header_line + 1)
        ]
    except ValueError:
        return file_stats | {"verdict": "failed"}, []
    return file_stats | {"verdict": "good" if header_line == 1 else "trimmed"}, rows


def _parse_timestamp(text: str | None) -> datetime | None:
    if text is None:
        return None
    return datetime.fromisoformat(
        _require_match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", text)
    )


def _parse_leg(leg: ElementTree.Element) -> dict:
    record = {"leg_service_type": leg.get("SvcTypeCd")}
    for child in leg:
        prefix = "leg_aircraft" if child.tag == "Equip" else f"leg_{child.tag}"
        for column_prefix, node in [
            (prefix, child),
            *((f"{prefix}_{nested.tag}", nested) for nested in child),
        ]:
            for attribute, value in node.attrib.items():
                column = f"{column_prefix}_{attribute}".lower()
                if f"{column}_datetime" in STATUS_LEGS:
                    record[f"{column}_datetime"] = _parse_timestamp(value)
                record[column] = value
    return {column: record.get(column) for column in list(STATUS_LEGS)[2:]}


def _parse_carriers(flight: ElementTree.Element) -> dict[tuple[str, str], int | None]:
    codeshare_types = {(flight.attrib["Carrier"], flight.attrib["FltNo"]): 0}
    for codeshare in flight.findall("Leg/CodeShare[@Type='1']"):
        operator = (codeshare.attrib["Desig"], codeshare.attrib["FltNo"])
        codeshare_types = dict.fromkeys(codeshare_types, 1) | {
            operator: codeshare_types.get(operator)
        }
    return codeshare_types


def _parse_flights(name: str, root: ElementTree.Element) -> list[dict]:
    header = dict(
        file_name=name,
        flight_sent_utc_datetime=_parse_timestamp(root.get("UTCSent")),
        flight_sent_datetime=_parse_timestamp(root.get("Sent")),
        flight_utcloc=root.get("UTCLOCInd"),
    )
    if sent_at := header["flight_sent_utc_datetime"]:
        header["flight_sent_utc_datetime"] = sent_at.replace(tzinfo=timezone.utc)
    flights = {}
    for position, node in enumerate(root.findall("Flight"), 1):
        transaction_id = _require_match(".+", node.attrib["TransId"])
        initial_record = header | dict(
            flight_transid=transaction_id,
            flight_kind="S" if transaction_id[0] == "S" else "U",
            first_position=position,
            elements=0,
            legs=[_parse_leg(leg) for leg in node.findall("Leg")],
            carriers={},
        )
        flight = flights.setdefault(transaction_id, initial_record)
        flight["elements"] += 1
        for carrier, codeshare_type in _parse_carriers(node).items():
            first_position, previous_type = flight["carriers"].get(
                carrier, (position, None)
            )
            flight["carriers"][carrier] = (
                first_position,
                previous_type if codeshare_type is None else codeshare_type,
            )
    return list(flights.values())


def read_status_file(name: str, text: str | None) -> tuple[dict, list[dict]]:
    """Return the file's validation result and, if valid, its flights with legs and carriers."""
    file_stats = dict(file_name=name, flight_elements=None, transactions=None)
    if not re.search("<FIMSSR.*?>.*</FIMSSR>", text or "", re.DOTALL):
        return file_stats | {"verdict": "rejected"}, []
    try:
        root = ElementTree.fromstring(text)
        _require_match("FIMSSR", root.tag)
        flights = _parse_flights(name, root)
    except (ElementTree.ParseError, KeyError, ValueError):
        return file_stats | {"verdict": "failed"}, []
    counts = dict(
        flight_elements=len(root.findall("Flight")), transactions=len(flights)
    )
    return file_stats | counts | {"verdict": "good"}, flights


def build_leg_rows(flight: dict) -> list[dict]:
    return [
        flight | leg | {"leg_no": leg_no}
        for leg_no, leg in enumerate(flight["legs"], 1)
    ]


def build_carrier_rows(flight: dict) -> list[dict]:
    return [
        flight
        | dict(
            carrier_code=code,
            carrier_flightnumber=flight_number,
            carrier_codeshare_type=codeshare_type,
        )
        | dict(first_position=position)
        for (code, flight_number), (position, codeshare_type) in flight[
            "carriers"
        ].items()
    ]


def read_inbox(location: str, feed: str) -> tuple[list[dict], list[dict]]:
    """Return validation results for all the feed's files, and parsed rows from the valid ones."""
    read_file = read_slot_file if feed == "slot" else read_status_file
    results = [read_file(name, text) for name, text in inbox(location, feed).items()]
    return [validation for validation, _ in results], [
        row for _, rows in results for row in rows
    ]
