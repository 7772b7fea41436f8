"""Test data builders. All codes, flights and files are synthetic, including the corrupt ones."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from flightfold.defaults import NOW, utc
from flightfold.schemas import SLOT_FIELDS, TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def _rows_to_dicts(table: str, *rows: tuple) -> list[dict]:
    return [dict(zip(TABLES[table], row)) for row in rows]


LOOKUP_TABLES = {
    "airlines": _rows_to_dicts(
        "airlines",
        (1, "XA", "XAA", "Y"),
        (2, "XB", "XBB", "Y"),
        (3, "XB", "XBC", "Y"),
        (4, "XC", "XCC", "N"),
        (5, None, "XDD", "Y"),
        (6, "XEE", "XEE", "Y"),
        (7, "XF", None, "y"),
        (8, "XG", "XGG", "Y"),
    ),
    "airports": _rows_to_dicts(
        "airports",
        (1, "AAA", "KAAA", "America/New_York", True),
        (2, "BBB", "EBBB", "Europe/London", True),
        (3, "CCC", "YCCC", "Australia/Lord_Howe", False),
        (4, "DDD", "VDDD", "Asia/Kathmandu", True),
        (5, "DDD", "RDDD", "Asia/Tokyo", True),
        (6, "EEE", None, None, False),
        (7, "EEE", "ZEEE", "Europe/Paris", False),
        (8, "FFF", "ZFFF", "+02:00", False),
        (9, None, "ZZZZ", "UTC", True),
    ),
    "type_codes": _rows_to_dicts(
        "type_codes",
        ("J", "service", 1, None, None),
        ("F", "service", 0, None, None),
        ("P", "service", 0, "N", None),
        ("P", "service", None, None, None),
        (None, "service", 1, "Y", None),
        ("320", "aircraft", None, None, "A320"),
        ("738", "aircraft", None, None, "B738"),
        ("738", "aircraft", None, None, None),
        ("J", "aircraft", None, "Y", "JJJJ"),
    ),
}

SLOT_HEADER = ",".join(["A/C", *list(SLOT_FIELDS)[1:]])


def make_slot_line(**overrides: str) -> str:
    defaults = dict(
        airport="AAA",
        arrdep="D",
        slot_date="2024-04-09",
        last_next_iata="CCC",
        operator_code="XA",
        flightnumber="0001",
        service_type="J",
        slot_time="10:00",
    )
    return ",".join((defaults | overrides).get(name, "") for name in SLOT_FIELDS)


def make_slot_text(*lines: str) -> str:
    return "".join(f"{line}\n" for line in (SLOT_HEADER, *lines))


def make_xml_element(tag: str, *children: str, **attributes: str | None) -> str:
    attr_text = "".join(
        f" {k}={quoteattr(v)}" for k, v in attributes.items() if v is not None
    )
    return (
        f"<{tag}{attr_text}>{''.join(children)}</{tag}>"
        if children
        else f"<{tag}{attr_text}/>"
    )


def make_leg_xml(
    *extra_children: str,
    dep: str = "AAA",
    arr: str = "CCC",
    std: str = "2024-04-08T10:00:00",
) -> str:
    return make_xml_element(
        "Leg",
        make_xml_element("Dep", make_xml_element("DateTime", Schd=std), Apt=dep),
        make_xml_element(
            "Arr", make_xml_element("DateTime", Schd="2024-04-08T18:00:00"), Apt=arr
        ),
        *extra_children,
        SvcTypeCd="J",
    )


def make_flight_xml(
    *legs: str, transid: str = "T1", carrier: str = "XA", number: str = "1"
) -> str:
    return make_xml_element(
        "Flight", *legs, TransId=transid, Carrier=carrier, FltNo=number
    )


def make_status_text(*flights: str, sent: str = "2024-04-08T09:00:00") -> str:
    return make_xml_element(
        "FIMSSR", "\n", *flights, Sent=sent, UTCSent=sent, UTCLOCInd="UTC"
    )


def entry(folder: str, name: str, text: str | None = None, **overrides) -> dict:
    defaults = dict(
        is_folder=False, size_bytes=len(text or ""), modified_at=utc(2024, 4, 8)
    )
    return dict(folder=folder, file_name=name, file_text=text) | defaults | overrides


def delivery(folder: str, name: str, text: str | None) -> list[dict]:
    """Return listing entries for a file and its `.done` marker."""
    return [entry(folder, name, text), entry(folder, f"{name}.done")]


EDGE_CASE_SLOT_TEXTS = [
    None,
    "",
    "\n",
    SLOT_HEADER,
    make_slot_line(),
    "\ufeff" + make_slot_text(make_slot_line()),
    make_slot_text(make_slot_line()).lower(),
    make_slot_text(make_slot_line(), make_slot_line()).replace("\n", "\r\n"),
    make_slot_text(make_slot_line()).replace("A/C", '"A/C"').rstrip(),
    'Report\n\nA/C,"x,y"\n'
    + make_slot_line()
    + "\n"
    + make_slot_text(make_slot_line()),
    make_slot_text(make_slot_line()) + "\n",
    make_slot_text(make_slot_line(), "", make_slot_line()),
    make_slot_text(make_slot_line(), SLOT_HEADER),
    make_slot_text(make_slot_line() + ","),
    make_slot_text(make_slot_line()[1:], make_slot_line(seats="many")),
    make_slot_text(make_slot_line(operator_name='"two\nlines"')),
    make_slot_text(make_slot_line(operator_name='"never closed')),
    make_slot_text(make_slot_line(loadfactor='"0.5')),
    make_slot_text(
        make_slot_line(
            operator_name='"Ærø, ""Ltd"" \\"', season='""', seats='""', doop='a"b'
        )
    ),
    make_slot_text(
        make_slot_line(
            terminal=" 01 ", season="\u2028😀", seats="-007", loadfactor=".5"
        )
    ),
    make_slot_text(make_slot_line(operator_name='"' + 'long ""text"", ' * 5000 + '"')),
    make_slot_text("," * 29),
    *(
        make_slot_text(make_slot_line(slot_date=day))
        for day in ("2024-02-30", "2024-4-9", "09/04/2024")
    ),
    *(
        make_slot_text(make_slot_line(slot_time=time))
        for time in ("24:00", "9:30", "10:00:60", "23:59:59")
    ),
    *(
        make_slot_text(make_slot_line(seats=seats))
        for seats in ("1.0", "2147483648", "2147483647")
    ),
    *(make_slot_text(make_slot_line(loadfactor=load)) for load in ("NaN", "0.5d", "1")),
]

_VALID_STATUS_TEXT = make_status_text(make_flight_xml(make_leg_xml()))

EDGE_CASE_STATUS_TEXTS = [
    None,
    "",
    "<FIMSSR/>",
    "<FIMSSR></FIMSSR>",
    "</FIMSSR><FIMSSR>",
    _VALID_STATUS_TEXT[:-5],
    _VALID_STATUS_TEXT.lower(),
    _VALID_STATUS_TEXT + "\n<!-- fine -->\n",
    _VALID_STATUS_TEXT + "junk",
    _VALID_STATUS_TEXT + "<More/>",
    _VALID_STATUS_TEXT + _VALID_STATUS_TEXT,
    "junk" + _VALID_STATUS_TEXT,
    f"<Outer>{_VALID_STATUS_TEXT}</Outer>",
    f"<!-- {_VALID_STATUS_TEXT} -->",
    '\ufeff<?xml version="1.0" encoding="UTF-8"?>\n<!-- a -->\n<?note b?>'
    + _VALID_STATUS_TEXT,
    "<?xml version='1.0'?><!DOCTYPE FIMSSR>" + _VALID_STATUS_TEXT,
    '\n<?xml version="1.0"?>' + _VALID_STATUS_TEXT,
    "<!DOCTYPE FIMSSR [<!ENTITY a 'A'><!ENTITY a 'B'>]>"
    + _VALID_STATUS_TEXT.replace('"AAA"', '"A&a;&a;"'),
    *(
        f"<!DOCTYPE FIMSSR [<!-- it's ]> --><!ENTITY a {value}>]>"
        + _VALID_STATUS_TEXT.replace("AAA", "&a;")
        for value in (
            f"'{'x' * 257}'",
            '"O\'Hare ]>"',
            "'\"A\" &amp; B &#233; &#38;#38;'",
            "'<Note/>'",
            "'&#60;'",
            "SYSTEM 'file:///made-up'",
        )
    ),
    "<!DOCTYPE FIMSSR [<!ENTITY a '<Note b=\"c\"/>'>]>"
    + _VALID_STATUS_TEXT.replace("</Leg>", "&a;</Leg>"),
    _VALID_STATUS_TEXT.replace(
        "</Dep>", "<_City>Q</_City><OffBlock Schd='whenever'/></Dep>"
    ),
    _VALID_STATUS_TEXT.replace("</Leg>", "</Legs>"),
    _VALID_STATUS_TEXT.replace('"AAA"', '"A&A"'),
    _VALID_STATUS_TEXT.replace('"AAA"', '"&unknown;"'),
    _VALID_STATUS_TEXT.replace('"AAA"', '"AAA" Apt="BBB"'),
    _VALID_STATUS_TEXT.replace('"AAA"', '" a&amp;&#233;&lt;😀 " City=""'),
    _VALID_STATUS_TEXT.replace(
        "<Leg ", "<Note><Note>x</Note></Note>text<![CDATA[<]]><Leg Seq='1' "
    ),
    make_status_text(
        make_flight_xml(),
        make_flight_xml(make_leg_xml()),
        make_flight_xml(make_xml_element("Leg"), transid="S2"),
    ),
    make_status_text(make_flight_xml(transid="")),
    make_status_text(make_flight_xml(transid=" ", carrier="", number="")),
    make_status_text(make_flight_xml(make_leg_xml()), make_flight_xml(carrier=None)),
    make_status_text(make_flight_xml(number=None)),
    make_status_text(
        make_flight_xml(
            make_leg_xml(make_xml_element("CodeShare", Type="1", Desig="XB"))
        )
    ),
    make_status_text(
        make_flight_xml(
            make_leg_xml(
                make_xml_element("CodeShare", Type="2"), make_xml_element("CodeShare")
            )
        )
    ),
    make_status_text(
        make_flight_xml(make_leg_xml()), make_flight_xml(make_leg_xml(std="soon"))
    ),
    make_status_text(make_flight_xml(make_leg_xml()), sent=None),
    make_status_text(sent="yesterday"),
    *(
        make_status_text(make_flight_xml(make_leg_xml(std=time)))
        for time in (
            "",
            "2024-02-30T10:00:00",
            "2024-04-08T24:00:00",
            "2024-04-08T10:00",
            "2024-04-08 10:00:00",
            "2024-04-08T10:00:00Z",
            " 2024-04-08T10:00:00",
            "2024-03-10T02:30:00",
        )
    ),
]

EDGE_CASE_RULES = [
    "DELETE_FILE|log_.*\\.txt|30|f|logs|-|Y",
    " COMPRESS\t| log_ | 5 | f | logs | - | Y | extra",
    "ARCHIVE_FILE|log_|+5|F|logs|cold/logs|y",
    "MOVE_FILE|a|b|0|T|logs|cold|Y",
    "MOVE_FILE||-1|T|output|cold/it's|Y",
    "MOVE_FILE||-1|T|output|cold/it's|Y",
    "DELETE_FOLDER|[0-9]{8}$|2147483647|f|scratch|-|Y",
    "DELETE_FOLDER|[0-9]{8}$|1|f|scratch|-|Y",
    "DELETE_FILE|.*|1|t|logs|-|N",
    "DELETE_FILE|(|1|t|logs|-|Y",
    "DELETE_FILE|.*|2147483648|t|logs|-|Y",
    "DELETE_FILE|.*|1|t|logs|-",
    "",
]


class _RandomDataGenerator(random.Random):
    airports = (
        ["AAA"] * 5 + ["BBB"] * 3 + ["CCC", "CCC", "DDD", "EEE", "FFF", "ZZZ", "aaa"]
    )
    airlines = ["XA"] * 5 + ["XB", "XB", "XC", "XCC", "XDD", "XEE", "XF", "XG", "xa"]
    numbers = ["1", "1", "0001", " 1 ", "12345", "1A", "0", ""]
    texts = ["a", "B", "", " a", 'say "hi", ok', "é", "\uff5e", "😀"]

    def maybe(self, *values, nulls: float = 0.08):
        return None if self.random() < nulls else self.choice(values)

    def moment(self, start: datetime, steps: int, minutes: int = 15) -> datetime:
        """Return a random timestamp, usually interval-aligned to exercise ties and exact limits."""
        jitter = timedelta(microseconds=self.choice([0] * 12 + [1, -1, 500_000]))
        return start + timedelta(minutes=minutes * self.randrange(steps)) + jitter

    def filled(self, table: str, **overrides) -> dict:
        string_columns = (
            column for column, dtype in TABLES[table].items() if dtype == "string"
        )
        return {
            column: self.maybe(*self.texts, nulls=0.5) for column in string_columns
        } | overrides


def _generate_schedule_rows(rng: _RandomDataGenerator, count: int) -> list[dict]:
    voyages = [
        dict(
            voyageid=f"{rng.choice('Vvé')}{number}" if number else "",
            flight_transid=f"T{rng.randrange(110)}",
            arr_dep=rng.choice("AAAADDDDa"),
            origin_iata=rng.choice(rng.airports[:10]),
            destination_iata=rng.choice(rng.airports[:10]),
            airport_iata=rng.choice(rng.airports),
            airline_iata=rng.choice(rng.airlines[:7]),
            flightnumber=rng.choice(rng.numbers),
            codeshare=rng.choice([0, 0, 0, 0, 1]),
            pax_flight=rng.choice([1, 1, 1, 1, 0]),
            flight_type=rng.choice("JJJFPPQ"),
            flight_date=rng.choice(
                [date(2024, 3, 14), date(2024, 3, 15), date(2024, 3, 29)]
            ),
            std=rng.moment(utc(2024, 3, rng.choice([10, 15, 27, 29, 29, 29]), 18), 48),
        )
        for number in range(160)
    ]
    rows = []
    for _ in range(count):
        voyage = voyages[1] if rng.random() < 1 / 3 else rng.choice(voyages)
        row = rng.filled(
            "schedule_log", **{name: rng.maybe(value) for name, value in voyage.items()}
        )
        offsets = dict(
            etd=0, atd=0, off_time=0, out_time=1, sta=3, down_time=2, on_time=3, ata=3
        )
        for name, hours in offsets.items():
            timestamp = rng.moment(voyage["std"] + timedelta(hours=hours), 6)
            row[name] = rng.maybe(timestamp, nulls=0.8 if name == "ata" else 0.4)
        for name in ("slot_id", "flight_id", "leg_id", "carrier_id"):
            row[name] = rng.maybe(1, -2, rng.randrange(60), nulls=0.6)
        for name in ("origin_status", "destination_status"):
            row[name] = rng.maybe("OT", "OT", "DL", "DL", "CX", nulls=0.7)
        row["feed"] = rng.choice("AAAAOOOOOOB")
        row["lastupdated"] = rng.moment(
            voyage["std"] - timedelta(hours=4), 11, minutes=60
        )
        if rng.random() < 0.02:
            row["flight_transid"] = f"T{rng.randrange(110)}"
        rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def _generate_slot_rows(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for slot_id in range(1, 400):
        file_date = date(2024, 3, 12) + timedelta(
            rng.choice([slot_id // 80] * 9 + [0, 7])
        )
        file_type = rng.choice([3] * 6 + [1, 180])
        row = rng.filled(
            "slot_rows",
            slot_id=slot_id,
            file_name=f"{rng.choice(['', '', 'B'])}SLOTROLL{file_type}_{file_date:%Y%m%d}.CSV",
            file_date=file_date,
            file_type=file_type,
            airport=rng.maybe("AAA", "AAA", "AAA", "DDD", "ZZZ"),
            arrdep=rng.maybe(*"AAADDDa"),
            slot_date=rng.maybe(file_date + timedelta(rng.randrange(4))),
            slot_time=rng.maybe(
                "10:00", "10:00", "10:00:00", "23:59:59", "00:00", "24:00", ""
            ),
            last_next_iata=rng.maybe(*rng.airports),
            operator_code=rng.maybe(*rng.airlines),
            flightnumber=rng.maybe(*rng.numbers[:4]),
            turn_operator_code=rng.maybe("XA"),
            turn_flightnumber=rng.maybe(*rng.numbers[:3]),
            service_type=rng.maybe(*"JJFPQ"),
            seats=rng.maybe(0, 100, 100, 200),
            loadfactor=rng.maybe(0.0, 0.5, 1.0, 1.5, -0.1),
        )
        rows.append(row)
    return rows


def _generate_status_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    flights, carriers, legs = [], [], []
    dst_transitions = [
        datetime(2024, 3, 10, 1, 30),
        datetime(2024, 3, 31, 0, 30),
        datetime(2024, 4, 7, 1),
        datetime(2024, 10, 6, 1, 30),
        datetime(2024, 10, 27, 0, 30),
        datetime(2024, 11, 3, 0, 30),
    ]
    for flight_id in range(1, 300):
        sent = rng.moment(utc(2024, 3, 29), 12, minutes=360)
        if rng.random() < 0.95:
            flights += _rows_to_dicts(
                "status_flights",
                (
                    flight_id,
                    rng.choice(
                        ["T0", f"T{rng.randrange(200)}", f"t{rng.randrange(200)}"]
                    ),
                    rng.maybe(sent),
                    rng.maybe("UTC", "UTC", "UTC", "LOC", "utc"),
                    rng.maybe(rng.moment(datetime(2024, 3, 14, 23), 12)),
                    rng.choice("UUUUS"),
                ),
            )
        for _ in range(rng.randrange(4)):
            code = rng.choice(rng.airlines)
            number = rng.choice(rng.numbers)
            row = (len(carriers) + 1, flight_id, code, number, rng.choice([0, 1, None]))
            carriers += _rows_to_dicts("status_carriers", row)
        for _ in range(rng.randrange(3)):
            start = rng.moment(datetime(2024, 3, 29, 20), 60, minutes=60)
            start = rng.choice(dst_transitions) if rng.random() < 0.25 else start
            leg = rng.filled(
                "status_legs",
                leg_id=len(legs) + 1,
                leg_flight_id=flight_id,
                leg_dep_apt=rng.maybe(*rng.airports),
                leg_arr_apt=rng.maybe(*rng.airports, "END"),
                leg_arr_divert_apt=rng.maybe("BBB", nulls=0.95),
                leg_service_type=rng.maybe(*"JJJFPQ"),
                leg_aircraft_schd=rng.maybe("320", "738", "J", "999"),
                leg_aircraft_act=rng.maybe("320", "738", "999"),
                leg_aircraft_ch=rng.maybe(*"YNy"),
                leg_aircraft_reg_act=rng.maybe("X-ONE", "X-ONE", "X-TWO", "x-one"),
                leg_dep_delay_stat=rng.maybe("OT", "DL", "CX", nulls=0.7),
                leg_arr_delay_stat=rng.maybe("OT", "DL", "CX", nulls=0.7),
            )
            for column in (
                name for name in TABLES["status_legs"] if name.endswith("_datetime")
            ):
                minutes = 45 * column.startswith("leg_arr") + 15 * ("_act_" in column)
                leg[column] = rng.maybe(
                    rng.moment(start + timedelta(minutes=minutes), 3)
                )
            legs.append(leg)
    return {"status_flights": flights, "status_carriers": carriers, "status_legs": legs}


def _generate_codeshare_message(rng: _RandomDataGenerator) -> str:
    def generate_codeshare() -> str:
        return make_xml_element(
            "CodeShare", Type=rng.choice("1112"), Desig=rng.choice(codes), FltNo="1"
        )

    def generate_leg() -> str:
        codeshares = (generate_codeshare() for _ in range(rng.randrange(4)))
        return make_leg_xml(
            *codeshares, dep=rng.choice(rng.airports), arr=rng.choice(rng.airports)
        )

    def generate_flight() -> str:
        legs = (generate_leg() for _ in range(rng.randrange(3)))
        return make_flight_xml(
            *legs, transid=rng.choice(transids), carrier=rng.choice(codes)
        )

    codes = ["XA", "XB", "XG"]
    transids = ["T1", "t1", "S2", "s2", "T3", "T4", "T5"]
    sent = rng.choice(
        ["2024-04-08T09:00:00", "2024-04-08T09:00:00", "2024-03-01T00:00:00"]
    )
    return make_status_text(*(generate_flight() for _ in range(12)), sent=sent)


def _generate_file_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    files, ledger = [], []

    def generate_slot_text() -> str:
        def generate_slot_line() -> str:
            return make_slot_line(
                operator_code=rng.choice(rng.airlines),
                airport=rng.choice(rng.airports),
                aircraft_iata=rng.choice(["320", "738", ""]),
            )

        return make_slot_text(*(generate_slot_line() for _ in range(8)))

    slot_files = {
        f"F{i}SLOTROLL3_2024040{1 + i % 8}.CSV": t
        for i, t in enumerate(EDGE_CASE_SLOT_TEXTS)
    }
    for name in (
        "slotroll003_20240320.csv",
        "SLOTROLL1_20240320.CSV",
        "SLOTROLL3_20240301.CSV",
        "SLOTROLL3_20240313.CSV",
        "slotroll3_20240313.csv",
        "SLOTROLL3_20241399.CSV",
        "SLOTROLL99999999999_20240408.CSV",
        "SLOTROLL3_20240408.CSV.tmp",
    ):
        slot_files[name] = generate_slot_text()
    slot_files["SLOTROLL3_20240314.CSV"] = "cut off"
    messages = [
        _generate_codeshare_message(rng) for _ in range(8)
    ] + EDGE_CASE_STATUS_TEXTS
    status_files = {
        f"{i % 3}_{rng.choice(['', 'SH', 'sh'])}2024_03_15_00_00_{i // 2:02d} ({i}).xml": text
        for i, text in enumerate(messages)
    }
    for feed, feed_files in (("slot", slot_files), ("status", status_files)):
        for name, text in feed_files.items():
            size = len(text or "")
            files.append(entry(f"inbox/{feed}", name, text))
            markers = rng.choice([[".done"]] * 8 + [[], [".DONE"], [".done", ".Done"]])
            files += [entry(f"inbox/{feed}", name + suffix) for suffix in markers]
            for folder in (f"remote/{feed}", f"stage/{feed}", f"archive/{feed}/held"):
                if rng.random() < 0.5:
                    files.append(
                        entry(folder, name, size_bytes=rng.choice([0, 1, size, size]))
                    )
            if rng.random() < 0.7:
                row = (name, f"{feed}_download", rng.maybe(*"NNRRDn"))
                ledger += _rows_to_dicts("file_ledger", *[row] * rng.choice([1, 2]))
            if feed == "status" and rng.random() < 0.1:
                ledger += _rows_to_dicts("file_ledger", (name, "status_loaded", None))
        files += [
            entry(f"inbox/{feed}", name)
            for name in (".done", "notes.txt", "a.done.done")
        ]
    files += [
        entry("inbox/slot", "SLOTROLL3_20240101.CSV.done"),
        entry("inbox/slot", "SLOTROLL3_20240101.CSV", is_folder=True),
    ]
    for number in range(150):
        name = f"9_2024_04_01_00_00_00_{number}.xml"
        folder = "archive/" + rng.choice(
            ["slot", "status", "status", "status/held", "statuses"]
        )
        start = rng.choice(
            [utc(2024, 2, 29, 20), NOW - timedelta(91, 3600), NOW - timedelta(0, 7200)]
        )
        files.append(
            entry(
                folder, name, size_bytes=number, modified_at=rng.moment(start, 40, 20)
            )
        )
        ledger_name = rng.choice([name, name, f"1{name}"])
        ledger += _rows_to_dicts(
            "file_ledger",
            (ledger_name, rng.choice(["status_download", "status_loaded"]), "R"),
        )
    for folder in ("archive/status", "archive/status/held", "archive/statuses"):
        for offset_us in (-1, 0, 1):
            modified_at = NOW - timedelta(days=91, microseconds=offset_us)
            files.append(entry(folder, f"aged{offset_us}", modified_at=modified_at))
    for date_str in (
        "20240101",
        "2024-04-03",
        "2024_04_04",
        "20241301_2024-01-01",
        "202401011",
        "x",
    ):
        files += [
            entry("logs", f"{prefix}log_{date_str}.{suffix}", size_bytes=7)
            for prefix, suffix in (("", "txt"), ("", "gz"), ("old_", "txt"))
        ]
        files += [
            entry("output", date_str, size_bytes=3),
            entry("scratch", date_str, is_folder=True),
        ]
    return {"stored_files": files, "file_ledger": ledger}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with low cardinality, skewing a third of the log to one voyage."""
    rng = _RandomDataGenerator(seed)
    staging_rows = [
        row | dict(feed="A", slot_id=rng.randrange(50, 100))
        for row in _generate_schedule_rows(rng, 30)
    ]
    return {
        **LOOKUP_TABLES,
        **_generate_status_tables(rng),
        **_generate_file_tables(rng),
        "schedule_log": _generate_schedule_rows(rng, 1000),
        "slot_staging": staging_rows,
        "slot_rows": _generate_slot_rows(rng),
        "retention_rules": _rows_to_dicts(
            "retention_rules", *enumerate(EDGE_CASE_RULES, start=1)
        ),
    }
