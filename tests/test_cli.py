"""End-to-end CLI tests, from on-disk input directories to CSV exports."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flightfold.catalog import find_queries
from flightfold.cli import main
from flightfold.defaults import utc
from tests.compare import values
from tests.made_up import (
    LOOKUP_TABLES,
    make_slot_line,
    make_slot_text,
    write_tables,
)


def write_file_with_marker(
    directory: Path, name: str, text: str, minute: int = 0
) -> None:
    directory.mkdir(exist_ok=True)
    (directory / name).write_text(text, encoding="utf-8")
    (directory / f"{name}.done").touch()
    for file_name in (name, f"{name}.done"):
        os.utime(directory / file_name, (utc(2024, 4, 8, 9, minute).timestamp(),) * 2)


@pytest.mark.usefixtures("spark")
def test_plans_retention_and_downloads_from_local_directories(tmp_path):
    warehouse = str(tmp_path / "warehouse")
    remote_dir = tmp_path / "remote"
    rules_path = tmp_path / "rules"
    names = ["SLOTROLL3_20240101.CSV", "SLOTROLL3_20240408.CSV"]
    for name in names:
        write_file_with_marker(remote_dir, name, make_slot_text())
    write_file_with_marker(remote_dir / "held", names[0], make_slot_text())
    rules_path.write_text("DELETE_FILE|.*CSV$|30|f|remote/slot/held|-|Y\n")

    def run_and_read_rows(command: str, *args: str) -> list[tuple]:
        main(
            [
                warehouse,
                command,
                *args,
                "--at",
                "2024-04-09",
                "--to",
                str(tmp_path / command),
            ]
        )
        return values(pq.read_table(tmp_path / command))

    main([warehouse, "receive", str(remote_dir), "remote/slot", "--without-text"])
    assert run_and_read_rows("downloads", "slot") == [
        (name, None, "fetch", "R", True) for name in names
    ]
    updated_ledger = run_and_read_rows(
        "ledger", "slot", "--set", names[0], "D", "--delete", names[1]
    )
    assert updated_ledger == [("slot_download", names[0], "D")]
    [planned_action] = run_and_read_rows("retention", "--rules", str(rules_path))
    assert planned_action[1:3] == ("remote/slot/held", names[0])
    assert (remote_dir / "held" / names[0]).exists()


@pytest.mark.usefixtures("spark")
def test_rebuild_reconcile_and_rollback(tmp_path, capsys):
    warehouse = write_tables(tmp_path / "warehouse", **LOOKUP_TABLES)
    slots_dir, output_dir, archive_dir = (
        tmp_path / name for name in ("slots", "output", "archive")
    )

    def run_cli(*args) -> str:
        main([warehouse, *map(str, args), "--at", "2024-04-09"])
        return capsys.readouterr().out

    write_file_with_marker(
        slots_dir, "SLOTROLL3_20240408.CSV", make_slot_text(make_slot_line())
    )
    archive_dir.mkdir()
    run_cli("look", "slot", slots_dir)
    run_cli("import", "slot")
    assert "|A   |1      |0       |0   |" in run_cli("rebuild-log")
    assert "dates to export again: 2024-04-08" in run_cli("reconcile", archive_dir)
    run_cli("export", output_dir, "--archive", archive_dir)
    assert "dates to export again:\n" in run_cli("reconcile", archive_dir)
    assert "retract" in run_cli("roll-back", output_dir, "--slot-dates", "2024-04-08")
    assert len(list(output_dir.glob("retractions/*.trg"))) == 1


@pytest.mark.usefixtures("spark")
def test_report_is_generated_as_of_run_time(tmp_path):
    arrival = dict(feed="O", arr_dep="A", pax_flight=1, lastupdated=utc(2024, 1, 1))
    arrival |= dict(
        origin_iata="CCC", destination_iata="AAA", airline_iata="XA", flightnumber="1"
    )
    log_rows = [
        arrival | dict(voyageid=str(year), sta=utc(year, 3, 30, 12))
        for year in (2024, 2030)
    ]
    warehouse = write_tables(tmp_path / "warehouse", schedule_log=log_rows)
    report_dir = tmp_path / "report"
    main(
        [
            warehouse,
            "query",
            "upcoming_arrivals",
            "--at",
            "2030-03-30",
            "--to",
            str(report_dir),
        ]
    )
    assert [
        day.year for day in pq.read_table(report_dir)["arrival_date"].to_pylist()
    ] == [2030]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert [name for name in find_queries() if f"* `{name}`: " not in query_docs] == []
