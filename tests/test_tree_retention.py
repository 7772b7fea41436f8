"""Test folder tree retention against a file store simulated in plain Python."""

import re
from datetime import date, timedelta
from random import Random

import pytest

from flightfold.defaults import NOW, TODAY, utc
from flightfold.jobs.file_upkeep import (
    apply_tree_retention,
    folder_tree_retention,
    retained_tree_listing,
)
from flightfold.plain_sql import load_plain_sql
from flightfold.plans.retention import ACTIONS
from flightfold.plans.tree_retention import merge_store_entries
from tests.compare import assert_same_rows, connect_duckdb, rows, values
from tests.made_up import entry

OLD_TIMESTAMP = utc(2024, 1, 2)


def get_entry_path(item: dict) -> str:
    return f"{item['folder']}/{item['file_name']}"


def get_entry_date(item: dict, method: str) -> date | None:
    if method in ("t", "T"):
        return item["modified_at"].date()
    patterns = (
        sep.join(["([0-9]{4})", "([0-9]{2})", "([0-9]{2})"]) for sep in ("", "-", "_")
    )
    match = next(
        filter(None, (re.search(pattern, item["file_name"]) for pattern in patterns)),
        None,
    )
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def evaluate_rule(
    store: dict, rule: dict, item: dict, item_date: date | None
) -> tuple[dict, list[str]]:
    """Return an entry's retention plan row and the paths that its action moves or deletes."""

    def list_subtree(root: str) -> list[str]:
        return [
            entry_path
            for entry_path in store
            if f"{entry_path}/".startswith(f"{root}/")
        ]

    path = get_entry_path(item)
    name = item["file_name"]
    action = rule["action"]
    outcome = (
        "bad_date"
        if not item_date
        else action if action in ACTIONS else "unknown_action"
    )
    target = None
    target_exists = False
    is_blocked = False
    if outcome.startswith("DELETE"):
        is_blocked = item["is_folder"] != (outcome == "DELETE_FOLDER")
    elif outcome in ACTIONS:
        date_subfolder = f"/{item_date:%Y%m%d}" if outcome == "ARCHIVE_FILE" else ""
        target = f"{rule['target_folder']}{date_subfolder}/{name}"
        target_exists = bool(list_subtree(target))
        is_blocked = f"{target}/".startswith(f"{path}/")
        if target in store and not store[target]["is_folder"]:
            is_blocked |= item["is_folder"]
        elif target_exists:
            target += f"/{name}"
            is_blocked |= bool(list_subtree(target))
    affected_paths = [] if is_blocked or outcome not in ACTIONS else [path]
    if affected_paths and item["is_folder"]:
        affected_paths = list_subtree(path)
    return (
        item
        | dict(
            line_no=rule["line_no"],
            item_date=item_date,
            outcome="blocked" if is_blocked else outcome,
            target_path=target if affected_paths else None,
            target_taken=target_exists,
            entries=len(affected_paths),
            file_bytes=sum(
                store[p]["size_bytes"]
                for p in affected_paths
                if not store[p]["is_folder"]
            ),
        ),
        affected_paths,
    )


def reference_retention(location: str) -> tuple[list[dict], list[dict]]:
    """Apply the active rules in order and return the expected plan and remaining entries."""
    connection, plan = connect_duckdb(location), []
    entries = rows(connection.table("nested_files")) + rows(
        connection.table("stored_files")
    )
    store = {
        get_entry_path(item): item | {"previous_folder": item["folder"]}
        for item in entries
    }
    rules = rows(
        connection.sql(load_plain_sql("retention_rule_check")).order("line_no")
    )
    for rule in (rule for rule in rules if rule["rule_state"] == "active"):
        decisions = [
            evaluate_rule(store, rule, item, item_date)
            for item in store.values()
            if item["folder"] == rule["source_folder"]
            if re.match(rule["pattern"], item["file_name"])
            if not (item_date := get_entry_date(item, rule["method"]))
            or item_date < TODAY - timedelta(rule["days"])
        ]
        plan += [row for row, _ in decisions]
        removed = [(row, store.pop(path)) for row, paths in decisions for path in paths]
        for row, item in removed:
            if row["target_path"]:
                path = row["target_path"] + get_entry_path(item).removeprefix(
                    get_entry_path(row)
                )
                store[path] = item | {"folder": path.rpartition("/")[0]}
        for row in (row for row, _ in decisions if row["outcome"] == "ARCHIVE_FILE"):
            date_folder = entry(
                rule["target_folder"], f"{row['item_date']:%Y%m%d}", is_folder=True
            )
            store.setdefault(
                get_entry_path(date_folder),
                date_folder | dict(modified_at=NOW, previous_folder=None),
            )
    return plan, list(store.values())


def make_rule_rows(*lines: str) -> list[dict]:
    return [
        dict(line_no=line_no, rule_text=line)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_retention_matches_reference_on_sample_data(spark, sample):
    plan, listing = reference_retention(sample)
    assert (
        any(row["target_taken"] for row in plan)
        and max(row["entries"] for row in plan) > 1
    )
    assert_same_rows(folder_tree_retention(spark, sample), plan)
    assert_same_rows(retained_tree_listing(spark, sample), listing)
