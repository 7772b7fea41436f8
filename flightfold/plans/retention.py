"""Determine which file store entries the retention rules delete, move or archive.

The rules are hand-written configuration. They are combined into one expression over the listing,
so every pattern is compiled once and the listing is neither joined nor shuffled.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from flightfold import defaults
from flightfold.functions.sql import literal, aliased_columns, is_in, record
from flightfold.functions.text import extract_date_digits, parse_date
from flightfold.functions.times import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    add_minutes,
    utc_date,
)
from flightfold.operators.joins import broadcast_if_small
from flightfold.sources.file_store import ENTRY_KEY, filter_files_under_folder
from flightfold.sources.retention_rules import parse_rules
from flightfold.storage.scratch import materialize
from flightfold.storage.warehouse import open_tables

ACTIONS = ("DELETE_FILE", "DELETE_FOLDER", "MOVE_FILE", "ARCHIVE_FILE")
ERRORS = ("bad_date", "unknown_action")

IS_ACTIONED = is_in("outcome", ACTIONS)
IS_ERROR = is_in("outcome", ERRORS)

_RULE_TYPE = "struct<line_no: bigint, action: string, days: int, by_time: boolean, target: string>"


def get_active_rules(rules_df: DataFrame) -> list[Row]:
    """Collect the active parsed rules in line order."""
    return sorted(
        rules_df.filter("rule_state = 'active'").collect(),
        key=lambda rule: rule.line_no,
    )


def _matching_rules(rules: Sequence[Row]) -> str:
    """Build a SQL array of the rules matching an entry's folder and name prefix, in line order."""
    match_exprs = [f"CAST(NULL AS {_RULE_TYPE})"]
    for rule in rules:
        rule_struct = record(
            line_no=f"{rule.line_no}L",
            action=literal(rule.action if rule.action in ACTIONS else "unknown_action"),
            days=f"int({rule.days})",
            by_time=literal(rule.method in ("t", "T")),
            target=literal(rule.target_folder),
        )
        condition = (
            f"folder = {literal(rule.source_folder)}"
            f" AND regexp_instr(file_name, {literal(rule.pattern)}) = 1"
        )
        match_exprs.append(f"IF({condition}, {rule_struct}, NULL)")
    return f"array_compact(array({', '.join(match_exprs)}))"


def evaluate_rules(
    listing_df: DataFrame, rules: Sequence[Row], today: date
) -> DataFrame:
    """Return one row per entry and matching rule; ``outcome`` is null if the entry has not expired.

    Each rule dates an entry by either its modification time or its name. Evaluation stops at the
    first rule that applies an action; after an error, the entry remains eligible for later rules.
    """
    item_date = "IF(rule.by_time, modified_date, name_date)"
    result_struct = record(
        line_no="rule.line_no",
        item_date=item_date,
        outcome=f"""CASE
            WHEN {item_date} IS NULL THEN 'bad_date'
            WHEN datediff({literal(today)}, {item_date}) > rule.days THEN rule.action
        END""",
        target="rule.target",
    )
    first_action = (
        f"array_position(transform(judged, it -> {is_in('it.outcome', ACTIONS)}), true)"
    )
    target_folder = """CASE outcome
        WHEN 'MOVE_FILE' THEN target
        WHEN 'ARCHIVE_FILE' THEN concat(target, '/', replace(string(item_date), '-', ''))
    END"""
    entry_columns = (*ENTRY_KEY, "is_folder", "size_bytes", "modified_at")
    return (
        listing_df.selectExpr(
            *entry_columns, f"{extract_date_digits('file_name')} AS digits"
        )
        .select(
            *entry_columns,
            *aliased_columns(
                name_date=parse_date("digits", separator=""),
                modified_date=utc_date("modified_at"),
            ),
        )
        .selectExpr(
            *entry_columns,
            f"transform({_matching_rules(rules)}, rule -> {result_struct}) AS judged",
        )
        .selectExpr(
            *entry_columns,
            f"inline(slice(judged, 1, coalesce(nullif({first_action}, 0), size(judged))))",
        )
        .selectExpr(
            "line_no",
            *entry_columns,
            "item_date",
            "outcome",
            f"{target_folder} AS target_folder",
        )
    )


def build_action_plan(evaluated_df: DataFrame) -> DataFrame:
    """Return the expired or invalidly dated entries from ``evaluate_rules``, with target paths."""
    return evaluated_df.filter("outcome IS NOT NULL").selectExpr(
        "line_no",
        *ENTRY_KEY,
        "item_date",
        "outcome",
        "concat(target_folder, '/', file_name) AS target_path",
    )


def listing_changes(listing_df: DataFrame, evaluated_df: DataFrame) -> DataFrame:
    """Return the entries that the actions move or delete, with their ``target_folder``.

    Folder actions are recursive: an entry with no action of its own inherits that of its nearest
    actioned ancestor.
    """
    actioned_df = evaluated_df.filter(IS_ACTIONED)
    folder_actions_df = actioned_df.filter("is_folder").select(
        *aliased_columns(
            ancestor="concat(folder, '/', file_name)",
            new_path="concat(target_folder, '/', file_name)",
        )
    )
    ancestors = "transform(split(folder, '/'), (part, i) -> substring_index(folder, '/', i + 1))"
    relocated_path = "concat(new_path, substr(folder, length(ancestor) + 1))"
    affected_folders_df = materialize(
        listing_df.select("folder")
        .distinct()
        .selectExpr("folder", f"explode({ancestors}) AS ancestor")
        .join(folder_actions_df, "ancestor")
        .groupBy("folder")
        .agg(
            *aliased_columns(
                target_folder=f"max_by({relocated_path}, length(ancestor))"
            )
        )
    )
    descendants_df = (
        listing_df.drop("file_text")
        .join(broadcast_if_small(affected_folders_df), "folder")
        .join(actioned_df, list(ENTRY_KEY), "left_anti")
    )
    return descendants_df.unionByName(actioned_df.select(*descendants_df.columns))


def summarise_rules(
    listing_df: DataFrame, rules_df: DataFrame, today: date
) -> DataFrame:
    """Count the matched entries, actions, errors and bytes cleared for each rule."""
    totals = aliased_columns(
        seen="count(1)",
        actioned=f"count_if({IS_ACTIONED})",
        actioned_bytes=f"sum(IF({IS_ACTIONED}, size_bytes, 0))",
        errors=f"count_if({IS_ERROR})",
    )
    rule_totals_df = (
        evaluate_rules(listing_df, get_active_rules(rules_df), today)
        .groupBy("line_no")
        .agg(*totals)
    )
    return (
        rules_df.select("line_no", "rule_state")
        .join(rule_totals_df, "line_no", "left")
        .fillna(0)
    )


def summarise_uncovered_entries(
    listing_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Return the count and total size of entries that match no active rule, per folder."""
    return (
        listing_df.selectExpr(
            "*",
            f"size({_matching_rules(get_active_rules(rules_df))}) = 0 AS is_uncovered",
        )
        .groupBy("folder")
        .agg(
            *aliased_columns(
                entries="count(1)",
                uncovered="count_if(is_uncovered)",
                uncovered_bytes="sum(IF(is_uncovered, size_bytes, 0))",
                oldest_uncovered="min(IF(is_uncovered, modified_at, NULL))",
            )
        )
    )


def find_expired_files(
    listing_df: DataFrame, folder: str, retention_days: int, now: datetime
) -> DataFrame:
    """Recursively find files under ``folder`` that are more than ``retention_days`` whole days old."""
    age_micros = f"unix_micros({literal(now)}) - unix_micros(modified_at)"
    return (
        filter_files_under_folder(listing_df, folder)
        .filter(
            f"modified_at <= {add_minutes(literal(now), -(retention_days + 1) * MINUTES_PER_DAY)}"
        )
        .selectExpr(
            *ENTRY_KEY,
            f"int(({age_micros}) DIV {MINUTES_PER_DAY * MICROS_PER_MINUTE}) AS age_days",
            "size_bytes",
        )
    )


def retention_run_summary(
    spark: SparkSession, location: str, today: date = defaults.TODAY
) -> DataFrame:
    """Summarise the effect that each stored retention rule would have on a run."""
    tables = open_tables(spark, location)
    rules_df = parse_rules(tables.read("retention_rules"))
    return summarise_rules(tables.read("stored_files"), rules_df, today)


def retention_uncovered_files(spark: SparkSession, location: str) -> DataFrame:
    """Summarise the entries that accumulate because no stored retention rule covers them."""
    tables = open_tables(spark, location)
    rules_df = parse_rules(tables.read("retention_rules"))
    return summarise_uncovered_entries(tables.read("stored_files"), rules_df)
