"""Applies the retention rules to the file store."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flightfold import defaults
from flightfold.feeds import STATUS
from flightfold.functions.sql import aliased_columns, union_all
from flightfold.plans import tree_retention
from flightfold.plans.retention import (
    IS_ACTIONED,
    IS_ERROR,
    build_action_plan,
    get_active_rules,
    find_expired_files,
    listing_changes,
    evaluate_rules,
)
from flightfold.schemas import ENTRIES
from flightfold.session import run_concurrently
from flightfold.sources.file_store import ENTRY_KEY, list_directory, move_entries
from flightfold.sources.retention_rules import parse_rules, read_rule_file
from flightfold.storage.scratch import WriteResult, save_to_scratch
from flightfold.storage.tables import Snapshot, Transaction
from flightfold.storage.warehouse import Warehouse, trial_warehouse

log = logging.getLogger(__name__)

ARCHIVE_RETENTION_DAYS = 90


class RetentionError(RuntimeError):
    """Raised in strict mode for a malformed rule, unknown or blocked action, or undated entry."""


@dataclass(frozen=True)
class RetentionResult:
    plan: DataFrame
    errors: DataFrame
    actioned: int
    error_count: int


@dataclass(frozen=True)
class TreeRetentionResult(RetentionResult):
    """A ``RetentionResult`` with per-rule totals and the full ``listing`` after all actions."""

    per_rule: DataFrame
    listing: DataFrame


def _apply_file_changes(tables: Transaction, changes: DataFrame) -> None:
    """Apply moves and deletes to the listing and cascade them to the archived file contents."""
    move_entries(tables, changes)
    if tables.has("archived_files"):
        actions = changes.selectExpr(*ENTRY_KEY, "target_folder", "true AS doomed")
        archived_files = tables.read("archived_files")
        moved = archived_files.join(
            actions.filter("target_folder IS NOT NULL"), list(ENTRY_KEY)
        )
        tables.delete(
            "archived_files",
            lambda df: df.join(actions, list(ENTRY_KEY), "left"),
            ENTRY_KEY,
        )
        relocated = moved.drop("folder").withColumnRenamed("target_folder", "folder")
        tables.append("archived_files", relocated.select(*archived_files.columns))


def _read_rules(tables: Snapshot, rule_file: str | None, delimiter: str) -> DataFrame:
    lines = (
        read_rule_file(tables.spark, rule_file)
        if rule_file
        else tables.read("retention_rules")
    )
    return parse_rules(lines, delimiter)


def _store_errors(
    tables: Transaction, rules: DataFrame, failed: DataFrame, strict: bool
) -> WriteResult:
    malformed = rules.filter("rule_state = 'malformed'").selectExpr(
        "line_no", "rule_state AS error"
    )
    error_rows = union_all(
        [failed.selectExpr("line_no", "outcome AS error", *ENTRY_KEY), malformed]
    )
    errors = tables.overwrite("retention_errors", error_rows)
    if errors.count and strict:
        first_error = errors.rows.orderBy("line_no", "file_name").first()
        raise RetentionError(
            f"{errors.count} retention errors, the first: {first_error.asDict()}"
        )
    if errors.count:
        log.error("%d retention errors; see the table retention_errors", errors.count)
    return errors


def apply_retention(
    warehouse: Warehouse,
    today: date,
    rule_file: str | None = None,
    delimiter: str = "|",
    dry_run: bool = False,
    strict: bool = False,
) -> RetentionResult:
    """Write the action plan and its errors, then execute the plan unless ``dry_run`` is set.

    Rules are read from ``rule_file`` if given, otherwise from the ``retention_rules`` table. In
    ``strict`` mode any error raises ``RetentionError`` and nothing is committed.
    """
    spark = warehouse.spark
    with warehouse.transaction("retention") as tables:
        rules = _read_rules(tables, rule_file, delimiter)
        listing = tables.read("stored_files")
        decisions = save_to_scratch(
            evaluate_rules(listing, get_active_rules(rules), today).filter(
                "outcome IS NOT NULL"
            ),
            actioned=f"count_if({IS_ACTIONED})",
        )
        plan, errors = run_concurrently(
            spark,
            lambda: tables.overwrite(
                "retention_plan", build_action_plan(decisions.rows)
            ),
            lambda: _store_errors(
                tables, rules, decisions.rows.filter(IS_ERROR), strict
            ),
        )
        if not dry_run:
            _apply_file_changes(tables, listing_changes(listing, decisions.rows))
    log.info(
        "%d entries %s",
        decisions.totals["actioned"],
        "are due" if dry_run else "actioned",
    )
    return RetentionResult(
        plan.rows, errors.rows, decisions.totals["actioned"], errors.count
    )


def _store_tree_changes(tables: Transaction, updated_entries: DataFrame) -> None:
    """Write each changed entry back to its source table.

    Moving or deleting a ``stored_files`` entry also deletes the one it shadowed in ``nested_files``.
    """
    changes = updated_entries.filter("NOT (folder <=> previous_folder)").select(
        *(name for name in ENTRIES if name != "folder"),
        *aliased_columns(
            folder="previous_folder", target_folder="folder", is_nested="is_nested"
        ),
    )
    nested_changes = changes.withColumn(
        "target_folder", expr("IF(is_nested, target_folder, NULL)")
    )
    run_concurrently(
        tables.spark,
        lambda: _apply_file_changes(tables, changes.filter("NOT is_nested")),
        lambda: move_entries(tables, nested_changes, "nested_files"),
    )


def apply_tree_retention(
    warehouse: Warehouse,
    today: date,
    rule_file: str | None = None,
    delimiter: str = "|",
    dry_run: bool = False,
    strict: bool = False,
    root: str | None = None,
) -> TreeRetentionResult:
    """Like ``apply_retention``, but recursive, with each rule applied to the previous one's result.

    The input is ``stored_files`` plus any additional paths in ``nested_files``. If ``root`` is given,
    its filesystem listing replaces ``nested_files``. The plan is written to ``tree_retention_plan``,
    and both listings are updated unless ``dry_run`` is set. No physical file is moved or deleted.
    """
    spark = warehouse.spark
    with warehouse.transaction("retention") as tables:
        rules = _read_rules(tables, rule_file, delimiter)
        nested_files = (
            list_directory(spark, root) if root else tables.read("nested_files")
        )
        entries = tree_retention.merge_store_entries(
            tables.read("stored_files"), nested_files
        )
        decisions, updated_entries = tree_retention.run_rules(
            entries, get_active_rules(rules), today
        )
        totals = tree_retention.rule_totals(decisions, rules)
        plan, errors, per_rule = run_concurrently(
            spark,
            lambda: tables.overwrite("tree_retention_plan", decisions),
            lambda: _store_errors(
                tables, rules, decisions.filter(f"NOT {IS_ACTIONED}"), strict
            ),
            lambda: tables.overwrite(
                "tree_retention_totals", totals, actioned="sum(actioned)"
            ),
        )
        if root and not dry_run:
            tables.overwrite("nested_files", nested_files.select(*ENTRIES))
        if not dry_run:
            _store_tree_changes(tables, updated_entries)
    actioned = per_rule.totals["actioned"] or 0
    log.info("%d entries %s", actioned, "are due" if dry_run else "actioned")
    listing = updated_entries.filter("folder IS NOT NULL").drop("is_nested")
    return TreeRetentionResult(
        plan.rows, errors.rows, actioned, errors.count, per_rule.rows, listing
    )


def list_aged_files(
    warehouse: Warehouse,
    now: datetime,
    folder: str = STATUS.archive,
    days: int = ARCHIVE_RETENTION_DAYS,
) -> DataFrame:
    """List the expired files in a folder and its subfolders, and write them to ``files_to_delete``."""
    with warehouse.transaction("files_to_delete") as tables:
        expired_files = find_expired_files(
            tables.read("stored_files"), folder, days, now
        )
        result = tables.overwrite(
            "files_to_delete", expired_files, size="sum(size_bytes)"
        )
    log.info("%d files to delete, %d bytes", result.count, result.totals["size"] or 0)
    return result.rows


def file_retention(
    spark: SparkSession, location: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the entries that the stored rules delete, move, archive or fail on."""
    return apply_retention(trial_warehouse(spark, location), today).plan


def archive_age_sweep(
    spark: SparkSession, location: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Return the archived status files, in all subfolders, that are more than 90 days old."""
    return list_aged_files(trial_warehouse(spark, location), now)


def retention_errors(
    spark: SparkSession, location: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the errors that fail a strict run: malformed rules, unknown actions, undated entries."""
    return apply_retention(trial_warehouse(spark, location), today, dry_run=True).errors


def retained_files(
    spark: SparkSession, location: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the file store listing after a retention run, including dated archive folders."""
    warehouse = trial_warehouse(spark, location)
    apply_retention(warehouse, today)
    return warehouse.read("stored_files").drop("file_text")


def folder_tree_retention(
    spark: SparkSession, location: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the recursive plan: the contents each action affects and any moves with name conflicts."""
    return apply_tree_retention(
        trial_warehouse(spark, location), today, dry_run=True
    ).plan


def retained_tree_listing(
    spark: SparkSession, location: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return every entry in the store after a recursive retention run, with its previous folder."""
    return apply_tree_retention(trial_warehouse(spark, location), today).listing
