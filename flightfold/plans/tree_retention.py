"""Recursive retention over folder trees, including subtree sizes and target path collisions.

Each rule sees the result of the preceding rules. Its source and target folders are constants, so
an entry's path alone determines its top-level ancestor in the source and the target name it
occupies. Sizes and collisions therefore take two aggregations, regardless of tree depth. Rules
with non-overlapping folders run concurrently, each on its own entries only.

Paths are compared literally, segment by segment: an action on a folder never affects a sibling
that merely shares its name prefix.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from flightfold.defaults import utc
from flightfold.functions.sql import (
    literal,
    create_local_df,
    aliased_columns,
    union_all,
)
from flightfold.operators.joins import broadcast_if_small, lookup
from flightfold.plans.retention import IS_ACTIONED, evaluate_rules
from flightfold.schemas import columns
from flightfold.session import run_concurrently
from flightfold.sources.file_store import ENTRY_KEY, is_below
from flightfold.storage.scratch import materialize, save_to_scratch

_PLAN_SCHEMA = columns("""
    line_no bigint, folder, file_name, item_date date, outcome, target_path, target_taken boolean,
    entries bigint, file_bytes bigint
""")
_ENTRY_COLUMNS = (*ENTRY_KEY, "is_folder", "size_bytes", "modified_at")
_PATH = "concat(folder, '/', file_name)"

# Depth of a moved entry below the rule's target folder, in path segments.
_TARGET_DEPTH = {"MOVE_FILE": 1, "ARCHIVE_FILE": 2}


def merge_store_entries(stored: DataFrame, nested: DataFrame) -> DataFrame:
    """Union both listings, preferring ``stored`` for shared paths, and add ``previous_folder``."""
    listings = {False: stored, True: nested.join(stored, list(ENTRY_KEY), "left_anti")}
    return union_all(
        entries.selectExpr(
            *_ENTRY_COLUMNS, "folder AS previous_folder", f"{is_nested} AS is_nested"
        )
        for is_nested, entries in listings.items()
    )


def _relative_path_segments(folder: str) -> str:
    """Build SQL for an entry's leading path segments relative to ``folder``; null if outside it."""
    return f"IF({is_below(folder)}, split(substr({_PATH}, {len(folder) + 2}), '/', 4), NULL)"


def _aggregate_folder_contents(store: DataFrame, source: str) -> DataFrame:
    """Count descendants and sum their file sizes for each direct child of the source folder."""
    return (
        store.filter(f"startswith(folder, {literal(source + '/')})")
        .groupBy(*aliased_columns(file_name=f"{_relative_path_segments(source)}[0]"))
        .agg(
            *aliased_columns(
                entries_below="count(1)",
                bytes_below="sum(IF(is_folder, 0, size_bytes))",
            )
        )
    )


def _find_occupied_paths(store: DataFrame, rule: Row) -> DataFrame:
    """Return the rule's possible target paths that already have an entry at or below them.

    ``holds_file`` means the path is a file; ``holds_namesake`` means it has a same-named child.
    """
    depth = _TARGET_DEPTH.get(rule.action, 1)
    target = rule.target_folder
    candidate_path = f"concat_ws('/', {literal(target)}, slice(steps, 1, {depth}))"
    return (
        store.filter(f"{rule.action in _TARGET_DEPTH} AND {is_below(target)}")
        .selectExpr("is_folder", f"{_relative_path_segments(target)} AS steps")
        .groupBy(*aliased_columns(wanted_path=candidate_path))
        .agg(
            *aliased_columns(
                holds_file=f"bool_or(size(steps) = {depth} AND NOT is_folder)",
                holds_namesake=f"bool_or(get(steps, {depth}) = get(steps, {depth - 1}))",
            )
        )
    )


def _plan_rule_actions(store: DataFrame, rule: Row, today: date) -> DataFrame:
    """Build the plan rows for one rule, including the ``new_folder`` of each moved entry."""
    is_blocked = f"""CASE outcome
        WHEN 'DELETE_FILE' THEN is_folder
        WHEN 'DELETE_FOLDER' THEN NOT is_folder
        ELSE startswith(concat(wanted_path, '/'), concat({_PATH}, '/'))
            OR IF(holds_file, is_folder, holds_namesake)
    END"""
    new_folder = "IF(NOT holds_file, wanted_path, target_folder)"
    entry_count = "1 + IF(is_folder, coalesce(entries_below, 0), 0)"
    file_bytes = "IF(is_folder, coalesce(bytes_below, 0), size_bytes)"
    return (
        evaluate_rules(store, [rule], today)
        .filter("outcome IS NOT NULL")
        .selectExpr("*", "concat(target_folder, '/', file_name) AS wanted_path")
        .join(
            _aggregate_folder_contents(store, rule.source_folder), "file_name", "left"
        )
        .transform(lookup, _find_occupied_paths(store, rule), ["wanted_path"])
        .withColumn("outcome", expr(f"IF({is_blocked}, 'blocked', outcome)"))
        .selectExpr("*", f"IF({IS_ACTIONED}, {new_folder}, NULL) AS new_folder")
        .select(
            "*",
            *aliased_columns(
                target_path="concat(new_folder, '/', file_name)",
                target_taken="holds_file IS NOT NULL",
                entries=f"IF({IS_ACTIONED}, {entry_count}, 0L)",
                file_bytes=f"IF({IS_ACTIONED}, {file_bytes}, 0L)",
            ),
        )
    )


def _apply_actions(store: DataFrame, actions: DataFrame, source: str) -> DataFrame:
    """Update each entry's folder, setting it to null for deleted or overwritten entries."""
    replaced = actions.filter("holds_file").selectExpr(
        "target_path AS path", "true AS is_replaced"
    )
    actioned = actions.selectExpr(
        "file_name AS top", "is_folder AS takes_along", "new_folder"
    )
    folder_expr = f"""CASE
        WHEN takes_along OR (takes_along IS NOT NULL AND folder = {literal(source)})
            THEN concat(new_folder, substr(folder, {len(source) + 1}))
        WHEN is_replaced IS NULL THEN folder
    END"""
    return (
        store.select(
            "*",
            *aliased_columns(path=_PATH, top=f"{_relative_path_segments(source)}[0]"),
        )
        .transform(lookup, broadcast_if_small(replaced), ["path"])
        .transform(lookup, broadcast_if_small(actioned), ["top"])
        .withColumn("folder", expr(folder_expr))
        .select(*store.columns)
    )


def _with_dated_folders(
    store: DataFrame, moves: DataFrame, target: str, today: date
) -> DataFrame:
    """Add any missing entries for the dated archive folders used by ``moves``."""
    dated_folders = moves.select(
        *aliased_columns(
            folder=literal(target),
            file_name="substring_index(target_folder, '/', -1)",
            is_folder="true",
            size_bytes="0L",
            modified_at=literal(utc(today.year, today.month, today.day)),
            is_nested="true",
        )
    )
    existing = store.filter(f"folder = {literal(target)}").select("file_name")
    return union_all(
        [store, dated_folders.distinct().join(existing, "file_name", "left_anti")]
    )


def _run_rules_sequentially(
    store: DataFrame, rules: Sequence[Row], today: date
) -> tuple[list, DataFrame]:
    plans = []
    for rule in rules:
        rule_plan = save_to_scratch(
            _plan_rule_actions(store, rule, today), actioned=f"count_if({IS_ACTIONED})"
        )
        plans.append(rule_plan.rows.select(*_PLAN_SCHEMA))
        if rule_plan.totals["actioned"]:
            actions = rule_plan.rows.filter(IS_ACTIONED)
            store = materialize(_apply_actions(store, actions, rule.source_folder))
            if rule.action == "ARCHIVE_FILE":
                store = _with_dated_folders(store, actions, rule.target_folder, today)
    return plans, store


def _rule_folders(rules: Sequence[Row]) -> set[str]:
    targets = (rule.target_folder for rule in rules if rule.action in _TARGET_DEPTH)
    return {*(rule.source_folder for rule in rules), *targets}


def _rule_scope_predicate(rules: Sequence[Row]) -> str:
    """Build a SQL predicate matching entries under the rules' source and target folders."""
    return " OR ".join(map(is_below, sorted(_rule_folders(rules)))) or "false"


def _group_overlapping_rules(rules: Sequence[Row]) -> list[list[Row]]:
    """Group rules whose folders are equal or nested within one another."""

    def overlaps(group: Sequence[Row], rule: Row) -> bool:
        pairs = (
            (f"{left}/", f"{right}/")
            for left in _rule_folders(group)
            for right in _rule_folders([rule])
        )
        return any(
            left.startswith(right) or right.startswith(left) for left, right in pairs
        )

    groups = []
    for rule in rules:
        overlapping = [
            member for group in groups if overlaps(group, rule) for member in group
        ]
        groups = [
            *(group for group in groups if not overlaps(group, rule)),
            [*overlapping, rule],
        ]
    return groups


def run_rules(
    store: DataFrame, rules: Sequence[Row], today: date
) -> tuple[DataFrame, DataFrame]:
    """Apply the rules to a ``merge_store_entries`` listing and return the plan and new listing.

    Removed entries have a null folder. The plan has one row per rule and expired or invalidly
    dated entry. ``target_taken`` means an entry already exists at or below a move's target. In
    that case a file overwrites an existing file, and any entry moves into an existing folder.
    The outcome is ``blocked`` if that nested path is also occupied, if a folder would overwrite a
    file or move into itself, or if a delete targets the wrong entry type. Failed actions leave
    the store unchanged.
    """
    results = run_concurrently(
        store.sparkSession,
        *(
            partial(
                _run_rules_sequentially,
                store.filter(_rule_scope_predicate(group)),
                group,
                today,
            )
            for group in _group_overlapping_rules(rules)
        ),
    )
    plans = [
        create_local_df(store.sparkSession, _PLAN_SCHEMA, []),
        *(plan for group_plans, _ in results for plan in group_plans),
    ]
    stores = [
        store.filter(f"NOT ({_rule_scope_predicate(rules)})"),
        *(updated for _, updated in results),
    ]
    return union_all(plans), union_all(stores)


def rule_totals(plan: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's action and error counts, and the total entries and bytes it affected."""
    totals = aliased_columns(
        actioned=f"count_if({IS_ACTIONED})",
        errors=f"count_if(NOT {IS_ACTIONED})",
        entries="sum(entries)",
        file_bytes="sum(file_bytes)",
    )
    per_rule = plan.groupBy("line_no").agg(*totals)
    return (
        rules.select("line_no", "rule_state")
        .join(per_rule, "line_no", "left")
        .fillna(0)
    )
