"""Voyage history: point-in-time states, field changes, versions and log compaction."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightfold import defaults
from flightfold.functions.sql import literal, aliased_columns, records
from flightfold.functions.times import utc_text
from flightfold.operators.fold import POSITION_COLUMN, plain_fold, with_position
from flightfold.operators.grouping import aggregate_by_key
from flightfold.operators.ordered import Ordered, after, preceding
from flightfold.plans.voyages import (
    LOG_ORDER,
    STATE_COLUMNS,
    fold_voyages,
    filter_keyed_rows,
    rows_after_watermark,
    read_voyage_rows,
    with_exportable,
)
from flightfold.schemas import SCHEDULE, VOYAGE_FACTS
from flightfold.sources.codes import CodeLists
from flightfold.storage.tables import Snapshot
from flightfold.storage.warehouse import open_tables, read_table

TRACKED_FIELDS = (
    "std",
    "sta",
    "etd",
    "atd",
    "ata",
    "aircraft_iata",
    "origin_status",
    "destination_status",
)
PLAN_FIELDS = ("std", "sta", "aircraft_iata", "flight_type", "operating_flightnumber")


def states_as_of(log_df: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    """Return each voyage's state as of each timestamp, using the rows known at that time.

    The log is aggregated once, by voyage and period between consecutive timestamps. Only those few
    rows per voyage are then forward-filled to later timestamps.
    """
    cutoffs = [literal(as_of) for as_of in sorted(set(as_of_times))]
    period_cases = " ".join(
        f"WHEN lastupdated <= {cutoff} THEN {index}"
        for index, cutoff in enumerate(cutoffs)
    )
    history_df = log_df.filter(f"lastupdated <= {cutoffs[-1]}").selectExpr(
        "*", f"CASE {period_cases} END AS period"
    )
    window = "OVER (PARTITION BY voyageid ORDER BY period)"
    forward_fill_exprs = {
        name: f"last({name}, true) {window}" for name in STATE_COLUMNS
    }
    periods_valid = f"lead(period, 1, {len(cutoffs)}) {window} - period"
    valid_at = f"slice(array({', '.join(cutoffs)}), period + 1, periods_valid)"
    return (
        fold_voyages(history_df, per=["period"])
        .select(
            "voyageid",
            "period",
            *aliased_columns(periods_valid=periods_valid, **forward_fill_exprs),
        )
        .selectExpr(f"explode({valid_at}) AS as_of", *SCHEDULE)
    )


def _updates_with_previous_values(log_df: DataFrame, fields: Sequence[str]) -> Ordered:
    """Return the values set per voyage and update time, with previous values in ``old_<field>``."""
    updates_df = fold_voyages(log_df, fields, per=["lastupdated"])
    previous_values = {
        f"old_{name}": preceding("nearest", name) for name in ["lastupdated", *fields]
    }
    return Ordered.of(updates_df, ["voyageid"], ["lastupdated"]).add(**previous_values)


def field_changes(
    log_df: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per voyage, time and changed field, with old and new values as strings."""

    def build_change_record(name: str) -> dict[str, str]:
        to_string = utc_text if SCHEDULE[name] == "timestamp" else "string({})".format
        return dict(
            field_name=literal(name),
            old_value=to_string(f"old_{name}"),
            new_value=f"IF({name} <=> old_{name}, NULL, {to_string(name)})",
        )

    changes_expr = f"inline({records(map(build_change_record, fields))})"
    return (
        _updates_with_previous_values(log_df, fields)
        .rows.selectExpr("voyageid", "lastupdated AS changed_at", changes_expr)
        .filter("new_value IS NOT NULL")
    )


def plan_versions(log_df: DataFrame, fields: Sequence[str] = PLAN_FIELDS) -> DataFrame:
    """Build an SCD Type 2 history: one row per voyage and period with unchanged ``fields``."""
    has_changed = " OR ".join(
        f"NOT (coalesce({name}, old_{name}) <=> old_{name})" for name in fields
    )
    versions = (
        _updates_with_previous_values(log_df, fields)
        .then(lambda df: df.filter(f"old_lastupdated IS NULL OR {has_changed}"))
        .add(earlier=preceding("sum", "1L"), valid_to=after("nearest", "lastupdated"))
    )
    return versions.rows.selectExpr(
        "voyageid",
        "earlier + 1 AS version_no",
        "lastupdated AS valid_from",
        "valid_to",
        *(f"coalesce({name}, old_{name}) AS {name}" for name in fields),
    )


def delta_since(tables: Snapshot, watermark: datetime) -> DataFrame:
    """Return the change kind and changed fields for each voyage updated after the watermark.

    ``withheld`` is true if all of its new rows have excluded service types, so it is not exported.
    """
    compared_fields = sorted(name for name in VOYAGE_FACTS if name != "lastupdated")
    updated_ids_df = (
        rows_after_watermark(tables.read("schedule_log"), watermark)
        .select("voyageid")
        .distinct()
    )
    log_df = with_exportable(
        read_voyage_rows(tables, updated_ids_df), CodeLists.read(tables)
    ).selectExpr("*", f"lastupdated > {literal(watermark)} AS is_new")
    state_struct = f"struct(exportable, {', '.join(compared_fields)})"
    changed_fields = ", ".join(
        f"IF(coalesce(new.{name}, old.{name}) <=> old.{name}, NULL, '{name}')"
        for name in compared_fields
    )
    change_kind = "CASE WHEN old IS NULL THEN 'new' WHEN differing = '' THEN 'same' ELSE 'changed' END"
    return (
        fold_voyages(
            log_df, compared_fields, per=["is_new"], exportable="bool_or(exportable)"
        )
        .groupBy("voyageid")
        .agg(
            *aliased_columns(
                old=f"first({state_struct}) FILTER (WHERE NOT is_new)",
                new=f"first({state_struct}) FILTER (WHERE is_new)",
            )
        )
        .selectExpr(
            "*", f"IF(old IS NULL, '', concat_ws(',', {changed_fields})) AS differing"
        )
        .select(
            "voyageid",
            *aliased_columns(
                change_kind=change_kind,
                changed_fields="differing",
                withheld="NOT new.exportable",
            ),
        )
    )


def old_and_new_states(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each voyage's ``old`` and ``new`` state from rows flagged ``in_old`` and ``in_new``.

    A state is a struct of the fields and the ``log_rows`` count, or null if that side has no rows.
    """
    sides_expr = (
        "array_compact(array(IF(in_old, 'old', NULL), IF(in_new, 'new', NULL)))"
    )
    state_struct = f"struct(log_rows, {', '.join(fields)})"
    pivot_exprs = {
        side: f"first({state_struct}) FILTER (WHERE side = '{side}')"
        for side in ("old", "new")
    }

    def aggregate_states(subset_df: DataFrame) -> DataFrame:
        exploded_df = subset_df.selectExpr("*", f"explode({sides_expr}) AS side")
        states_df = plain_fold(
            exploded_df, ["voyageid", "side"], LOG_ORDER, fields, log_rows="count(1)"
        )
        return states_df.groupBy("voyageid").agg(*aliased_columns(**pivot_exprs))

    return aggregate_by_key(filter_keyed_rows(df), ["voyageid"], aggregate_states)


def matching_field_names(condition: str, fields: Iterable[str]) -> str:
    """Build SQL for the sorted, comma-separated field names that meet a condition on ``{field}``."""
    name_exprs = (
        f"IF({condition.format(field=name)}, '{name}', NULL)" for name in sorted(fields)
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def compacted(log_df: DataFrame) -> DataFrame:
    """Return the distinct rows that hold their voyage's latest non-null value for any column.

    Rows are first reduced to the last position per bitmask of non-null columns. A voyage has few
    distinct bitmasks regardless of its row count, and only those are compared with each other.
    """
    non_null_mask = " | ".join(
        f"IF({name} IS NULL, 0L, {1 << bit}L)" for bit, name in enumerate(SCHEDULE)
    )
    df = with_position(filter_keyed_rows(log_df), LOG_ORDER).selectExpr(
        "*", f"{non_null_mask} AS filled"
    )
    newest_first = f"PARTITION BY voyageid ORDER BY {POSITION_COLUMN} DESC"
    cumulative_mask = f"bit_or(filled) OVER ({newest_first} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # Rows tied on position must not supersede each other, so all use the first row's cumulative mask.
    superseded_mask = f"min(coalesce(filled_so_far, 0)) OVER (PARTITION BY voyageid, {POSITION_COLUMN})"
    retained_keys_df = (
        df.groupBy("voyageid", "filled")
        .agg(F.max(POSITION_COLUMN).alias(POSITION_COLUMN))
        .selectExpr("*", f"{cumulative_mask} AS filled_so_far")
        .selectExpr("*", f"{superseded_mask} AS filled_later")
        .filter("filled & ~filled_later != 0")
    )
    retained_df = df.join(
        retained_keys_df, ["voyageid", "filled", POSITION_COLUMN], "left_semi"
    )
    return retained_df.select(*SCHEDULE).distinct()


def voyage_state_as_of(
    spark: SparkSession,
    location: str,
    as_of_times: Sequence[datetime] = defaults.AS_OF_TIMES,
) -> DataFrame:
    """Return point-in-time voyage states, for auditing past exports."""
    return states_as_of(read_table(spark, location, "schedule_log"), as_of_times)


def voyage_field_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the schedule log as a field-level change feed with timestamps and old and new values."""
    return field_changes(read_table(spark, location, "schedule_log"))


def export_delta(
    spark: SparkSession, location: str, watermark: datetime = defaults.EXPORT_WATERMARK
) -> DataFrame:
    """Preview the changes that the next export would deliver to the consumer."""
    return delta_since(open_tables(spark, location), watermark)
