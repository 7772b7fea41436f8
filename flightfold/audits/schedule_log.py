"""Audit the schedule log for conflicting values, split keys, missed exports and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightfold.feeds import SLOT, STATUS
from flightfold.functions.identifiers import normalise_flight_number
from flightfold.functions.sql import (
    literal,
    aliased_columns,
    all_not_null,
    records,
    union_all,
)
from flightfold.functions.times import minutes_between, add_minutes
from flightfold.operators.fold import last_non_null
from flightfold.operators.joins import (
    broadcast_if_small,
    splittable_join,
    with_group_aggregates,
)
from flightfold.operators.ordered import Ordered, asof_join, preceding
from flightfold.plans.voyages import (
    fold_voyages,
    filter_keyed_rows,
    voyage_states,
    with_exportable,
)
from flightfold.schemas import SCHEDULE
from flightfold.sources.codes import CodeLists
from flightfold.storage.scratch import materialize
from flightfold.storage.tables import Snapshot
from flightfold.storage.warehouse import open_tables, read_table

TIE_CONFLICT_FIELDS = (
    "airline_icao",
    "operating_flightnumber",
    "std",
    "sta",
    "etd",
    "atd",
    "ata",
    "aircraft_iata",
    "flight_type",
)
HOT_KEY_COLUMNS = ("voyageid", "flight_transid", "airline_iata", "origin_iata")

IS_SLOT_FEED = f"feed = '{SLOT.code}'"
IS_STATUS_FEED = f"feed = '{STATUS.code}'"


def _value_counts(
    df: DataFrame, id_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return ``is_null`` and ``count`` per ``id_columns``, ``field_name`` and distinct value.

    String and numeric columns are unpivoted separately to avoid casting values to strings.
    """
    numeric_conversions = {"timestamp": "unix_micros({})", "date": "unix_date({})"}
    string_exprs = {name: name for name in fields if SCHEDULE[name] == "string"}
    numeric_exprs = {
        name: numeric_conversions.get(SCHEDULE[name], "{}").format(name)
        for name in fields
        if name not in string_exprs
    }
    return union_all(
        df.select(*id_columns, *aliased_columns(**value_exprs))
        .unpivot(list(id_columns), list(value_exprs), "field_name", "value")
        .groupBy(*id_columns, "field_name", "value")
        .count()
        .selectExpr(*id_columns, "field_name", "value IS NULL AS is_null", "count")
        for value_exprs in (string_exprs, numeric_exprs)
        if value_exprs
    )


def find_tie_conflicts(
    log: DataFrame, fields: Sequence[str] = TIE_CONFLICT_FIELDS
) -> DataFrame:
    """Find fields that conflict for the same voyage and update time, where load order breaks the tie.

    Conflicts are rare, so a cheap first pass finds them and only their rows are counted exactly.
    """
    group_keys = ["voyageid", "lastupdated"]
    conflict_condition = " OR ".join(f"min({name}) != max({name})" for name in fields)
    conflicting_groups = materialize(
        filter_keyed_rows(log)
        .groupBy(*group_keys)
        .agg(*aliased_columns(disputed=conflict_condition))
        .filter("disputed")
    )
    tied_rows = log.select(*group_keys, *fields).join(
        broadcast_if_small(conflicting_groups), group_keys, "left_semi"
    )
    conflicts = (
        _value_counts(tied_rows, group_keys, fields)
        .filter("NOT is_null")
        .groupBy(*group_keys, "field_name")
        .agg(*aliased_columns(value_count="count(1)"))
        .filter("value_count > 1")
    )
    update_time_entries = ", ".join(
        f"'{name}', max(IF({name} IS NULL, NULL, lastupdated))" for name in fields
    )
    field_update_times = (
        filter_keyed_rows(log)
        .groupBy("voyageid")
        .agg(*aliased_columns(last_set=f"map({update_time_entries})"))
    )
    return splittable_join(conflicts, field_update_times, ["voyageid"]).selectExpr(
        *conflicts.columns, "lastupdated = last_set[field_name] AS decisive"
    )


def find_split_keys(states: DataFrame) -> DataFrame:
    """Find voyages that differ only in flight number padding and map each to a canonical id."""
    flight_keys = [
        "origin_iata",
        "destination_iata",
        "flight_date",
        "arr_dep",
        "airline",
        "number",
    ]
    normalised = states.select(
        "*",
        *aliased_columns(
            airline="coalesce(airline_iata, airline_icao)",
            number=normalise_flight_number("flightnumber"),
        ),
    )
    grouped = with_group_aggregates(
        materialize(normalised.select("voyageid", *flight_keys).dropna()),
        flight_keys,
        spread_by="voyageid",
        canonical_id="min(voyageid)",
        key_count="count(1)",
    )
    return grouped.filter("key_count > 1").select(
        "voyageid", "canonical_id", "key_count"
    )


def compute_feed_agreement(log: DataFrame, tolerance_minutes: int = 15) -> DataFrame:
    """Count voyages by feed coverage, and mismatches between the feeds, per airport and day."""
    per_feed_exprs = {
        f"{feed}_{name}": last_non_null(name, where=feed_condition)
        for feed, feed_condition in (("slot", IS_SLOT_FEED), ("status", IS_STATUS_FEED))
        for name in ("std", "sta", "aircraft_iata")
    }
    minutes_diff_expr = minutes_between(
        "IF(arr_dep = 'D', slot_std, slot_sta)",
        "IF(arr_dep = 'D', status_std, status_sta)",
    )
    return (
        fold_voyages(
            log,
            ["airport_iata", "flight_date", "arr_dep"],
            has_slot=f"bool_or({IS_SLOT_FEED})",
            has_status=f"bool_or({IS_STATUS_FEED})",
            **per_feed_exprs,
        )
        .filter(all_not_null("airport_iata", "flight_date"))
        .groupBy("airport_iata", "flight_date")
        .agg(
            *aliased_columns(
                slot_only="count_if(has_slot AND NOT has_status)",
                status_only="count_if(has_status AND NOT has_slot)",
                in_both="count_if(has_slot AND has_status)",
                time_differs=f"count_if(abs({minutes_diff_expr}) > {tolerance_minutes})",
                aircraft_differs="count_if(slot_aircraft_iata != status_aircraft_iata)",
            )
        )
    )


def _find_recorded_misses(flights: DataFrame, export_runs: DataFrame) -> DataFrame:
    """Return flights whose first export after ``loaded_at`` was watermark-only, with its watermark."""
    loads = flights.withColumnRenamed("loaded_at", "time")
    return (
        asof_join(loads, export_runs.withColumnRenamed("run_at", "time"), [], "time")
        .filter("following.by_mark_alone")
        .selectExpr(
            "flight_id",
            "sent_at",
            "following.from_mark AS export_mark",
            "true AS proven",
        )
    )


def _infer_misses(
    flights: DataFrame, merges: DataFrame, load_lag_minutes: int
) -> DataFrame:
    """Match flights without a recorded load time to the last merge before their estimated one."""
    lagged_time_expr = add_minutes("sent_at", load_lag_minutes)
    loads = (
        Ordered.of(flights, [], ["flight_id"])
        .add(loaded_after=preceding("max", "sent_at"))
        .rows.selectExpr("*", f"greatest(loaded_after, {lagged_time_expr}) AS time")
    )
    return asof_join(loads, merges, [], "time", both_ways=True).selectExpr(
        "flight_id",
        "sent_at",
        "previous.time AS export_mark",
        "(loaded_after > previous.time) IS TRUE AS proven",
    )


def find_missed_changes(
    tables: Snapshot, load_lag_minutes: int = STATUS.warning_minutes
) -> DataFrame:
    """Find status changes logged after the export watermark had passed their send time.

    An export that filters only on the watermark skips these changes. If ``flight_loads`` has a
    flight's load time, ``export_runs`` is conclusive: a miss is ``proven``, and a flight loaded on
    time is not reported. The jobs maintain both tables, and older runs can be backfilled.

    For a flight without a load time, each merge is treated as an export that advanced the watermark
    to the merge time. Flight ids increase with load order, so the miss is proven if a smaller id
    was sent after the merge. Otherwise it is only suspected, if the flight was sent less than
    ``load_lag_minutes`` before the merge.
    A miss is ``recovered`` if a later change to the voyage caused its full state to be exported.
    """
    log = tables.read("schedule_log")
    status_rows = log.filter(f"{IS_STATUS_FEED} AND flight_id IS NOT NULL")
    flights = materialize(
        union_all(
            [
                status_rows.select("flight_id", "lastupdated"),
                tables.read("flight_loads"),
            ]
        )
        .groupBy("flight_id")
        .agg(*aliased_columns(sent_at="max(lastupdated)", loaded_at="max(loaded_at)"))
    )
    changes = with_exportable(filter_keyed_rows(log), CodeLists.read(tables)).filter(
        "exportable"
    )
    merges = changes.filter(IS_SLOT_FEED).selectExpr("lastupdated AS time")
    candidates = [
        _find_recorded_misses(
            flights.filter("loaded_at IS NOT NULL"), tables.read("export_runs")
        ),
        _infer_misses(flights.filter("loaded_at IS NULL"), merges, load_lag_minutes),
    ]
    late_flights = materialize(union_all(candidates).filter("sent_at <= export_mark"))
    last_changes = changes.groupBy("voyageid").agg(
        *aliased_columns(last_change="max(lastupdated)")
    )
    misses = (
        changes.filter(IS_STATUS_FEED)
        .groupBy("voyageid", "flight_id")
        .agg(*aliased_columns(missed_rows="count(1)"))
        .transform(splittable_join, broadcast_if_small(late_flights), ["flight_id"])
        .select("voyageid", *late_flights.columns, "missed_rows")
    )
    return splittable_join(misses, last_changes, ["voyageid"]).selectExpr(
        *misses.columns, "last_change > export_mark AS recovered"
    )


def profile_columns(log: DataFrame) -> DataFrame:
    """Compute the row count, null count and exact distinct count per feed and column."""
    fields = [name for name in SCHEDULE if name != "feed"]
    return (
        _value_counts(log, ["feed"], fields)
        .groupBy("feed", *aliased_columns(column_name="field_name"))
        .agg(
            *aliased_columns(
                row_count="sum(count)",
                null_count="sum(IF(is_null, count, 0))",
                distinct_count="count_if(NOT is_null)",
            )
        )
    )


def find_frequent_keys(
    log: DataFrame, keys: Sequence[str] = HOT_KEY_COLUMNS, inverse_support: int = 100
) -> DataFrame:
    """Return the values of each key column that occur in at least ``1 / inverse_support`` of rows.

    A fixed-size sketch yields at most ``2 * inverse_support`` candidates per column, with no false
    negatives. A second scan counts only those, so the many rare values are never shuffled.
    """
    sketches = (dict(key_name=literal(key), found=f"{key}_freqItems") for key in keys)
    candidates = (
        log.freqItems(list(keys), support=1 / (2 * inverse_support))
        .selectExpr(f"inline({records(sketches)})")
        .selectExpr("key_name", "explode(found) AS value")
        .selectExpr("*", "value AS key_value")
    )
    key_values = (dict(key_name=literal(key), value=key) for key in keys)
    return (
        log.selectExpr(f"inline({records(key_values)})")
        .join(candidates.hint("broadcast"), ["key_name", "value"], "left")
        .groupBy("key_name", "key_value")
        .agg(*aliased_columns(estimated_rows="count(1)"))
        .selectExpr("*", "sum(estimated_rows) OVER (PARTITION BY key_name) AS all_rows")
        .filter(
            f"key_value IS NOT NULL AND estimated_rows * {inverse_support} >= all_rows"
        )
        .drop("all_rows")
    )


def fold_tie_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Report conflicts at the same voyage and update time, and whether they affect the latest state."""
    return find_tie_conflicts(read_table(spark, location, "schedule_log"))


def split_voyage_keys(spark: SparkSession, location: str) -> DataFrame:
    """Report flights exported under multiple keys because the feeds pad flight numbers differently."""
    return find_split_keys(voyage_states(spark, location))


def feed_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Report voyage overlap and agreement between the slot and status feeds."""
    return compute_feed_agreement(read_table(spark, location, "schedule_log"))


def missed_export_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report status changes that past exports missed because send and merge times share a watermark."""
    return find_missed_changes(open_tables(spark, location))


def schedule_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the completeness and cardinality of the schedule log's columns for each feed."""
    return profile_columns(read_table(spark, location, "schedule_log"))


def noisy_feed_keys(spark: SparkSession, location: str) -> DataFrame:
    """Report voyages, transactions, airlines and origins that account for at least 1% of log rows."""
    return find_frequent_keys(read_table(spark, location, "schedule_log"))
