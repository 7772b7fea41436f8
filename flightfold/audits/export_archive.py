"""Reconstructs the consumer's state from archived exports and identifies voyages to resend."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from flightfold.functions.sql import (
    literal,
    create_local_df,
    aliased_columns,
    union_all,
)
from flightfold.functions.times import utc_date
from flightfold.operators.joins import broadcast_if_small, splittable_join
from flightfold.plans.history import matching_field_names
from flightfold.plans.voyages import to_export_rows, fold_voyages, with_exportable
from flightfold.schemas import VOYAGE_FACTS, columns
from flightfold.session import run_concurrently
from flightfold.sources.codes import CodeLists
from flightfold.sources.export_files import list_exports, read_export_rows
from flightfold.storage.real_files import listed_folder
from flightfold.storage.scratch import materialize, save_to_scratch
from flightfold.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_ARCHIVED_EXPORT_COLUMNS = (
    columns("export_name, unreadable, voyage_guid") | VOYAGE_FACTS
)


@dataclass(frozen=True)
class ReconciliationResult:
    """Result of an archive reconciliation. Pass ``resend_dates`` to a backdated export."""

    findings: DataFrame
    problems: DataFrame
    resend_dates: list[date]


def get_latest_exported_voyages(sent_rows: DataFrame) -> DataFrame:
    """Return each voyage's latest exported record and the number of exports containing it."""
    latest_record = f"max(struct(sent_at, export_name, {', '.join(VOYAGE_FACTS)}))"
    return (
        sent_rows.groupBy("voyage_guid")
        .agg(
            *aliased_columns(
                times_sent="bigint(size(collect_set(export_name)))",
                latest=latest_record,
            )
        )
        .select("voyage_guid", "times_sent", "latest.*")
    )


def compare_with_exported(voyages: DataFrame, latest_exported: DataFrame) -> DataFrame:
    """Compare current and exported voyages using a full outer join on GUID.

    ``held`` is the exported record and ``differing`` lists the mismatched fields. Nulls and empty
    strings compare as equal because exports serialise them identically.
    """
    exported_struct = (
        f"struct({', '.join(latest_exported.drop('voyage_guid').columns)}) AS held"
    )
    nullif_exprs = {
        name: f"nullif({name}, '')"
        for name, dtype in VOYAGE_FACTS.items()
        if dtype == "string"
    }
    differing_fields = matching_field_names(
        "NOT ({field} <=> held.{field})", VOYAGE_FACTS
    )
    return (
        voyages.withColumns(dict(zip(nullif_exprs, aliased_columns(**nullif_exprs))))
        .join(
            latest_exported.selectExpr("voyage_guid", exported_struct),
            "voyage_guid",
            "full",
        )
        .selectExpr("*", f"IF(held IS NULL, NULL, {differing_fields}) AS differing")
        .select(
            "voyageid", "voyage_guid", "exportable", "lastupdated", "held", "differing"
        )
    )


def _classify_export_status(comparison: DataFrame) -> DataFrame:
    """Classify each exportable voyage as ``missing``, ``stale`` or ``current`` at the consumer."""
    return comparison.filter("exportable").select(
        "voyageid",
        "voyage_guid",
        *aliased_columns(
            times_sent="coalesce(held.times_sent, 0)",
            export_date=utc_date("held.sent_at"),
            finding="IF(differing IS NULL, 'missing', IF(differing = '', 'current', 'stale'))",
            stale_fields="coalesce(differing, '')",
            resend_date=f"IF(differing = '', NULL, {utc_date('lastupdated')})",
        ),
    )


def _find_archive_problems(
    exports: DataFrame, sent_rows: DataFrame, unknown_voyages: DataFrame
) -> DataFrame:
    """Return exports without a trigger, unreadable lines and GUIDs missing from the log."""
    problem_sources = {
        "no trigger": (exports.filter("sent_at IS NULL"), "string(NULL)"),
        "unreadable line": (sent_rows.filter("unreadable IS NOT NULL"), "unreadable"),
        "unknown voyage": (unknown_voyages, "voyage_guid"),
    }
    return union_all(
        df.select(
            *aliased_columns(
                problem=literal(problem), export_name="export_name", detail=detail
            )
        )
        for problem, (df, detail) in problem_sources.items()
    )


def reconcile_archive(warehouse: Warehouse, archive_dir: str) -> ReconciliationResult:
    """Reconcile the exports in ``archive_dir`` against the exportable voyages.

    Writes ``consumer_voyages``, ``archive_findings``, ``archive_problems`` and ``dates_to_resend``.
    """
    spark = warehouse.spark
    with warehouse.transaction("archive reconciliation") as tables:
        with listed_folder(spark, archive_dir) as entries:
            exports = save_to_scratch(list_exports(entries))
        empty_df = create_local_df(spark, _ARCHIVED_EXPORT_COLUMNS, [])
        export_rows = (
            read_export_rows(spark, archive_dir) if exports.count else empty_df
        )
        triggered_exports = broadcast_if_small(
            exports.rows.filter("sent_at IS NOT NULL")
        )
        schedule_log = with_exportable(
            tables.read("schedule_log"), CodeLists.read(tables)
        )
        states = fold_voyages(
            schedule_log, VOYAGE_FACTS, exportable="bool_or(exportable)"
        )
        voyages = to_export_rows(states, "voyageid", "exportable")
        sent_rows = materialize(
            splittable_join(export_rows, triggered_exports, ["export_name"])
        )
        # The comparison reuses the aggregation's partitioning and feeds all three tables.
        latest_exported = get_latest_exported_voyages(
            sent_rows.filter("unreadable IS NULL")
        )
        comparison = materialize(compare_with_exported(voyages, latest_exported))
        consumer_voyages = comparison.filter("held IS NOT NULL").select(
            "voyageid", "voyage_guid", "held.*"
        )
        archive_problems = _find_archive_problems(
            exports.rows, sent_rows, consumer_voyages.filter("voyageid IS NULL")
        )
        archive_findings = _classify_export_status(comparison)
        findings, problems, _ = run_concurrently(
            spark,
            lambda: tables.overwrite(
                "archive_findings", archive_findings, dates="collect_set(resend_date)"
            ),
            lambda: tables.overwrite("archive_problems", archive_problems),
            lambda: tables.overwrite(
                "consumer_voyages", consumer_voyages.drop("voyageid")
            ),
        )
        tables.overwrite(
            "dates_to_resend", findings.rows.select("resend_date").dropna().distinct()
        )
    resend_dates = sorted(findings.totals["dates"])
    log.info(
        "%d dates to export again; %d problems in the archive",
        len(resend_dates),
        problems.count,
    )
    return ReconciliationResult(findings.rows, problems.rows, resend_dates)
