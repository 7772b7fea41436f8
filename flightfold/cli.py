"""The command line: ``python -m flightfold WAREHOUSE COMMAND ...``, one command per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from flightfold import defaults
from flightfold.audits.deliveries import freshness
from flightfold.audits.export_archive import reconcile_archive
from flightfold.catalog import find_queries
from flightfold.feeds import FEEDS, SLOT, Feed
from flightfold.jobs import (
    exports,
    file_upkeep,
    imports,
    intake,
    ledgers,
    repairs,
    table_upkeep,
)
from flightfold.plans.marks import INITIAL_WATERMARK
from flightfold.session import build_session
from flightfold.sources.file_store import receive_files
from flightfold.storage.csv_export import Destination
from flightfold.storage.warehouse import Warehouse
from flightfold.streaming.chain import run_streaming_pipeline
from flightfold.streaming.table_source import BATCH_BYTES

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.to:
        rows.write.parquet(options.to)
    else:
        rows.show(options.show, truncate=False)


def _receive(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Take the new entries of a real directory into a folder of the file store."""
    received = receive_files(
        warehouse, options.directory, options.folder, not options.without_text
    )
    print(f"{received} entries received")


def _look(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Take the newly complete files of a landing directory into a feed's inbox."""
    intake.receive_deliveries(
        warehouse, options.directory, _FEEDS_BY_NAME[options.feed], options.at
    )


def _import(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load a feed's waiting files and schedule their rows."""
    feed = _FEEDS_BY_NAME[options.feed]
    feed = replace(
        feed, inbox=options.inbox or feed.inbox, archive=options.archive or feed.archive
    )
    if options.directory:
        intake.receive_deliveries(warehouse, options.directory, feed, options.at)
    run = imports.import_slots if feed.code == SLOT.code else imports.import_status
    run(warehouse, options.at, feed, options.stop_at_failure)


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Move the staged slot rows into the schedule log."""
    imports.merge_staging(warehouse, options.at)


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Schedule the slot lines or status flights that arrived too late for their feed's mark."""
    if options.feed == SLOT.name:
        imports.backfill_missed_slots(warehouse)
    else:
        imports.backfill_late_status(warehouse, options.at)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Export the changed voyages, all voyages, or those last changed on given dates."""
    destination = Destination(options.output, options.archive)
    if options.all:
        exports.export_all(warehouse, destination, options.at)
    elif options.dates:
        exports.export_dates(warehouse, destination, options.dates)
    else:
        exports.export_changes(warehouse, destination, options.at, options.first_mark)


def _get_landing_directories(options: argparse.Namespace) -> dict[Feed, str]:
    given = {feed: getattr(options, f"{feed.name}_directory") for feed in FEEDS}
    return {feed: directory for feed, directory in given.items() if directory}


def _cycle(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Take in what has landed, import both feeds, merge, and export the changes."""
    destination = Destination(options.output, options.archive)
    exports.run_cycle(
        warehouse,
        destination,
        options.at,
        options.first_mark,
        _get_landing_directories(options),
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Keep the whole chain running, from the landing directories to change exports."""
    destination = Destination(options.output, options.archive)
    interval = None if options.once else options.every
    run_streaming_pipeline(
        warehouse,
        destination,
        _get_landing_directories(options),
        interval,
        options.batch_mib * 2**20,
    )
    if interval:
        warehouse.spark.streams.awaitAnyTermination()


def _housekeeping(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Delete the rows dated before a day from the raw tables and the log."""
    report = table_upkeep.delete_old_rows(
        warehouse, options.retain, options.recheck_links
    )
    _write_or_show(report, options)


def _roll_back(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Take faulty deliveries out again, and send the consumer corrections and retractions."""
    faulty = repairs.Deliveries(options.slot_dates, options.sent_between)
    destination = Destination(options.output, options.archive)
    _write_or_show(
        repairs.roll_back(warehouse, faulty, destination, options.at), options
    )


def _rebuild_log(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the log from the raw tables, keeping the history that they no longer hold."""
    _write_or_show(repairs.rebuild_log(warehouse, options.at).report, options)


def _reconcile(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compare the archived exports with the log, and show the voyages to send again."""
    result = reconcile_archive(warehouse, options.archive)
    print("dates to export again:", *result.resend_dates)
    _write_or_show(result.findings.filter("finding != 'current'"), options)


def _remove_repeats(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Delete status flights that were stored twice."""
    table_upkeep.deduplicate_flights(warehouse)


def _compact_log(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Shrink the log to the rows that voyage states rest on."""
    table_upkeep.compact_log(warehouse)


def _pack(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Gather each table's small files into larger ones."""
    table_upkeep.compact_tables(warehouse)


def _recover_marks(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Work the marks out from the tables and show the backlog behind each."""
    _write_or_show(table_upkeep.recover_watermarks(warehouse), options)


def _retention(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Apply the retention rules to the file store."""
    today = options.at.astimezone(timezone.utc).date()
    arguments = (
        warehouse,
        today,
        options.rules,
        options.delimiter,
        options.dry_run,
        options.strict,
    )
    if options.trees or options.root:
        _write_or_show(
            file_upkeep.apply_tree_retention(*arguments, options.root).plan, options
        )
    else:
        _write_or_show(file_upkeep.apply_retention(*arguments).plan, options)


def _age_sweep(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the archived status files that are past their age."""
    _write_or_show(
        file_upkeep.list_aged_files(warehouse, options.at, days=options.days), options
    )


def _downloads(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Plan a feed's downloads and update its ledger."""
    _write_or_show(
        ledgers.plan_downloads(warehouse, _FEEDS_BY_NAME[options.feed]).rows, options
    )


def _ledger(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List a feed's download ledger, after setting or deleting entries if asked to."""
    ledger = _FEEDS_BY_NAME[options.feed].download_ledger
    if options.set:
        ledgers.set_status(warehouse, ledger, *options.set)
    if options.delete:
        ledgers.delete_entries(warehouse, ledger, options.delete, options.anywhere)
    _write_or_show(ledgers.list_entries(warehouse, [ledger]), options)


def _check_feeds(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Rate the feeds' freshness; exit with 0 (OK), 1 (WARNING) or 2 (CRITICAL)."""
    feeds = [_FEEDS_BY_NAME[options.feed]] if options.feed else FEEDS
    checks = freshness(
        warehouse.read("stored_files"), options.at, options.at, feeds
    ).collect()
    for check in checks:
        print(
            f"{check.level}: {check.feed_name} feed, {check.critical_files} recent files"
        )
    return max(check.exit_code for check in checks)


def _unused_folders(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Print the data folders that no table needs any more."""
    print(*warehouse.unused_folders(), sep="\n")


def _get_run_time_arguments(query: Callable, run_at: datetime) -> dict[str, date]:
    """The run time, for each of the query's parameters that stands for the present."""
    presents = dict.fromkeys(
        [defaults.NOW, defaults.MERGE_TIME, defaults.OUTLOOK_FROM], run_at
    )
    presents[defaults.TODAY] = run_at.astimezone(timezone.utc).date()
    return {
        name: value
        for name, parameter in inspect.signature(query).parameters.items()
        for default, value in presents.items()
        if parameter.default is default
    }


def _query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a report, or try a job on a branch, as of the run time."""
    query = find_queries()[options.name]
    arguments = _get_run_time_arguments(query, options.at)
    _write_or_show(query(warehouse.spark, options.warehouse, **arguments), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightfold")
    parser.add_argument("warehouse", help="folder that holds the tables")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    now = datetime.now(timezone.utc)

    def command(run: Callable, gives_rows: bool = False) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument(
            "--at", type=_moment, default=now, help="run time in UTC (default: now)"
        )
        if gives_rows:
            sub.add_argument("--to", help="new folder to write the rows to, as Parquet")
            sub.add_argument(
                "--show", type=int, default=50, help="rows to print without --to"
            )
        return sub

    sub = command(_receive)
    sub.add_argument("directory")
    sub.add_argument("folder", help="for example inbox/slot, remote/status or logs")
    sub.add_argument(
        "--without-text", action="store_true", help="list the files, do not read them"
    )

    sub = command(_look)
    sub.add_argument("feed", choices=_FEEDS_BY_NAME)
    sub.add_argument("directory")

    sub = command(_import)
    sub.add_argument("feed", choices=_FEEDS_BY_NAME)
    sub.add_argument(
        "--directory", help="real directory whose new files enter the inbox first"
    )
    sub.add_argument("--inbox", help="folder of the file store to load from")
    sub.add_argument("--archive", help="folder of the file store to move files to")
    sub.add_argument("--stop-at-failure", action="store_true")

    export, cycle, stream = map(command, (_export, _cycle, _stream))
    roll_back = command(_roll_back, gives_rows=True)
    roll_back.add_argument(
        "--slot-dates", nargs="+", type=date.fromisoformat, default=()
    )
    roll_back.add_argument(
        "--sent-between", nargs=2, type=_moment, metavar=("FROM", "BEFORE")
    )
    for sub in (export, cycle, stream, roll_back):
        sub.add_argument("output", help="directory that the consumer watches")
        sub.add_argument("--archive", help="directory that keeps a copy")
    for sub in (export, cycle):
        sub.add_argument(
            "--first-mark",
            type=_moment,
            default=INITIAL_WATERMARK,
            help="export mark until one is stored",
        )
    for sub in (cycle, stream):
        for name in _FEEDS_BY_NAME:
            sub.add_argument(
                f"--{name}-directory", help=f"real directory where {name} files land"
            )
    scope = export.add_mutually_exclusive_group()
    scope.add_argument("--all", action="store_true")
    scope.add_argument("--dates", nargs="+", type=date.fromisoformat)
    stream.add_argument("--every", default="1 minute", help="time between batches")
    stream.add_argument(
        "--batch-mib",
        type=int,
        default=BATCH_BYTES // 2**20,
        help="most of a table in one batch",
    )
    stream.add_argument(
        "--once", action="store_true", help="stop after handling what is there"
    )

    command(_backfill).add_argument("feed", choices=_FEEDS_BY_NAME)
    for run in (_merge, _remove_repeats, _compact_log, _pack, _unused_folders):
        command(run)
    for run in (_recover_marks, _rebuild_log):
        command(run, gives_rows=True)
    command(_reconcile, gives_rows=True).add_argument(
        "archive", help="directory of past exports"
    )

    sub = command(_housekeeping, gives_rows=True)
    sub.add_argument(
        "--retain", required=True, type=date.fromisoformat, help="oldest day to keep"
    )
    sub.add_argument(
        "--recheck-links", action="store_true", help="look for orphans everywhere"
    )

    sub = command(_retention, gives_rows=True)
    sub.add_argument("--rules", help="rule file (default: the retention_rules table)")
    sub.add_argument("--delimiter", default="|")
    sub.add_argument("--dry-run", action="store_true")
    sub.add_argument("--strict", action="store_true")
    sub.add_argument(
        "--trees", action="store_true", help="run rule after rule over whole trees"
    )
    sub.add_argument("--root", help="real directory whose trees to list for that")

    sub = command(_age_sweep, gives_rows=True)
    sub.add_argument("--days", type=int, default=file_upkeep.ARCHIVE_RETENTION_DAYS)

    command(_downloads, gives_rows=True).add_argument("feed", choices=_FEEDS_BY_NAME)

    sub = command(_ledger, gives_rows=True)
    sub.add_argument("feed", choices=_FEEDS_BY_NAME)
    sub.add_argument("--set", nargs=2, metavar=("NAME", "STATUS"))
    sub.add_argument("--delete", metavar="NAME")
    sub.add_argument(
        "--anywhere", action="store_true", help="delete all names that contain NAME"
    )

    command(_check_feeds).add_argument("feed", nargs="?", choices=_FEEDS_BY_NAME)
    command(_query, gives_rows=True).add_argument(
        "name", choices=sorted(find_queries())
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightfold").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    return options.run(Warehouse(spark, options.warehouse), options) or 0
