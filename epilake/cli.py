"""The command line: ``python -m epilake <command>``, or ``__main__.py`` under spark-submit."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from epilake.feeds import DATED_FEEDS, FEEDS_BY_NAME
from epilake.plans.bronze import bronze_table, load_feed, refresh_feeds
from epilake.plans.file_loads import load_by_header, reload_feed
from epilake.plans.full_run import run_all
from epilake.plans.rollback import roll_back_delivery
from epilake.plans.silver import (
    LAYOUTS,
    bronze_names,
    build_silver,
    export_silver,
    silver_table,
)
from epilake.reports import REPORTS
from epilake.session import build_session
from epilake.sources.deliveries import Deliveries, Landing
from epilake.storage import compaction
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.run_log import RunLog
from epilake.storage.sink import Sink
from epilake.storage.table import Table
from epilake.streaming.landing import watch_landing
from epilake.streaming.runner import stream_lines
from epilake.streaming.upserts import maintain_silver


def run(spark: SparkSession, args: Namespace) -> None:
    """Load all six feeds, build silver and export it."""
    lake = _build_lakehouse(spark, args)
    run_all(
        lake,
        _build_landing(args),
        _build_sink(args),
        _build_run_log(lake, args),
        _build_delivery_range(args),
        silver=_get_silver_table(lake, args),
        incremental=args.incremental,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load one feed's deliveries into its bronze table."""
    lake = _build_lakehouse(spark, args)
    landing = _build_landing(args)
    feed = FEEDS_BY_NAME[args.feed]
    job = load_by_header if args.by_header else load_feed
    job(lake, landing, feed, _build_run_log(lake, args), _build_delivery_range(args))


def reload(spark: SparkSession, args: Namespace) -> None:
    """Replace a bronze table, schema included, by a CSV file or a folder of them."""
    lake = _build_lakehouse(spark, args)
    reload_feed(
        lake,
        FEEDS_BY_NAME[args.feed],
        args.path,
        _build_run_log(lake, args),
        args.since,
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge deliveries into existing bronze tables, and fail if one is missing."""
    lake = _build_lakehouse(spark, args)
    feeds = [FEEDS_BY_NAME[name] for name in args.feeds]
    paths = {feed: bronze_table(lake, feed).path for feed in feeds}
    totals = refresh_feeds(
        lake,
        _build_landing(args),
        paths,
        _build_run_log(lake, args),
        _build_delivery_range(args),
    )
    totals.show(truncate=False)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take a faulty delivery out of the dated bronze tables, silver and the export."""
    lake = _build_lakehouse(spark, args)
    landing = _build_landing(args)
    lines = {
        feed: landing.read(spark, feed, _build_delivery_range(args))
        for feed in DATED_FEEDS
    }
    log = _build_run_log(lake, args)
    silver = _get_silver_table(lake, args)
    roll_back_delivery(
        lake, lines, args.delivery, _build_sink(args), log, silver=silver
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the partitions of a table that have more files than their size needs."""
    lake = _build_lakehouse(spark, args)
    with _build_run_log(lake, args).job(f"compact_{args.table}") as figures:
        figures["rows_in"] = compaction.compact(
            lake.stored_table(args.table), args.target_bytes
        )


def build(spark: SparkSession, args: Namespace) -> None:
    """Create the silver table from bronze, or merge into it."""
    lake = _build_lakehouse(spark, args)
    build_silver(
        _get_silver_table(lake, args), bronze_names(lake), _build_run_log(lake, args)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot of the silver table to a sink."""
    lake = _build_lakehouse(spark, args)
    export_silver(
        _get_silver_table(lake, args), _build_sink(args), _build_run_log(lake, args)
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the dated bronze tables and silver current from folders of arriving lines."""
    streams = {
        feed: stream_lines(spark, f"{args.inbox}/{feed.name}", feed)
        for feed in DATED_FEEDS
    }
    maintain_silver(
        _build_lakehouse(spark, args), streams, args.interval
    ).awaitTermination()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Merge the CSV files of all six feeds as they arrive in the landing folder."""
    watch_landing(
        _build_lakehouse(spark, args), args.landing, args.interval, args.notify
    ).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run an audit, report or model on an archive and write its result to a sink."""
    _build_sink(args).write(REPORTS[args.name](spark, args.archive))


def build_parser() -> ArgumentParser:
    lake = ArgumentParser(add_help=False)
    lake.add_argument("--database", required=True)
    lake.add_argument(
        "--root", required=True, help="the folder of the database's tables"
    )
    lake.add_argument(
        "--discard-replaced",
        action="store_true",
        help="keep no partition that a merge supersedes, at the price of a second write",
    )

    notified = ArgumentParser(add_help=False, parents=[lake])
    notified.add_argument(
        "--notify",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="is called with the job's name and the error if a job fails",
    )

    logged = ArgumentParser(add_help=False, parents=[notified])
    logged.add_argument("--run-id", help="give a stopped run's id again to restart it")

    recent = ArgumentParser(add_help=False)
    recent.add_argument(
        "--since", type=date.fromisoformat, help="leave out earlier dates"
    )

    landing = ArgumentParser(add_help=False, parents=[recent])
    landing.add_argument(
        "--landing", required=True, help="holds <feed>/delivery=<number>/*.csv"
    )
    landing.add_argument("--first-delivery", type=int)
    landing.add_argument("--last-delivery", type=int)
    landing.add_argument(
        "--numbered", action="store_true", help="files begin with line_id"
    )
    landing.add_argument(
        "--multi-line", action="store_true", help="fields may hold line breaks"
    )

    periodic = ArgumentParser(add_help=False)
    periodic.add_argument(
        "--interval", help="such as '5 minutes'; without it, end when caught up"
    )

    silver = ArgumentParser(add_help=False)
    silver.add_argument(
        "--silver-path", help="where silver lies, if not under the root"
    )
    silver.add_argument(
        "--partition-by", choices=LAYOUTS, help="for a new silver table"
    )

    sink = ArgumentParser(add_help=False)
    sink.add_argument(
        "--format", default="parquet", help="the sink's Spark data source"
    )
    sink.add_argument(
        "--option", type=_option, action="append", required=True, metavar="KEY=VALUE"
    )
    sink.add_argument(
        "--mode", default="overwrite", choices=["overwrite", "append", "error"]
    )

    parser = ArgumentParser(prog="epilake")
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, parents=list(parents)
        )
        added.set_defaults(action=action)
        return added

    running = command(run, logged, landing, silver, sink)
    running.add_argument(
        "--incremental", action="store_true", help="rebuild only this run's keys"
    )

    command(build, logged, silver)
    command(export, logged, silver, sink)

    loading = command(load, logged, landing)
    loading.add_argument("feed", choices=FEEDS_BY_NAME)
    loading.add_argument(
        "--by-header", action="store_true", help="let headers differ among files"
    )

    reloading = command(reload, logged, recent)
    reloading.add_argument("feed", choices=FEEDS_BY_NAME)
    reloading.add_argument("path")

    command(withdraw, logged, landing, silver, sink).add_argument("delivery", type=int)

    compacting = command(compact, logged)
    compacting.add_argument(
        "table", help="the name of a partitioned table under the root"
    )
    compacting.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )

    refreshing = command(refresh, logged, landing)
    refreshing.add_argument(
        "--feeds", nargs="+", choices=FEEDS_BY_NAME, default=FEEDS_BY_NAME
    )

    streaming = command(stream, lake, periodic)
    streaming.add_argument("--inbox", required=True, help="holds <feed>/*.parquet")

    watching = command(watch, notified, periodic)
    watching.add_argument(
        "--landing", required=True, help="holds <feed>/delivery=<number>/*.csv"
    )

    reporting = command(report, sink)
    reporting.add_argument("name", choices=sorted(REPORTS))
    reporting.add_argument("--archive", required=True, help="holds <feed>.parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epilake").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)


def _option(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(
        spark, args.database, args.root, keep_replaced=not args.discard_replaced
    )


def _build_run_log(lake: Lakehouse, args: Namespace) -> RunLog:
    return RunLog(lake, args.run_id, args.notify)


def _build_landing(args: Namespace) -> Landing:
    return Landing(args.landing, args.numbered, args.multi_line, args.since)


def _build_delivery_range(args: Namespace) -> Deliveries:
    return Deliveries(args.first_delivery, args.last_delivery)


def _get_silver_table(lake: Lakehouse, args: Namespace) -> Table:
    return silver_table(lake, args.silver_path, args.partition_by)


def _build_sink(args: Namespace) -> Sink:
    return Sink(args.format, dict(args.option), args.mode)
