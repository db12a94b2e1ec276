"""Run and inspect a container-port warehouse."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from quayflow import queries
from quayflow.feeds import FEEDS, MOVEMENTS
from quayflow.jobs import audit, maintenance
from quayflow.jobs.cycle import INTERVAL_SECONDS, PipelineCycle
from quayflow.jobs.gold import refresh_gold
from quayflow.jobs.migration import import_extract
from quayflow.jobs.run_log import filter_task_history
from quayflow.operators.frames import with_labels, values_to_df
from quayflow.plans import reports
from quayflow.plans.kpis import KPIS
from quayflow.plans.star import compute_fact_totals
from quayflow.session import build_session
from quayflow.sources.extracts import Extract
from quayflow.sources.landing import LandingFolder
from quayflow.streaming import aggregates, dedup, hops, joins, overdue_holds
from quayflow.warehouse import Warehouse

_FEEDS = {feed.name: feed for feed in FEEDS}
_VIEWS = {
    view.name: view
    for view in (
        aggregates.CurrentStays,
        aggregates.CustomsState,
        aggregates.ErrorRate,
        aggregates.ShipmentProgress,
        aggregates.TerminalFlow,
        dedup.LiveDimensions,
        dedup.UniqueMovements,
        joins.LiveFact,
        joins.StayDecisions,
        overdue_holds.OverdueHolds,
    )
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def get_predefined_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``quayflow.queries`` functions that take a session and an extract path."""
    modules = [
        import_module(module.name)
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process newly landed files through all layers and list the rejected files."""
    warehouse = Warehouse(spark, args.root)
    live_star_views = (
        (dedup.LiveDimensions, joins.LiveFact) if args.star == "live" else ()
    )
    cycle = PipelineCycle(
        warehouse,
        LandingFolder(spark, args.landing),
        with_star=args.star == "rebuild",
        throughput_time=args.throughput_time,
        reload_changed=args.reload_changed,
        views=[view(warehouse) for view in live_star_views],
    )
    if args.every is None:
        cycle.run(args.now)
    else:
        cycle.keep_running(args.every)
    return warehouse.rejected_files(args.now)


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a warehouse from an extract of existing bronze tables."""
    warehouse = Warehouse(spark, args.root)
    import_extract(warehouse, Extract(spark, args.extract), args.now)
    return warehouse.row_counts()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the KPI tables beyond the usual lookback window."""
    refresh_gold(Warehouse(spark, args.root), args.now, args.since, with_star=False)


def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Revalidate a feed's quarantined rows with repaired timestamps and release the valid ones."""
    replayed_df = maintenance.replay_quarantine(
        Warehouse(spark, args.root), _FEEDS[args.feed]
    )
    return replayed_df.groupBy("old_reason", "new_reason").count()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a feed's clean table into fewer files, clustered by date."""
    maintenance.compact(Warehouse(spark, args.root).clean(_FEEDS[args.feed]))


def _live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh a live view and show it."""
    view = _VIEWS[args.view](Warehouse(spark, args.root))
    if args.every is None:
        view.update(args.now)
    else:
        view.start(f"{args.every} seconds").awaitTermination()
    return view.read()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a business report over the clean tables, or the cube of all three."""
    warehouse = Warehouse(spark, args.root)
    clean_dfs = [warehouse.clean(feed).read() for feed in FEEDS]
    if args.report == "cube":
        return reports.cube(*clean_dfs)
    return getattr(reports, args.report)(
        compute_fact_totals(*clean_dfs, [reports.REPORT_COLUMNS[args.report]])
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the tables as persistent catalog views that other sessions can query by name."""
    return values_to_df(spark, "view", Warehouse(spark, args.root).publish(args.prefix))


def _withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete a feed's rows for the given source files from every layer."""
    warehouse = Warehouse(spark, args.root)
    files_df = with_labels(
        values_to_df(spark, "source_file", args.paths), feed=args.feed
    )
    maintenance.withdraw_files(warehouse, files_df, args.now)
    return warehouse.row_counts().orderBy("table_name")


def _suspend(spark: SparkSession, args: Namespace) -> None:
    """Suspend a feed so that cycles skip it until it is resumed."""
    Warehouse(spark, args.root).suspend(_FEEDS[args.feed])


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Resume a suspended feed so that the next cycle processes its backlog."""
    Warehouse(spark, args.root).resume(_FEEDS[args.feed])


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the task run history, most recent first."""
    runs_df = filter_task_history(
        Warehouse(spark, args.root).run_history, args.feed, args.task, args.start
    )
    return runs_df.orderBy(runs_df.started_at.desc())


def _pending(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the pending rows for one of a feed's hops, without consuming them."""
    return hops.pending_rows(Warehouse(spark, args.root), _FEEDS[args.feed], args.hop)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables, load_history and run_history."""
    Warehouse(spark, args.root).register_views()
    return spark.sql(args.statement)


def _tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the row count of every table."""
    return Warehouse(spark, args.root).row_counts().orderBy("table_name")


def _backlog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the hops that have a backlog, without consuming their rows."""
    return audit.backlog(Warehouse(spark, args.root))


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the files whose row counts differ between the layers."""
    counts_df = audit.reconcile(Warehouse(spark, args.root))
    return counts_df.filter(
        "raw_rows != typed_rows OR typed_rows != clean_rows + error_rows"
    )


def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the metrics in a KPI table that a backfill would change."""
    warehouse = Warehouse(spark, args.root)
    (kpi,) = (kpi for kpi in warehouse.kpis() if kpi.name == args.kpi)
    clean_dfs = [warehouse.clean(feed).read() for feed in kpi.feeds]
    return kpi.drift(warehouse.tables[kpi.name].read(), *clean_dfs)


def _files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the landing folder, with the feeds that would load each file."""
    return LandingFolder(spark, args.landing).listing()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over an extract."""
    return get_predefined_queries()[args.query](spark, args.extract)


def _parser() -> ArgumentParser:
    argument_specs = {
        "--root": dict(required=True, help="the warehouse's folder"),
        "--landing": dict(required=True, help="the folder in which the CSV files land"),
        "--extract": dict(
            required=True, help="a folder with the feeds' history as Parquet"
        ),
        "--now": dict(
            type=datetime.fromisoformat, default=datetime.now(), help="the run's clock"
        ),
        "--since": dict(
            type=date.fromisoformat, help="the first day (default: all days)"
        ),
        "--star": dict(
            choices=["rebuild", "live", "none"],
            default="rebuild",
            help="rebuild the dimensions and the fact, add only what is new, or leave them alone",
        ),
        "--throughput-time": dict(
            choices=[field.name for field in MOVEMENTS.time_fields],
            default=MOVEMENTS.event_time,
            help="the time that dates a movement; changing it recounts all days",
        ),
        "--reload-changed": dict(action="store_true", help="load a changed file again"),
        "--prefix": dict(default="", help="put this before the databases' names"),
        "--feed": dict(choices=_FEEDS),
        "--task": dict(help="load, type, split, kpi, star or upkeep"),
        "--start": dict(type=datetime.fromisoformat, help="the earliest clock to show"),
        "hop": dict(choices=["type", "split"]),
        "paths": dict(nargs="+", help="paths within the landing folder"),
        "--every": dict(
            type=int,
            nargs="?",
            const=INTERVAL_SECONDS,
            metavar="SECONDS",
            help="keep running on the real clock (default interval: %(const)s)",
        ),
        "feed": dict(choices=_FEEDS),
        "kpi": dict(choices=[kpi.name for kpi in KPIS]),
        "view": dict(choices=_VIEWS),
        "report": dict(choices=[*reports.REPORT_COLUMNS, "cube"]),
        "query": dict(
            choices=sorted(get_predefined_queries()),
            metavar="QUERY",
            help="%(choices)s",
        ),
        "statement": dict(help="a SELECT statement"),
    }
    commands: dict[Command, list[str]] = {
        _run: "--root --landing --now --every --star --throughput-time --reload-changed".split(),
        _import: ["--root", "--extract", "--now"],
        _backfill: ["--root", "--now", "--since"],
        _replay: ["feed", "--root"],
        _compact: ["feed", "--root"],
        _live: ["view", "--root", "--now", "--every"],
        _report: ["report", "--root"],
        _publish: ["--root", "--prefix"],
        _withdraw: ["feed", "paths", "--root", "--now"],
        _suspend: ["feed", "--root"],
        _resume: ["feed", "--root"],
        _history: ["--root", "--feed", "--task", "--start"],
        _pending: ["feed", "hop", "--root"],
        _sql: ["statement", "--root"],
        _tables: ["--root"],
        _backlog: ["--root"],
        _reconcile: ["--root"],
        _drift: ["kpi", "--root"],
        _files: ["--landing"],
        _query: ["query", "--extract"],
    }
    parser = ArgumentParser(prog="quayflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, argument_names in commands.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__[1:], help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name in argument_names:
            subparser.add_argument(name, **argument_specs[name])
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="else print so many rows"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, building a Spark session if none is provided."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayflow").setLevel(logging.INFO)
    result = args.command(spark or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)
