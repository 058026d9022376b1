"""Build, update, check, publish and query a clickstream warehouse."""

import argparse
import csv
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartpath.catalog import REPORTS
from cartpath.plans.append import append_exports
from cartpath.plans.backfill import backfill_missing_days
from cartpath.plans.build import build_from_exports, build_warehouse
from cartpath.plans.incremental import apply_deliveries
from cartpath.plans.ingest import FILE_AUDIT, RAW_EVENTS, ingest_exports
from cartpath.plans.marts import (
    PRECOMPUTED_REPORTS,
    Marts,
    export_marts,
    get_published_folder,
    list_superseded_folders,
)
from cartpath.plans.metrics import DASHBOARD_METRICS, run_metrics, run_sql
from cartpath.plans.tables import Tables
from cartpath.quality.inspection import inspect_log
from cartpath.quality.reconciliation import reconcile_rollups
from cartpath.reports import trials
from cartpath.session import start_session
from cartpath.sources import files
from cartpath.sources.exports import EXPORT_FILE_GLOB
from cartpath.sources.inputs import (
    EVENT_FEED,
    EXPERIMENT_ASSIGNMENTS,
    EXPERIMENTS,
    STORE_EVENTS,
    read_parquet,
)
from cartpath.sources.store import TableStore
from cartpath.streaming.carts import ABANDONED_CARTS_JOB, flush_open_carts
from cartpath.streaming.facts import FACT_INGEST_JOB
from cartpath.streaming.funnel import PRODUCT_FUNNEL_JOB
from cartpath.streaming.hourly import HOURLY_FUNNEL_JOB
from cartpath.streaming.runner import start_job
from cartpath.streaming.sessions import SESSION_SUMMARY_JOB

STREAM_JOBS = {
    job.name: job
    for job in (
        FACT_INGEST_JOB,
        HOURLY_FUNNEL_JOB,
        SESSION_SUMMARY_JOB,
        PRODUCT_FUNNEL_JOB,
        ABANDONED_CARTS_JOB,
    )
}
MAX_DISPLAY_ROWS = 100

# The kinds of value that a query's parameter can be given, each with how it is read.
PARAMETER_PARSERS: dict[str, Callable[[str], object]] = {
    "text": str,
    "number": lambda text: int(text) if text.lstrip("+-").isdecimal() else float(text),
    "date": date.fromisoformat,
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartpath").setLevel(logging.INFO)
    result = options.run(
        SparkSession.getActiveSession() or start_session(options.master), options
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile a raw log and write the inspection report."""
    if options.log:
        raw = read_parquet(spark, options.log, STORE_EVENTS)
    else:
        parsed = TableStore.temporary(spark)
        ingest_exports(parsed, _require_exports_dir(spark, options))
        raw = parsed.read(RAW_EVENTS)
    return inspect_log(raw, TableStore(spark, options.report))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV exports as a raw event table, setting broken lines aside."""
    store = TableStore(spark, options.warehouse)
    ingest_exports(store, _require_exports_dir(spark, options))
    return store.read(FILE_AUDIT).orderBy("file_name")


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the eleven tables, or finish a build that was stopped."""
    store = TableStore(spark, options.warehouse)
    if options.log:
        return build_warehouse(
            store,
            read_parquet(spark, options.log, STORE_EVENTS),
            options.months_per_pass,
        )
    return build_from_exports(
        store, _require_exports_dir(spark, options), options.months_per_pass
    )


def _append(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the CSV exports of a folder that the warehouse lacks."""
    return append_exports(
        TableStore(spark, options.warehouse), _require_exports_dir(spark, options)
    ).orderBy("file_name")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the days that the funnel table lacks."""
    return backfill_missing_days(_open_existing_store(spark, options))


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge new, late and resent deliveries into all tables."""
    deliveries = read_parquet(spark, options.feed, EVENT_FEED)
    return (
        apply_deliveries(_open_existing_store(spark, options), deliveries)
        .daily_ledger()
        .orderBy("event_date")
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the feed files that arrive in a folder."""
    if options.end_of_feed and (
        options.every or options.job != ABANDONED_CARTS_JOB.name
    ):
        raise SystemExit(
            f"--end-of-feed goes with {ABANDONED_CARTS_JOB.name}, and not with --every"
        )
    store = TableStore(spark, options.warehouse)
    query = start_job(
        STREAM_JOBS[options.job],
        store,
        options.inbox,
        every=options.every,
        max_files_per_batch=options.max_files_per_batch,
        state_partitions=options.state_partitions,
    )
    query.awaitTermination()
    if options.end_of_feed:
        flush_open_carts(store)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check the stored rollups against the fact table, and fail if one differs."""
    return reconcile_rollups(_open_existing_store(spark, options).snapshot())


def _metrics(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the dashboard's metrics, as the check after a build, and print or store their whole results."""
    settings = {metric.name: [] for metric in DASHBOARD_METRICS}
    for name, _, setting in (text.partition(".") for text in options.set):
        if name not in settings:
            raise SystemExit(f"the metrics are {', '.join(settings)}, not {name}")
        settings[name].append(setting)
    metrics = [
        replace(
            metric,
            parameters={
                **metric.parameters,
                **_parse_report_kwargs(metric.report, settings[metric.name]),
            },
        )
        for metric in DASHBOARD_METRICS
    ]
    results = (
        TableStore(spark, options.results)
        if options.results
        else TableStore.temporary(spark)
    )
    listing = run_metrics(
        _open_existing_store(spark, options).snapshot(), results, metrics
    )
    for name in () if options.results else settings:
        print(f"\n{name}")
        _print_csv(results.read(name))
    return listing


def _experiments(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store what each enrolled user did, and compare the arms of each experiment."""
    store = TableStore(spark, options.warehouse)
    raw = read_parquet(spark, options.log, STORE_EVENTS) if options.log else None
    experiments = read_parquet(spark, options.experiments, EXPERIMENTS)
    assignments = read_parquet(spark, options.assignments, EXPERIMENT_ASSIGNMENTS)
    outcomes = trials.store_user_outcomes(
        store, Tables(raw, store.snapshot()).facts, experiments, assignments
    )
    return trials.experiment_readout(outcomes, experiments).orderBy(
        "experiment_id", "metric", "arm"
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish a small copy of the warehouse that names no user or session."""
    return export_marts(_open_existing_store(spark, options), options.to)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one analysis on a warehouse or its public export, or straight on a raw log."""
    if not (options.warehouse or options.log):
        raise SystemExit("give --warehouse, --log or both")
    raw = read_parquet(spark, options.log, STORE_EVENTS) if options.log else None
    stored = (
        _open_existing_store(spark, options).snapshot() if options.warehouse else None
    )
    if (
        stored
        and all(map(stored.has, PRECOMPUTED_REPORTS))
        and hasattr(Marts, options.name)
    ):
        report = getattr(Marts, options.name)
        source = Marts(spark, options.warehouse)
    else:
        report = REPORTS[options.name]
        source = Tables(raw, stored)
    return report(source, **_parse_report_kwargs(report, options.set))


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a Spark SQL query over the stored tables, with values for its :parameters, and print all rows as CSV."""
    try:
        parameters = dict.fromkeys(options.null)
        for kind, read in PARAMETER_PARSERS.items():
            for name, has_value, text in (
                setting.partition("=") for setting in getattr(options, kind)
            ):
                if not has_value:
                    raise ValueError(f"the parameter :{name} has no value")
                parameters[name] = read(text)
        result = run_sql(
            _open_existing_store(spark, options).snapshot(),
            options.statement,
            **parameters,
        )
    except ValueError as error:
        raise SystemExit(str(error)) from None
    return result if options.output else _print_csv(result)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the files and folders that the stored tables, or the published export, no longer need."""
    for path in (
        *_open_existing_store(spark, options).unused_paths(),
        *list_superseded_folders(spark, options.warehouse),
    ):
        print(path)


def _print_csv(rows: DataFrame) -> None:
    """Print a result as CSV, fetching one partition at a time."""
    lines = csv.writer(sys.stdout, lineterminator="\n")
    lines.writerow(rows.columns)
    lines.writerows(rows.toLocalIterator())


def _open_existing_store(
    spark: SparkSession, options: argparse.Namespace
) -> TableStore:
    store = TableStore(
        spark, get_published_folder(spark, options.warehouse) or options.warehouse
    )
    if not store.snapshot().entries:
        raise SystemExit(f"{options.warehouse} holds no tables")
    return store


def _require_exports_dir(spark: SparkSession, options: argparse.Namespace) -> str:
    """A mistyped folder would otherwise give a finished, empty warehouse, which further builds then keep."""
    if not files.list_matching_names(
        spark, f"{options.exports}/{EXPORT_FILE_GLOB}", last=1
    ):
        raise SystemExit(f"{options.exports} holds no CSV files")
    return options.exports


def _parse_report_kwargs(
    report: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Turn each `name=value` into a keyword argument of the type that the report declares."""
    texts = dict(setting.partition("=")[::2] for setting in settings)
    signature = inspect.getfullargspec(report)
    types = typing.get_type_hints(report)
    if unknown := [name for name in texts if name not in signature.kwonlyargs]:
        known = ", ".join(signature.kwonlyargs) or "no parameters"
        raise SystemExit(f"{report.__name__} takes {known}, not {', '.join(unknown)}")
    if missing := [
        name
        for name in signature.kwonlyargs
        if name not in texts | (signature.kwonlydefaults or {})
    ]:
        raise SystemExit(f"{report.__name__} needs {', '.join(missing)}")

    def value(name: str) -> object:
        kind, *_ = typing.get_args(types[name]) or (types[name],)
        return date.fromisoformat(texts[name]) if kind is date else kind(texts[name])

    return {name: value(name) for name in texts}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartpath", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(name: str, run: Callable, *locations: str) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for location in locations:
            added.add_argument(location, required=True, metavar="PATH")
        added.add_argument(
            "--output",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        added.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        return added

    def with_raw_input(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        either = added.add_mutually_exclusive_group(required=True)
        either.add_argument("--log", metavar="PATH", help="raw events as Parquet")
        either.add_argument("--exports", metavar="PATH", help="a folder of CSV exports")
        return added

    with_raw_input(command("inspect", _inspect, "--report"))
    command("ingest", _ingest, "--exports", "--warehouse")

    build = with_raw_input(command("build", _build, "--warehouse"))
    build.add_argument(
        "--months-per-pass",
        type=int,
        help="publish the funnel table in parts of this many months",
    )

    command("append", _append, "--exports", "--warehouse")
    command("backfill", _backfill, "--warehouse")
    command("merge", _merge, "--feed", "--warehouse")

    stream = command("stream", _stream, "--inbox", "--warehouse")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        help="such as '5 minutes'; by default the job stops once it has caught up",
    )
    stream.add_argument("--max-files-per-batch", type=int)
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; by default the number of cores",
    )
    stream.add_argument(
        "--end-of-feed",
        action="store_true",
        help="once caught up, turn the open carts into alerts",
    )

    command("reconcile", _reconcile, "--warehouse")
    metrics = command("metrics", _metrics, "--warehouse")
    metrics.add_argument(
        "--results",
        metavar="PATH",
        help="store the results there instead of printing them",
    )
    metrics.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="METRIC.NAME=VALUE",
        help="a parameter",
    )

    experiments = command(
        "experiments", _experiments, "--experiments", "--assignments", "--warehouse"
    )
    experiments.add_argument(
        "--log", metavar="PATH", help="raw events as Parquet, if the warehouse has none"
    )

    command("export", _export, "--warehouse", "--to")

    report = command("report", _report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report.add_argument("--warehouse", metavar="PATH")
    report.add_argument("--log", metavar="PATH", help="raw events as Parquet")
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )

    sql = command("sql", _sql, "--warehouse")
    sql.add_argument("statement")
    for kind in PARAMETER_PARSERS:
        sql.add_argument(
            f"--{kind}",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"a {kind} parameter",
        )
    sql.add_argument(
        "--null",
        action="append",
        default=[],
        metavar="NAME",
        help="a parameter that is null",
    )

    command("unused", _unused, "--warehouse")
    return parser
