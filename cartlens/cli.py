"""Command line for the marketplace analytics jobs."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from cartlens.ml.forests import ForestTooLargeError, MissingModelError
from cartlens.plans.outside_exports import load_external_exports, compute_control_totals
from cartlens.plans.publishing import Outputs
from cartlens.plans.reexports import ReexportWatcher
from cartlens.plans.refresh import RefreshOptions, run_refresh
from cartlens.plans.study import run_study
from cartlens.plans.tables import RefreshTables, StudyTables
from cartlens.plans.validation import UnreadableTimeError
from cartlens.queries import (
    cleaning,
    customers,
    landing,
    logistics,
    models,
    publishing,
    quality,
    sales,
)
from cartlens.schemas import ITEMS, LANDING_FILES, ORDERS, PAYMENTS
from cartlens.session import build_session
from cartlens.sources.csv import OUTSIDE_MARKERS, InputError
from cartlens.sources.jdbc import Database
from cartlens.streaming.arrivals import ArrivalWatcher
from cartlens.streaming.churn import ChurnScores
from cartlens.streaming.order_status import OrderStatus
from cartlens.streaming.payments import OrderPayments
from cartlens.streaming.running import read_export_stream, run_until_stopped
from cartlens.streaming.totals import DailyOrders, RegionalRevenue

STREAMS = (
    "daily-orders",
    "regional-revenue",
    "order-status",
    "order-payments",
    "churn-scores",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            cleaning,
            quality,
            sales,
            customers,
            logistics,
            landing,
            publishing,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_period(args: argparse.Namespace) -> str:
    return args.period or f"{date.today():%Y-%m}"


def _build_refresh_options(
    spark: SparkSession, args: argparse.Namespace
) -> RefreshOptions:
    return RefreshOptions(Database.from_settings(spark), args.models, args.strict_times)


@contextmanager
def _shutdown_event() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM while the context is active."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the monthly report, the dashboard extracts and the database table from CSV exports."""
    options = _build_refresh_options(spark, args)
    run_refresh(
        spark, args.input, args.output, _resolve_period(args), options
    ).facts.show(vertical=True)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rerun the refresh whenever CSV files arrive in the input's table folders."""
    options = _build_refresh_options(spark, args)
    watcher = ArrivalWatcher(
        spark, args.input, args.output, lambda: _resolve_period(args), options
    )
    with _shutdown_event() as stop_event:
        run_until_stopped(watcher.start(args.interval), stop_event)


def mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rerun the refresh whenever a full export <table>.csv in the input folder is replaced."""
    options = _build_refresh_options(spark, args)
    watcher = ReexportWatcher(
        spark, args.input, args.output, lambda: _resolve_period(args), options
    )
    with _shutdown_event() as stop_event:
        if args.every:
            watcher.watch(args.every, stop_event)
        else:
            watcher.catch_up()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn CSV exports from other systems into Parquet exports, reading their markers as null."""
    totals = compute_control_totals(
        load_external_exports(spark, args.input, args.output, args.markers)
    )
    totals.show(totals.count(), truncate=False)


def study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile, explore and segment CSV exports, train the three models and publish the tables."""
    run_study(spark, args.input, args.output, Database.from_settings(spark)).show(
        vertical=True
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every order line of Parquet exports with saved models."""
    models.score_with_saved_models(spark, args.input, args.output, args.models).show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query over Parquet exports and store its result."""
    query_fn = discover_queries()[args.name]
    takes_output_dir = "output_dir" in inspect.signature(query_fn).parameters
    result = (
        query_fn(spark, args.input, args.output)
        if takes_output_dir
        else query_fn(spark, args.input)
    )
    Outputs(args.output).store(result, f"results/{args.name}").show(truncate=False)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one table current from Parquet files that arrive in the input's table folders."""
    outputs = Outputs(args.output)
    match args.name:
        case "daily-orders":
            job, tables = DailyOrders(spark, outputs), [ORDERS]
        case "order-status":
            job, tables = OrderStatus(spark, outputs), [LANDING_FILES]
        case "order-payments":
            job, tables = OrderPayments(spark, outputs), [ORDERS, PAYMENTS]
        case "regional-revenue" if args.exports:
            static_tables = RefreshTables.from_parquet(spark, args.exports)
            job, tables = RegionalRevenue(
                static_tables.customer_orders, static_tables.price_bounds, outputs
            ), [ITEMS]
        case "churn-scores" if args.exports and args.models:
            static_tables = StudyTables.from_parquet(spark, args.exports)
            job, tables = ChurnScores(static_tables, args.models, outputs), [ITEMS]
        case _:
            raise SystemExit(
                "regional-revenue needs --exports; churn-scores also needs --models."
            )
    sources = [
        read_export_stream(spark, f"{args.input}/{table}", table) for table in tables
    ]
    with _shutdown_event() as stop_event:
        run_until_stopped(job.start(*sources, interval=args.interval), stop_event)
    if args.copy:
        outputs.store(job.read(), f"results/{args.name}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for job in (refresh, watch, mirror, load, study, score, query, stream):
        commands[job] = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        commands[job].set_defaults(job=job)
        commands[job].add_argument("--input", required=True, help="folder to read from")
        commands[job].add_argument("--output", required=True, help="folder to write to")

    for job in (refresh, watch, mirror):
        commands[job].add_argument(
            "--period", help="report period as yyyy-MM (default: this month)"
        )
        commands[job].add_argument(
            "--strict-times", action="store_true", help="stop at any unreadable time"
        )
    for job in (refresh, watch, mirror, score, stream):
        commands[job].add_argument(
            "--models", required=job is score, help="folder of saved models"
        )
    for job in (watch, stream):
        commands[job].add_argument(
            "--interval",
            help="keep polling, e.g. every '30 seconds' (default: catch up and stop)",
        )
    commands[mirror].add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep polling (default: catch up and stop)",
    )
    commands[load].add_argument(
        "--markers",
        nargs="*",
        default=OUTSIDE_MARKERS,
        help="fields that mean null (default: the usual ones)",
    )
    commands[query].add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    commands[stream].add_argument("name", choices=STREAMS)
    commands[stream].add_argument(
        "--exports", help="folder of the Parquet exports that stay fixed"
    )
    commands[stream].add_argument(
        "--copy",
        action="store_true",
        help="on stopping, store the table as plain Parquet for other tools",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartlens").setLevel(logging.INFO)
    try:
        args.job(build_session(f"cartlens-{args.job.__name__}"), args)
    except (
        ForestTooLargeError,
        InputError,
        MissingModelError,
        UnreadableTimeError,
    ) as error:
        raise SystemExit(f"cartlens: {error}") from error
