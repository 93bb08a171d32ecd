"""The command line: run a job, load the facts, update the results, or measure products on a day."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from dayzero.jobs import available_jobs
from dayzero.plans.adhoc import measure_products, product_page
from dayzero.plans.dashboard import DASHBOARD, publish_dashboard
from dayzero.plans.export import FULL, HEADLINES
from dayzero.plans.refresh import Export, ExportFailed, LayoutMismatch
from dayzero.plans.staleness import count_new_lines_per_campaign
from dayzero.plans.store import ResultStore
from dayzero.session import build_session
from dayzero.settings import DEFAULT_SETTINGS, Settings
from dayzero.sources.line_mark import LineMark
from dayzero.sources.sheet_csv import UnusableSheet
from dayzero.sources.stored_table import StoredTable
from dayzero.sources.tables import Tables
from dayzero.sources.workspace import run_scope
from dayzero.stores.facts import FactStore
from dayzero.streaming.runner import Pace
from dayzero.study import Study


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dayzero").setLevel(logging.INFO)
    try:
        with run_scope():
            return arguments.command(arguments)
    except (LayoutMismatch, UnusableSheet) as error:
        print(f"Nothing was written. {error}", file=sys.stderr)
        return 2


def _cmd_list(_: argparse.Namespace) -> int:
    for name, job in available_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _cmd_run(arguments: argparse.Namespace) -> int:
    job = available_jobs()[arguments.job]
    spark, settings = _init_session_and_settings(arguments)
    available_kwargs = {
        "settings": settings,
        "output_dir": arguments.out,
        "pace": Pace(arguments.every),
        "open_ended": arguments.open_ended,
    }
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        arguments.data,
        **{k: v for k, v in available_kwargs.items() if k in job_params},
    )
    if arguments.out:
        result = StoredTable.publish(result, f"{arguments.out}/{arguments.job}")
    result.show(arguments.rows, truncate=60)
    return 0


def _load(arguments: argparse.Namespace) -> int:
    spark, settings = _init_session_and_settings(arguments)
    store = FactStore(spark, arguments.out, settings)
    load_report = store.load(
        Tables(spark, arguments.data), arguments.since, arguments.buckets
    )
    print(json.dumps(asdict(load_report), default=str))
    return 0


def _cmd_stale(arguments: argparse.Namespace) -> int:
    spark, settings = _init_session_and_settings(arguments)
    study = Study.open(spark, arguments.data, settings)
    store = ResultStore(spark, arguments.out)
    new_line_counts = count_new_lines_per_campaign(
        study, store, LineMark.of(study.booked_lines())
    )
    for campaign in (
        new_line_counts.filter("is_stale")
        .orderBy("campaign_id")
        .toJSON()
        .toLocalIterator()
    ):
        print(campaign)
    return 0


def _cmd_changed(arguments: argparse.Namespace) -> int:
    spark, settings = _init_session_and_settings(arguments)
    export = Export(Study.open(spark, arguments.data, settings), FULL, arguments.out)
    for change in (
        export.changes().orderBy("campaign_id", "input").toJSON().toLocalIterator()
    ):
        print(change)
    return 0


def _cmd_export(arguments: argparse.Namespace) -> int:
    spark, settings = _init_session_and_settings(arguments)
    layout = (
        HEADLINES if arguments.headlines else DASHBOARD if arguments.dashboard else FULL
    )
    export = Export(Study.open(spark, arguments.data, settings), layout, arguments.out)
    try:
        report = asdict(
            export.run(
                arguments.force, arguments.wave_start, arguments.thaw, arguments.recheck
            )
        )
    except ExportFailed as error:
        print(json.dumps(asdict(error.report)))
        return 1
    if arguments.dashboard:
        report["dashboard"] = publish_dashboard(export)
    print(json.dumps(report))
    return 0


def _cmd_measure(arguments: argparse.Namespace) -> int:
    spark, settings = _init_session_and_settings(arguments)
    request_args = spark, arguments.data, arguments.products, arguments.day, settings
    if arguments.page:
        metrics = product_page(*request_args)
    else:
        metrics = measure_products(*request_args).drop("request_id").first().asDict()
    print(json.dumps(metrics, default=str))
    return 0 if metrics["status"] == "OK" else 1


def _init_session_and_settings(
    arguments: argparse.Namespace,
) -> tuple[SparkSession, Settings]:
    settings = Settings(
        as_of=arguments.as_of,
        country=arguments.country,
        channel=arguments.channel,
        growth_fund=arguments.growth_fund,
        sales_start=arguments.sales_start,
        fact_store=arguments.fact_store,
        activity_index=arguments.activity_index,
        order_bitmaps=arguments.order_bitmaps,
    )
    return SparkSession.getActiveSession() or build_session(arguments.cores), settings


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="the day that counts as today (default: the current UTC day)",
    )
    common_parser.add_argument(
        "--country", default=DEFAULT_SETTINGS.country, help="the market to analyse"
    )
    common_parser.add_argument(
        "--channel",
        default=DEFAULT_SETTINGS.channel,
        help="text in channel store types",
    )
    common_parser.add_argument(
        "--growth-fund",
        default=DEFAULT_SETTINGS.growth_fund,
        help="the own budget's name",
    )
    common_parser.add_argument(
        "--sales-start",
        type=date.fromisoformat,
        default=DEFAULT_SETTINGS.sales_start,
        help="the first day from which the order lines are complete",
    )
    common_parser.add_argument(
        "--fact-store", help="read the lines and orders from this folder"
    )
    common_parser.add_argument(
        "--activity-index", help="read users' histories from this folder"
    )
    common_parser.add_argument(
        "--order-bitmaps", help="count warehouses' orders in this folder"
    )
    common_parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )

    parser = argparse.ArgumentParser("dayzero", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job and show its result"
    )
    run_parser.add_argument(
        "job", choices=available_jobs(), metavar="job", help="a name from `list`"
    )
    run_parser.add_argument(
        "--out", help="folder for the result and the job's own tables"
    )
    run_parser.add_argument(
        "--every", help="keep a stream running, with this time between batches"
    )
    run_parser.add_argument(
        "--open-ended",
        action="store_true",
        help="let the user history take in today's orders too",
    )
    run_parser.add_argument("--rows", type=int, default=20, help="rows to show")
    run_parser.set_defaults(command=_cmd_run)

    load_parser = subparsers.add_parser(
        "load", parents=[common_parser], help="update the fact store"
    )
    load_parser.add_argument("--out", required=True, help="folder of the fact store")
    load_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="leave earlier days unread",
    )
    load_parser.add_argument(
        "--buckets", type=int, help="arrange the store in so many buckets by order"
    )
    load_parser.set_defaults(command=_load)

    stale_parser = subparsers.add_parser(
        "stale", parents=[common_parser], help="list campaigns with new lines"
    )
    stale_parser.add_argument("--out", required=True, help="folder of the result store")
    stale_parser.set_defaults(command=_cmd_stale)

    changed_parser = subparsers.add_parser(
        "changed", parents=[common_parser], help="list inputs that have changed"
    )
    changed_parser.add_argument(
        "--out", required=True, help="folder of the result store"
    )
    changed_parser.set_defaults(command=_cmd_changed)

    export_parser = subparsers.add_parser(
        "export", parents=[common_parser], help="update the result store"
    )
    export_parser.add_argument(
        "--out", required=True, help="folder of the result store"
    )
    export_parser.add_argument(
        "--force", action="store_true", help="recompute frozen campaigns too"
    )
    export_parser.add_argument(
        "--thaw", action="store_true", help="recompute those with late lines too"
    )
    export_parser.add_argument(
        "--recheck",
        action="store_true",
        help="recompute those with any changed input too",
    )
    export_parser.add_argument(
        "--wave-start",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="commit the campaigns before this promo day first; may be repeated",
    )
    layout_group = export_parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--headlines", action="store_true", help="store only the key sections"
    )
    layout_group.add_argument(
        "--dashboard", action="store_true", help="publish the dashboard file too"
    )
    export_parser.set_defaults(command=_cmd_export)

    measure_parser = subparsers.add_parser(
        "measure", parents=[common_parser], help="measure products on a day"
    )
    measure_parser.add_argument(
        "--products", type=int, nargs="+", required=True, help="product ids"
    )
    measure_parser.add_argument(
        "--day", required=True, help="the promo day, as yyyy-MM-dd"
    )
    measure_parser.add_argument(
        "--page", action="store_true", help="answer with all nine panels"
    )
    measure_parser.set_defaults(command=_cmd_measure)
    return parser
