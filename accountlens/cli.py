"""Command-line interface for the jobs: ``python -m accountlens <command> --help``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from accountlens.errors import AccountLensError
from accountlens.functions.parsing import COMMON_DATE_FORMATS, ISO
from accountlens.functions.rules import DEFAULT_RULES, Rules
from accountlens.incremental.merge import merge_orders, upsert_customers
from accountlens.incremental.profile import refresh_profile
from accountlens.jobs.audit import audit_sources
from accountlens.jobs.backfill import backfill_profile
from accountlens.jobs.batch import run_batch, run_workbooks
from accountlens.jobs.compare import compare_runs
from accountlens.jobs.dashboard import open_dashboard
from accountlens.jobs.erasure import SourceStore, erase_closed_accounts
from accountlens.jobs.folders import run_folders
from accountlens.jobs.quarantine import quarantine_orders
from accountlens.plans.changes import REVENUE_TOLERANCE
from accountlens.plans.cleaning import clean_sources
from accountlens.plans.quality import report_sort_key
from accountlens.plans.repair import repair_sources
from accountlens.plans.selection import Selection
from accountlens.queries.catalog import standard_reports
from accountlens.session import build_session
from accountlens.sources import filesystem
from accountlens.sources.datasets import CUSTOMERS, ORDERS, TICKETS, Dataset
from accountlens.sources.decoding import scan_files, stream_files
from accountlens.sources.discovery import load_sources, resolve_source
from accountlens.sources.positions import with_delivery_position
from accountlens.sources.published import write_table
from accountlens.streaming import alerts, files, follow_ups, orders, support
from accountlens.streaming.runtime import read_landing_stream

_MAX_DISPLAY_ROWS = 50
_STREAMS = ("files", "orders", "revenue", "alerts", "watch-list", "follow-ups")


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit, clean and profile one data folder, and publish the five CSV results."""
    if args.repair:
        clean = partial(
            repair_sources, date_formats=[*args.date_format, *COMMON_DATE_FORMATS]
        )
    else:
        clean = partial(clean_sources, date_formats=[ISO, *args.date_format])
    results = run_batch(spark, args.data, args.output, _rules_from_args(args), clean)
    _show(results.quality_report.orderBy(report_sort_key()))


def _run_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the batch job from a data folder that holds a folder of workbooks for each export."""
    _show(
        run_workbooks(
            spark, args.data, args.output, _rules_from_args(args)
        ).quality_report.orderBy(report_sort_key())
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run data quality checks on the raw exports and publish only the quality report."""
    _show(
        audit_sources(load_sources(spark, args.data), args.output).orderBy(
            report_sort_key()
        )
    )


def _run_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the batch job for every folder under the data folder."""
    _show(
        run_folders(scan_files(spark, args.data), args.output, _rules_from_args(args))
        .groupBy("status")
        .count()
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Filter the published profile, show its dashboard metrics and export the matching rows."""
    filters = args.region, args.tier, args.risk_only, args.segment, args.industry
    metrics = open_dashboard(
        spark, args.data, args.output, Selection(*filters) if any(filters) else None
    )
    _show(metrics.orderBy(metrics.panel == "category", "panel", metrics.value.desc()))


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the profile in the output folder with that of an earlier run, given as the data folder."""
    _show(
        compare_runs(spark, args.data, args.output, args.min_difference)
        .groupBy("change")
        .count()
    )


def _run_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the orders into accepted and quarantined ones."""
    quarantine_orders(
        *(resolve_source(spark, args.data, dataset) for dataset in (ORDERS, CUSTOMERS)),
        args.output,
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a profile snapshot as of the start of each given date."""
    backfill_profile(
        clean_sources(load_sources(spark, args.data)),
        args.as_of,
        args.output,
        _rules_from_args(args),
    )


def _run_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the data folder's exports into a new store that supports customer erasure."""
    SourceStore(spark, args.output).create(load_sources(spark, args.data))


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase closed accounts from the store given as the data folder, and publish the results without them."""
    erasure_log = erase_closed_accounts(
        SourceStore(spark, args.data), args.cutoff, args.output, _rules_from_args(args)
    )
    _show(erasure_log.groupBy().sum())


def _run_merge_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the data folder's orders into the cleaned orders stored in the output folder."""
    merge_orders(
        with_delivery_position(resolve_source(spark, args.data, ORDERS), args.number),
        args.output,
    )


def _run_upsert_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the data folder's CRM rows into the customer master stored in the output folder."""
    upsert_customers(
        with_delivery_position(
            resolve_source(spark, args.data, CUSTOMERS), args.number
        ),
        args.output,
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the data folder as the next increment of the profile stored in the output folder."""
    refresh_profile(
        load_sources(spark, args.data), args.number, args.output, _rules_from_args(args)
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the data folder, reading delivered files or Parquet files in a subfolder per source."""

    def read_stream(dataset: Dataset) -> DataFrame:
        return read_landing_stream(
            spark,
            filesystem.join(args.data, dataset.stem),
            dataset.schema,
            args.files_per_batch,
        )

    match args.job:
        case "files":
            start_query = partial(
                files.start_order_files,
                stream_files(spark, args.data, args.files_per_batch),
            )
        case "orders":
            start_query = partial(orders.start_clean_orders, read_stream(ORDERS))
        case "revenue":
            customers = resolve_source(spark, args.data, CUSTOMERS)
            start_query = partial(
                orders.start_daily_region_revenue, read_stream(ORDERS), customers
            )
        case "alerts":
            start_query = partial(
                alerts.start_tier_alerts,
                read_stream(ORDERS),
                rules=_rules_from_args(args),
            )
        case "watch-list":
            start_query = partial(
                support.start_watch_list,
                read_stream(TICKETS),
                rules=_rules_from_args(args),
            )
        case _:
            start_query = partial(
                follow_ups.start_tickets_after_orders,
                read_stream(ORDERS),
                read_stream(TICKETS),
            )
    start_query(folder=args.output, every=args.every).awaitTermination()


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one of the standard reports over a folder of Parquet tables."""
    write_table(
        standard_reports()[args.name](spark, args.data), args.output, args.name
    ).show()


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _rules_from_args(args: argparse.Namespace) -> Rules:
    return Rules(
        args.high_revenue, args.medium_revenue, args.score_below, args.days_above
    )


def _build_rules_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("rules").add_argument
    add(
        "--high-revenue",
        type=Decimal,
        default=DEFAULT_RULES.high_revenue,
        help="the High tier starts here",
    )
    add(
        "--medium-revenue",
        type=Decimal,
        default=DEFAULT_RULES.medium_revenue,
        help="the Medium tier starts here",
    )
    add(
        "--score-below",
        type=float,
        default=DEFAULT_RULES.score_below,
        help="a lower mean score is a risk",
    )
    add(
        "--days-above",
        type=float,
        default=DEFAULT_RULES.days_above,
        help="a longer mean resolution is a risk",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="accountlens", description="Customer analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument("data", help="folder to read from")
        subparser.add_argument("output", help="folder that holds the results")
        subparser.set_defaults(run=handler)
        return subparser

    rules = _build_rules_parser()
    repeatable = {"action": "append", "default": []}
    batch = add_command("batch", _batch, rules)
    batch.add_argument(
        "--date-format",
        **repeatable,
        help="a format beside ISO, such as dd/MM/yyyy; may be repeated",
    )
    batch.add_argument(
        "--repair",
        action="store_true",
        help="also mend ids, spellings, repeats and impossible values",
    )
    add_command("workbooks", _run_workbooks, rules)
    add_command("audit", _run_audit)
    add_command("folders", _run_folders, rules)
    dashboard = add_command("dashboard", _run_dashboard)
    for name in ("region", "tier", "segment", "industry"):
        dashboard.add_argument(
            f"--{name}", **repeatable, help=f"keep this {name}; may be repeated"
        )
    dashboard.add_argument(
        "--risk-only", action="store_true", help="keep only the customers at risk"
    )
    compare = add_command("compare", _compare)
    compare.add_argument(
        "--min-difference",
        type=Decimal,
        default=REVENUE_TOLERANCE,
        help="revenues this far apart differ",
    )
    add_command("store", _run_store)
    add_command("erase", _run_erase, rules).add_argument(
        "cutoff", type=date.fromisoformat, help="silent since, as yyyy-MM-dd"
    )
    add_command("quarantine", _run_quarantine)
    add_command("backfill", _run_backfill, rules).add_argument(
        "as_of", nargs="+", type=date.fromisoformat, help="yyyy-MM-dd"
    )
    for incremental in (
        add_command("merge-orders", _run_merge_orders),
        add_command("upsert-customers", _run_upsert_customers),
        add_command("refresh", _run_refresh, rules),
    ):
        incremental.add_argument(
            "number", type=int, help="the delivery's place among all deliveries, from 0"
        )
    stream = add_command("stream", _run_stream, rules)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help='keep running, with a batch this often, such as "1 minute"'
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="take at most this many files into one batch",
    )
    reports = list(standard_reports())
    add_command("report", _run_report).add_argument(
        "name", choices=reports, metavar="name", help=", ".join(reports)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("accountlens").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except AccountLensError as error:
        print(f"accountlens: {error}", file=sys.stderr)
        return 1
    return 0
