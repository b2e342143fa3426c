"""Main batch job: audit and clean the three exports, build and aggregate the profile, and publish five CSV results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from accountlens.errors import NotPublishedError
from accountlens.functions.aggregates import total
from accountlens.functions.rules import DEFAULT_RULES, Rules
from accountlens.jobs.audit import audit_sources
from accountlens.plans.cleaning import clean_sources
from accountlens.plans.profile import customer_profile
from accountlens.plans.summaries import (
    Summaries,
    unpivot_metrics,
    metric_sort_key,
    build_summaries,
)
from accountlens.session import run_concurrently
from accountlens.sources.datasets import SOURCE_ROW, Sources
from accountlens.sources.decoding import scan_files
from accountlens.sources.discovery import load_sources
from accountlens.sources.published import read_output, write_csv
from accountlens.sources.workbook_export import load_sources_from_workbooks
from accountlens.workspace import materialize

logger = logging.getLogger(__name__)

_ORDER_COLUMNS_USED = (
    "order_id",
    "customer_id",
    "order_date",
    "product_category",
    "net_revenue",
)


class Results(NamedTuple):
    """The outputs of a batch run. Field names match the result names in the output folder."""

    quality_report: DataFrame
    customer_profile: DataFrame
    kpi_summary: DataFrame
    region_revenue: DataFrame
    category_revenue: DataFrame


def run_batch(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    rules: Rules = DEFAULT_RULES,
    clean: Callable[[Sources], Sources] = clean_sources,
) -> Results:
    """Run the batch job and return its results, overwriting those of any earlier or interrupted run.

    A missing source or column fails the job before anything is written, and a failed write raises an error.
    Override ``clean`` to support more date formats or to use ``repair_sources``.
    """
    return publish_results(
        load_sources(spark, data_folder), output_folder, rules, clean
    )


def run_workbooks(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    rules: Rules = DEFAULT_RULES,
) -> Results:
    """Run the batch job on a data folder containing a subfolder of workbooks named after each export."""
    return publish_results(
        load_sources_from_workbooks(scan_files(spark, data_folder)),
        output_folder,
        rules,
    )


def publish_results(
    raw: Sources,
    output_folder: str,
    rules: Rules = DEFAULT_RULES,
    clean: Callable[[Sources], Sources] = clean_sources,
) -> Results:
    """Audit, clean and profile the loaded exports, then publish and return the results."""
    raw.check_columns()
    cleaned = clean(raw)
    orders = _materialize_orders(cleaned)
    # Default cleaning keeps one row per raw order id, so the audit can reuse the count instead of deduplicating again.
    uses_default_cleaning = getattr(clean, "func", clean) is clean_sources

    def publish_profile_and_summaries() -> tuple[DataFrame, Summaries]:
        profile = materialize(
            customer_profile(orders, cleaned.customers, cleaned.tickets, rules)
        )
        summaries = build_summaries(profile, orders)
        save_outputs(profile, summaries, output_folder)
        return profile, summaries

    report, (profile, summaries) = run_concurrently(
        orders.sparkSession,
        lambda: audit_sources(
            raw, output_folder, orders.count() if uses_default_cleaning else None
        ),
        publish_profile_and_summaries,
    )
    logger.info("Published %s to %s", ", ".join(Results._fields), output_folder)
    return Results(report, profile, *summaries)


def build_profile(
    cleaned: Sources, rules: Rules, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned orders and the profile, both materialized because several results reuse them."""
    orders = _materialize_orders(cleaned, scope)
    return orders, materialize(
        customer_profile(orders, cleaned.customers, cleaned.tickets, rules, scope)
    )


def _materialize_orders(cleaned: Sources, scope: Sequence[str] = ()) -> DataFrame:
    columns = [
        name
        for name in cleaned.orders.columns
        if name in (*scope, *_ORDER_COLUMNS_USED)
    ]
    return materialize(cleaned.orders.select(*columns))


def save_outputs(profile: DataFrame, summaries: Summaries, folder: str) -> None:
    """Write the profile and its three summaries as sorted CSV outputs."""
    run_concurrently(
        profile.sparkSession,
        lambda: write_csv(profile, folder, "customer_profile", [SOURCE_ROW]),
        lambda: write_csv(
            summaries.kpi_summary,
            folder,
            "kpi_summary",
            [metric_sort_key()],
            one_file=True,
        ),
        lambda: write_csv(
            summaries.region_revenue, folder, "region_revenue", ["region"]
        ),
        lambda: write_csv(
            summaries.category_revenue, folder, "category_revenue", ["product_category"]
        ),
    )


def read_results(spark: SparkSession, output_folder: str) -> Results:
    """Read the five published results, preserving strings exactly as written."""
    outputs = {
        name: read_output(spark, output_folder, name, markers=())
        for name in Results._fields
    }
    if missing := [name for name, df in outputs.items() if df is None]:
        raise NotPublishedError(
            f"Not published in {output_folder}: {', '.join(missing)}. Run the batch job first."
        )
    return Results(**outputs)


def compute_control_totals(results: Results) -> DataFrame:
    """Compute control totals for reconciling runs, as rows of ``result``, ``item``, ``measure`` and ``value``.

    The small results are included in full; the profile is aggregated by value tier.
    """
    tier_totals = results.customer_profile.groupBy("value_tier").agg(
        count("*").alias("rows"),
        count_if("risk_flag").alias("risk_rows"),
        total("total_net_revenue").alias("total_net_revenue"),
    )
    metrics = Results(
        quality_report=results.quality_report.select(
            "dataset", "check", col("count").cast("double")
        ),
        customer_profile=unpivot_metrics(tier_totals, ["value_tier"]),
        kpi_summary=results.kpi_summary.select(lit("all"), "metric", "value"),
        region_revenue=unpivot_metrics(
            results.region_revenue.drop(SOURCE_ROW), ["region"]
        ),
        category_revenue=unpivot_metrics(
            results.category_revenue.drop(SOURCE_ROW), ["product_category"]
        ),
    )
    labeled_metrics = [
        df.toDF("item", "measure", "value").select(lit(name).alias("result"), "*")
        for name, df in metrics._asdict().items()
    ]
    return reduce(DataFrame.unionByName, labeled_metrics)
