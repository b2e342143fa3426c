"""Run the batch job over many delivered folders at once.

Instead of looping over folders, ``folder_id`` is added to every grouping and join key, so thousands of small
businesses share the same few Spark stages and a single large one is still distributed across many tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_position,
    col,
    count_if,
    get,
    lit,
    transform,
)

from accountlens.functions.aggregates import or_zero
from accountlens.functions.rules import DEFAULT_RULES, Rules
from accountlens.jobs.batch import build_profile
from accountlens.operators.joins import lookup_join
from accountlens.plans.cleaning import clean_sources
from accountlens.plans.delivered import run_file_checks, compute_folder_status
from accountlens.plans.profile import COMPUTED_COLUMNS
from accountlens.plans.quality import CHECKS, unpivot_checks, report_sort_key
from accountlens.plans.summaries import (
    KPIS,
    unpivot_metrics,
    category_revenue,
    compute_kpis,
    metric_sort_key,
    region_revenue,
)
from accountlens.session import run_concurrently
from accountlens.sources.datasets import (
    CUSTOMERS,
    DATASETS,
    SOURCE_ROW,
    Dataset,
    Sources,
)
from accountlens.sources.decoding import (
    blocks_to_cells,
    blocks_to_table,
    get_file_outcomes,
)
from accountlens.sources.deliveries import (
    decode_all,
    decode_sources,
    compute_source_status,
)
from accountlens.sources.published import (
    EXTRA_NAMES,
    EXTRA_VALUES,
    write_csv,
    write_csv_per_group,
)
from accountlens.workspace import as_step, materialize

logger = logging.getLogger(__name__)

_FOLDER_KEYS = ["folder_id"]


class _FolderSources(NamedTuple):
    """Each folder's validation status, the valid folders, and the decoded blocks of their three sources."""

    verdicts: DataFrame
    usable: DataFrame
    blocks: Mapping[Dataset, DataFrame]


@as_step
def run_folders(
    files: DataFrame, output_folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the five results for every valid folder and return each folder's status and KPIs.

    Each result has a subfolder for every valid ``folder_id``, with a header even if it has no rows. Invalid
    folders are listed in ``failed_folders`` with the reason they failed.
    """
    folder_status, valid_folders, _ = deliveries = _load_folder_sources(files)
    report, (orders, profile), _ = run_concurrently(
        files.sparkSession,
        lambda: _audit_folders(deliveries, output_folder),
        lambda: _build_profiles(deliveries, rules),
        lambda: report_problems(folder_status, output_folder, "failed_folders"),
    )
    kpis = materialize(_compute_kpis(valid_folders, profile))
    summaries = {
        "kpi_summary": (
            unpivot_metrics(kpis.drop("risk_rows"), _FOLDER_KEYS),
            metric_sort_key(),
        ),
        "region_revenue": (region_revenue(profile, _FOLDER_KEYS), "region"),
        "category_revenue": (
            category_revenue(orders, _FOLDER_KEYS),
            "product_category",
        ),
    }
    writes = [
        partial(write_csv_per_group, df, valid_folders, output_folder, name, [sort_key])
        for name, (df, sort_key) in summaries.items()
    ]
    run_concurrently(
        files.sparkSession,
        partial(_publish_profiles, profile, deliveries, output_folder),
        *writes,
    )

    outcomes = folder_status.join(_order_counts(report), _FOLDER_KEYS, "left").join(
        kpis, _FOLDER_KEYS, "left"
    )
    return outcomes.select(
        *_FOLDER_KEYS, "status", "raw_orders", "duplicate_orders", *KPIS, "risk_rows"
    )


def publish_folder_profiles(
    files: DataFrame, output_folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish only the profile for every valid folder and return all profile rows with their ``row_no``.

    Extra columns in a CRM file are published under their own names and returned as arrays of names and values.
    """
    deliveries = _load_folder_sources(files)
    _, profile = _build_profiles(deliveries, rules)
    _publish_profiles(profile, deliveries, output_folder)
    row_no = col(SOURCE_ROW).alias("row_no")
    return profile.select(
        *_FOLDER_KEYS,
        row_no,
        *CUSTOMERS.columns,
        *COMPUTED_COLUMNS,
        EXTRA_NAMES,
        EXTRA_VALUES,
    )


def _load_folder_sources(files: DataFrame) -> _FolderSources:
    blocks = materialize(decode_sources(files))
    folder_status = materialize(
        compute_folder_status(compute_source_status(files, blocks))
    )
    valid_folders = folder_status.filter(col("status") == "ok").select(*_FOLDER_KEYS)
    blocks = lookup_join(blocks, valid_folders, _FOLDER_KEYS, "left_semi")
    by_dataset = {
        dataset: blocks.filter(col("dataset") == dataset.name) for dataset in DATASETS
    }
    return _FolderSources(folder_status, valid_folders, by_dataset)


def _extra_column_names(header: Column) -> Column:
    """Return the distinct header names that are not part of the profile schema."""
    return array_except(
        array_compact(header), lit([*CUSTOMERS.columns, *COMPUTED_COLUMNS])
    )


def _build_profiles(
    deliveries: _FolderSources, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    def load_dataset(dataset: Dataset) -> DataFrame:
        extras_column = "rest" if dataset is CUSTOMERS else None
        table = blocks_to_table(
            deliveries.blocks[dataset],
            _FOLDER_KEYS,
            dataset.columns,
            rest=extras_column,
        )
        return table.withColumnRenamed("row_no", SOURCE_ROW)

    raw = Sources(*map(load_dataset, DATASETS))
    names = _extra_column_names(col("rest.name"))
    values = transform(
        names,
        lambda name: get(
            "rest.value", array_position("rest.name", name).cast("int") - 1
        ),
    )
    customers = raw.customers.withColumns(
        {EXTRA_NAMES: names, EXTRA_VALUES: values}
    ).drop("rest")
    return build_profile(
        clean_sources(raw._replace(customers=customers), _FOLDER_KEYS),
        rules,
        _FOLDER_KEYS,
    )


def _publish_profiles(
    profile: DataFrame, deliveries: _FolderSources, output_folder: str
) -> None:
    crm_files = get_file_outcomes(deliveries.blocks[CUSTOMERS])
    folders = crm_files.select(
        *_FOLDER_KEYS, _extra_column_names(col("header")).alias(EXTRA_NAMES)
    )
    write_csv_per_group(
        profile, folders, output_folder, "customer_profile", [SOURCE_ROW]
    )


def _audit_folders(deliveries: _FolderSources, output_folder: str) -> DataFrame:
    """Publish and return the data quality report for every valid folder."""
    dataset_reports = [
        unpivot_checks(
            run_file_checks(blocks, _FOLDER_KEYS, CHECKS[dataset.name]),
            dataset.name,
            _FOLDER_KEYS,
        )
        for dataset, blocks in deliveries.blocks.items()
    ]
    report = materialize(reduce(DataFrame.unionByName, dataset_reports))
    write_csv_per_group(
        report, deliveries.usable, output_folder, "quality_report", [report_sort_key()]
    )
    return report


def _compute_kpis(folders: DataFrame, profile: DataFrame) -> DataFrame:
    """Compute the KPIs and at-risk row count per folder, including folders with no customers."""
    kpis = folders.join(
        compute_kpis(profile, _FOLDER_KEYS, [count_if("risk_flag").alias("risk_rows")]),
        _FOLDER_KEYS,
        "left",
    )
    return kpis.withColumns(
        {
            name: or_zero(name)
            for name in ("customers", "total_net_revenue", "risk_rows")
        }
    )


def _order_counts(report: DataFrame) -> DataFrame:
    return (
        report.filter(col("dataset") == "orders")
        .groupBy(*_FOLDER_KEYS)
        .pivot("check", ["total_rows", "duplicate_order_id"])
        .sum("count")
        .withColumnsRenamed(
            {"total_rows": "raw_orders", "duplicate_order_id": "duplicate_orders"}
        )
    )


def inspect_folders(files: DataFrame, output_folder: str) -> DataFrame:
    """Return the resolved file, load status, row count and columns for each source in each folder.

    Load failures are written to ``source_problems`` with their reasons.
    """
    sources = materialize(compute_source_status(files, decode_sources(files)))
    report_problems(
        sources.drop("row_count", "header"), output_folder, "source_problems"
    )
    return sources.withColumn("column_names", array_join("header", ",", "")).drop(
        "header", "problem"
    )


def extract_cells(files: DataFrame, extension: str, output_folder: str) -> DataFrame:
    """Extract the cells of all files whose name ends in ``extension``. Failures are listed in ``unreadable_files``."""
    blocks = materialize(decode_all(files.filter(col("file_name").endswith(extension))))
    report_problems(
        get_file_outcomes(blocks).drop("row_count", "header"),
        output_folder,
        "unreadable_files",
    )
    return blocks_to_cells(blocks, ["file_id"])


def report_problems(outcomes: DataFrame, output_folder: str, name: str) -> None:
    """Publish the rows with a non-null ``problem`` and log their count."""
    problems = outcomes.dropna(subset="problem")
    write_csv(problems, output_folder, name)
    if count := problems.count():
        logger.warning(
            "%d %s, listed in %s", count, name.replace("_", " "), output_folder
        )
