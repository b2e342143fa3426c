"""Standalone data quality audit for checking raw exports before downstream processing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from accountlens.plans.quality import quality_report, report_sort_key
from accountlens.sources.datasets import DATASETS, SOURCE_ROW, Sources
from accountlens.sources.published import read_output, write_csv

logger = logging.getLogger(__name__)

REPORT_NAME = "quality_report"


def audit_sources(
    raw: Sources, output_folder: str, order_id_count: int | None = None
) -> DataFrame:
    """Count data quality issues in the raw exports, publish the counts as ``quality_report`` and return them.

    Also logs each source's row count and columns. ``order_id_count`` is passed through to :func:`quality_report`.
    """
    write_csv(
        quality_report(raw, order_id_count),
        output_folder,
        REPORT_NAME,
        [report_sort_key()],
        one_file=True,
    )
    report = read_output(raw.orders.sparkSession, output_folder, REPORT_NAME).drop(
        SOURCE_ROW
    )
    row_counts = dict(
        report.filter(col("check") == "total_rows").select("dataset", "count").collect()
    )
    for dataset, source in zip(DATASETS, raw):
        columns = ", ".join(source.drop(SOURCE_ROW).columns)
        logger.info(
            "Source %s has %d rows and the columns %s",
            dataset.name,
            row_counts[dataset.name],
            columns,
        )
    return report
