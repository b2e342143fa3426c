"""Customer analytics on Apache Spark: audit, clean and profile orders, customers and support tickets."""

import sys

from pyspark import cloudpickle

from accountlens.functions.dates import Period
from accountlens.functions.rules import Rules
from accountlens.jobs.batch import run_batch
from accountlens.plans.cleaning import (
    clean_customers,
    clean_orders,
    clean_sources,
    clean_tickets,
)
from accountlens.plans.profile import customer_profile
from accountlens.plans.quality import quality_report
from accountlens.plans.repair import repair_sources
from accountlens.plans.selection import Selection, select_customers
from accountlens.plans.summaries import category_revenue, kpi_summary, region_revenue
from accountlens.session import build_session
from accountlens.sources.datasets import Sources
from accountlens.sources.discovery import load_sources

__all__ = [
    "Period",
    "Rules",
    "Selection",
    "Sources",
    "build_session",
    "category_revenue",
    "clean_customers",
    "clean_orders",
    "clean_sources",
    "clean_tickets",
    "customer_profile",
    "kpi_summary",
    "load_sources",
    "quality_report",
    "region_revenue",
    "repair_sources",
    "run_batch",
    "select_customers",
]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
