"""Registry of the standard reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from accountlens.queries import (
    audits,
    baskets,
    dashboard,
    deliveries,
    estimates,
    identity,
    predictions,
    profile,
    publishing,
    revenue,
    support,
)

Report = Callable[[SparkSession, str], DataFrame]

_REPORT_MODULES = (
    profile,
    publishing,
    deliveries,
    dashboard,
    audits,
    revenue,
    support,
    baskets,
    estimates,
    identity,
    predictions,
)


def standard_reports() -> dict[str, Report]:
    """Return every function defined in the report modules, keyed by name."""
    return {
        name: member
        for module in _REPORT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
