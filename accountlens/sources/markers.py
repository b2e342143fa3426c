"""Marker strings that represent missing values in exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

# The empty field and the missing-value markers that pandas recognises by default.
MISSING_VALUE_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_marker(
    column: Column, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Replace values that exactly match one of the markers with null."""
    return when(~column.isin(*markers), column) if markers else column
