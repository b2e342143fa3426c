"""Aggregate helpers that follow the reporting conventions: an empty sum is 0 and an empty mean is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

_MILLION = 1e6


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return or_zero(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    operands = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(*(operand.cast("double") for operand in operands))


def split_for_exact_sum(value: Column) -> tuple[Column, Column]:
    """Split a double into whole millionths and a remainder, to be summed separately for :func:`mean_from_split_sums`.

    Integers sum exactly in any order. Values below a million with up to six decimal places have no remainder, so
    floating-point error cannot push their mean across a threshold. The remainder preserves all other values.
    """
    millionths = when(F.abs(value) >= _MILLION, 0.0).otherwise(rint(value * _MILLION))
    return millionths, value - millionths / _MILLION


def mean_from_split_sums(
    millionths_sum: Column, remainder_sum: Column, count: Column
) -> Column:
    """Compute the mean of ``count`` values from the sums of their :func:`split_for_exact_sum` components."""
    return safe_divide(millionths_sum, count * _MILLION) + safe_divide(
        remainder_sum, count
    )
