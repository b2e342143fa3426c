"""Intervals and calendar arithmetic on timestamps without time zone, where a day always has 24 hours."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_part,
    datediff,
    floor,
    lit,
    make_dt_interval,
)

SECONDS_PER_HOUR = 3600
_EPOCH = date(1970, 1, 1)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_literal(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return lit(day.isoformat()).cast("date")


def hours_interval(hours: int) -> Column:
    """Return a day-time interval of the given number of hours."""
    return make_dt_interval(hours=lit(hours))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def resolution_days(start: Column, end: Column) -> Column:
    """Return the elapsed days, rounded down: two hours spanning midnight give 0, and minus one hour gives -1."""
    interval = end - start
    truncated_days = date_part(lit("DAY"), interval)
    return (
        truncated_days - (interval < make_dt_interval(truncated_days)).cast("int")
    ).cast("bigint")


def time_bucket(timestamp: Column, bucket_hours: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the epoch."""
    return floor(
        floor(elapsed_seconds(start_of_day(_EPOCH), timestamp))
        / (bucket_hours * SECONDS_PER_HOUR)
    )


def calendar_months_between(start: date, timestamp: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``timestamp``, ignoring the day of the month."""
    return (F.year(timestamp) - start.year) * 12 + (F.month(timestamp) - start.month)


def shift_months(first_of_month: date, months: int) -> date:
    """Return the first day of the month offset by ``months``, which may be negative."""
    year, month = divmod(
        first_of_month.year * 12 + first_of_month.month - 1 + months, 12
    )
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A range of whole calendar months, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start.day != 1 or self.end.day != 1 or self.start >= self.end:
            raise ValueError(
                f"A period runs from the first of a month to the first of a later one: {self}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def months(self) -> int:
        return (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )

    def holds(self, timestamp: Column) -> Column:
        """Check whether ``timestamp`` falls within the period."""
        return (timestamp >= start_of_day(self.start)) & (
            timestamp < start_of_day(self.end)
        )

    def day_number(self, timestamp: Column) -> Column:
        """Return the zero-based day offset of ``timestamp`` from the start of the period."""
        return datediff(timestamp.cast("date"), day_literal(self.start))

    def day(self, offset: Column) -> Column:
        """Convert a :meth:`day_number` offset back to a date."""
        return date_add(day_literal(self.start), offset.cast("int"))

    def month_number(self, timestamp: Column) -> Column:
        """Return the zero-based month offset of ``timestamp`` from the start of the period."""
        return calendar_months_between(self.start, timestamp)

    def month(self, offset: Column) -> Column:
        """Convert a :meth:`month_number` offset to the first day of that month."""
        return add_months(day_literal(self.start), offset.cast("int"))

    def days_until_end(self, timestamp: Column) -> Column:
        """Return the number of calendar days from ``timestamp`` to the end of the period."""
        return datediff(day_literal(self.end), timestamp.cast("date"))
