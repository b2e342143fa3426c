"""Lenient parsers for exported text: invalid numbers and dates become null, and no rows are dropped.

Spark's casts accept values that are invalid in an export (``12d``, ``0x1p3``, ``NaN``, a bare year), so a regex
validates the format before casting. The regex is more expensive than the cast, so common inputs take a fast path
in which a few character checks rule out everything the cast would wrongly accept.
"""

from __future__ import annotations

import re
import string
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, octet_length, regexp_replace, when

from accountlens.functions.text import has_char_at

ISO = "iso"
# ISO plus the two slash-separated date formats used by the source systems.
COMMON_DATE_FORMATS = (ISO, "yyyy/MM/dd", "dd/MM/yyyy")

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_ISO_DATE_PATTERN = (
    r"\A\s*+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?)?\s*+\z"
)
_DATE_FIELD_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss")
_ZERO_THRESHOLD = 1e-39


def to_number(value: Column) -> Column:
    """Parse a finite double, returning null if invalid."""
    text = value.cast("string")
    number = when(_is_safe_number_cast(text), text.try_cast("double"))
    return when(F.abs(number) <= sys.float_info.max, number)


def to_decimal(value: Column, decimal_type: str) -> Column:
    """Parse as ``decimal_type``, rounding half away from zero. Return null on invalid input or overflow."""
    text = value.cast("string")
    # Rescaling a number like 1e-999999999 fails even in try_cast, so such values are read as zero directly.
    is_near_zero = (text.contains("e") | text.contains("E")) & (
        F.abs(text.try_cast("double")) < _ZERO_THRESHOLD
    )
    return when(
        _is_safe_number_cast(text),
        when(is_near_zero, "0").otherwise(text).try_cast(decimal_type),
    )


def to_datetime(value: Column, formats: Sequence[str] = (ISO,)) -> Column:
    """Parse a timestamp without time zone using the first matching format in ``formats``.

    ``"iso"`` matches a valid ``yyyy-MM-dd`` date with an optional time. Other formats use the fields
    ``yyyy``, ``MM``, ``dd`` and optionally ``HH``, ``mm``, ``ss``, each requiring exactly that many digits.
    """
    return coalesce(
        *[_parse_date(value.cast("string"), date_format) for date_format in formats]
    )


def detect_date_format(value: Column, formats: Sequence[str]) -> Column:
    """Return the format that :func:`to_datetime` uses for the value, or null if none matches."""
    return coalesce(
        *[when(to_datetime(value, [fmt]).isNotNull(), fmt) for fmt in formats]
    )


def _parse_date(text: Column, date_format: str) -> Column:
    if date_format != ISO:
        return _reformat_as_iso(text, date_format).try_cast("timestamp_ntz")
    return when(_is_safe_date_cast(text), text.try_cast("timestamp_ntz"))


def _is_safe_number_cast(text: Column) -> Column:
    """Check whether ``text`` is safe to cast to a number.

    Non-hexadecimal ASCII that starts like a number and ends in a digit skips the regex: it is valid or fails the cast.
    """
    is_ascii = F.length(text) == octet_length(text)
    fast_path = (
        (text >= "+")
        & has_char_at(text, -1, string.digits)
        & is_ascii
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return fast_path | text.rlike(_NUMBER_PATTERN)


def _is_safe_date_cast(text: Column) -> Column:
    """Check whether ``text`` is safe to cast to a timestamp.

    Text with the expected length and separator positions skips the regex: it cannot have a short field or time zone.
    """
    length = octet_length(text)
    has_date = (text >= "1") & has_char_at(text, 5, "-") & has_char_at(text, 8, "-")
    has_time = (
        (length == 19)
        & has_char_at(text, 11, " T")
        & has_char_at(text, 14, ":")
        & has_char_at(text, 17, ":")
    )
    fast_path = (
        has_date & ((length == 10) | has_time) & has_char_at(text, -1, string.digits)
    )
    return fast_path | text.rlike(_ISO_DATE_PATTERN)


def _reformat_as_iso(text: Column, date_format: str) -> Column:
    """Rewrite a date string in ISO format. Unlike ``to_timestamp``, this does not depend on the session time zone."""
    fields = _DATE_FIELD_PATTERN.findall(date_format)
    if not {"yyyy", "MM", "dd"} <= set(fields) or len(fields) != len(set(fields)):
        raise ValueError(
            f"A date format needs yyyy, MM and dd, and no field twice: {date_format!r}"
        )
    format_regex = _DATE_FIELD_PATTERN.sub(
        lambda field: rf"(?<{field[0]}>\d{{{len(field[0])}}})", re.escape(date_format)
    )
    pattern = rf"\A\s*{format_regex}\s*\z".replace("(?<yyyy>", "(?!0000)(?<yyyy>")
    replacement = _DATE_FIELD_PATTERN.sub(
        lambda field: f"${{{field[0]}}}" if field[0] in fields else "00",
        "yyyy-MM-dd HH:mm:ss",
    )
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
