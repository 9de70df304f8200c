"""Parsing of trip values that arrive as text.

Lenient parsers return null for text they cannot read; the ``*_is_valid``
predicates state the strict rules, so a strict load can first report every
offending value and then fail instead of stopping at the first bad row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV export timestamps, for example "05/01/2023 12:05:00 AM".
US_TIMESTAMP_FORMAT = "MM/dd/yyyy hh:mm:ss a"
# Two-digit month, day, hour, minute and second, four-digit year, AM or PM.
US_TIMESTAMP_SHAPE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$"
# An integer: optional sign, then digits.
INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"
# A decimal number once grouping commas are removed; blanks around it and a short exponent are allowed.
DECIMAL_SHAPE = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_timestamp(c: Column | str) -> Column:
    """``MM/dd/yyyy hh:mm:ss a`` text to a timestamp; 12 AM is hour 0, 12 PM hour 12.

    Only the exact shape with padded fields is read (``US_TIMESTAMP_SHAPE``);
    anything else is null. The pattern parser already insists on fixed-width
    ASCII fields, real dates and nothing around them, but reads the marker
    without regard to case, so the marker is checked separately, which is
    cheaper than matching the whole shape.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(US_TIMESTAMP_FORMAT))
    return F.when(F.substring(c, -2, 2).isin("AM", "PM"), parsed)


def us_timestamp_is_valid(c: Column | str) -> Column:
    """True for null and for text that ``parse_us_timestamp`` reads."""
    c = _col(c)
    return c.isNull() | parse_us_timestamp(c).isNotNull()


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO wall-clock text such as ``2023-05-01T00:05:00.000``; unreadable is null."""
    return _col(c).try_cast("timestamp")


def _number(c: Column) -> Column:
    """The text if all of it is a plain number, else null; casts alone also read ``12d`` and ``NaN``."""
    return F.when(c.rlike(DECIMAL_SHAPE), c)


def parse_float32(c: Column | str) -> Column:
    """Numeric text to a 32-bit float, as the core tables store it."""
    return _number(_col(c)).try_cast("float")


def parse_int_lenient(c: Column | str) -> Column:
    """Integer text to INT; other numeric text (``1.0``) truncates toward zero."""
    c = _number(_col(c))
    return F.coalesce(c.try_cast("int"), c.try_cast("double").try_cast("int"))


def integer_text_is_valid(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | (c.rlike(INTEGER_SHAPE) & c.try_cast("int").isNotNull())


def _strip_grouping(c: Column) -> Column:
    return F.regexp_replace(c, ",", "")


def parse_grouped_number(c: Column | str) -> Column:
    """Text with thousands commas (``1,234.50``) to DOUBLE; unreadable is null."""
    return _number(_strip_grouping(_col(c))).try_cast("double")


def grouped_number_is_valid(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | _strip_grouping(c).rlike(DECIMAL_SHAPE)
