"""Calendar fields of trip timestamps, read in the session's wall-clock zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_date(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def month_number(c: Column | str) -> Column:
    """Month 1-12; the same month of different years gives the same number."""
    return F.month(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(_col(c), "month")


def hour_of_day(c: Column | str) -> Column:
    return F.hour(_col(c))
