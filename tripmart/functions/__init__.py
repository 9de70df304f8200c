"""Column functions: parsing, calendar fields and formatting.

All of them build JVM-side expressions, so they stay inside whole-stage code
generation and never ship rows to Python.
"""

from tripmart.functions.calendar import hour_of_day, month_number, month_start, trip_date
from tripmart.functions.formatting import format_amount
from tripmart.functions.parsing import (
    grouped_number_is_valid,
    integer_text_is_valid,
    parse_float32,
    parse_grouped_number,
    parse_int_lenient,
    parse_iso_timestamp,
    parse_us_timestamp,
    us_timestamp_is_valid,
)

__all__ = [
    "format_amount",
    "grouped_number_is_valid",
    "hour_of_day",
    "integer_text_is_valid",
    "month_number",
    "month_start",
    "parse_float32",
    "parse_grouped_number",
    "parse_int_lenient",
    "parse_iso_timestamp",
    "parse_us_timestamp",
    "trip_date",
    "us_timestamp_is_valid",
]
