"""Human-readable number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(c: Column | str, decimals: int = 2) -> Column:
    """Fixed decimals with thousands commas, rounding half to even: ``1,309.80``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_number(c, decimals)
