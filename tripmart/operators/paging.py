"""Offset/limit pages in a total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pages that end before this position are taken from the start on.
NEAR = 10_000


def ordered_page(df: DataFrame, order: list[Column], offset: int, limit: int, when: str | None = None) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of ``df`` in ``order``, with their 1-based position.

    Each task keeps only its best rows up to the end of the page (a bounded top-k)
    before the merge, so the full frame is never sorted or gathered. The order must be
    total up to identical rows, or positions would not be fixed. If ``when`` names the
    timestamp that comes first in the order, ascending, a page far in is looked up by the
    rows per day and minute, and only the minutes that it spans are read and sorted.
    """
    before = 0
    if when is not None and offset + limit > NEAR:
        df, before = _around(df, when, offset, limit)
    page = df.orderBy(*order).offset(offset - before).limit(limit)
    position = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.select(position.cast("bigint").alias("position"), *df.columns)


def _around(df: DataFrame, when: str, offset: int, limit: int) -> tuple[DataFrame, int]:
    """The rows of the minutes that a page spans, and how many rows come before them.

    The counts brought to the driver are one per calendar day, then one per minute of
    the page's first and last day.
    """
    def counts(rows: DataFrame, unit: str) -> list:
        found = rows.groupBy(F.date_trunc(unit, when).alias("start")).agg(F.count(F.lit(1)).alias("rows"))
        return found.orderBy(F.col("start").asc_nulls_first()).collect()

    def spanned(found: list, passed: int) -> tuple[list, int]:
        """Those that hold a row of the page, and how many rows come before the first of them."""
        chosen, before = [], passed
        for row in found:
            if passed + row.rows <= offset:
                before = passed + row.rows
            elif passed < offset + limit:
                chosen.append(row)
            passed += row.rows
        return chosen, before

    days, before = spanned(counts(df, "day"), 0)
    if not days:
        return df.limit(0), offset
    if days[0].start is None:  # rows without a time come first
        return df.where(F.col(when).isNull() | (F.date_trunc("day", when) <= F.lit(days[-1].start))), before
    ends = [days[0].start, days[-1].start]
    minutes = counts(df.where(F.date_trunc("day", when).isin(ends)), "minute")
    first = [row for row in minutes if row.start.date() == ends[0].date()]
    later = [row for row in minutes if row.start.date() != ends[0].date()]
    between = sum(row.rows for row in days[1:-1])
    chosen, before = spanned(first, before)
    last = chosen[-1].start
    if later:
        passed = before + sum(row.rows for row in first if row.start >= chosen[0].start) + between
        last = spanned(later, passed)[0][-1].start
    inside = (F.col(when) >= F.lit(chosen[0].start)) & (F.col(when) < F.lit(last) + F.expr("INTERVAL 1 MINUTE"))
    return df.where(inside), before
