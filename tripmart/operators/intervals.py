"""Half-open time intervals: what they cover, what they leave open, and which rows lie outside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_INTERVALS = 500_000


def _reached(keys: list[str]):
    """Where the intervals that start earlier end at the latest; null before the first."""
    earlier = Window.partitionBy(*keys).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return F.max("end").over(earlier)


def _by_start(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """The longest interval from each start on; empty and reversed ones cover nothing."""
    return intervals.where("start < end").groupBy(*keys, "start").agg(F.max("end").alias("end"))


def merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """The fewest intervals (keys, start, end) that cover the same time per key; touching ones become one."""
    opens = F.coalesce(F.col("start") > F.col("reached"), F.lit(True)).cast("int")
    order = Window.partitionBy(*keys).orderBy("start")
    numbered = _by_start(intervals, keys).withColumn("reached", _reached(keys)).withColumn("part", F.sum(opens).over(order))
    merged = numbered.groupBy(*keys, "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.drop("part")


def open_intervals(whole: DataFrame, intervals: DataFrame, keys: list[str]) -> DataFrame:
    """The parts (keys, start, end) of each key's whole interval that no other interval covers, as long as possible.

    ``whole`` has one row per key. Intervals may overlap, repeat, touch or reach
    beyond the whole; a key without any is open throughout.
    """
    bounds = whole.select(*keys, F.col("start").alias("first"), F.col("end").alias("last"))
    inside = intervals.join(bounds, keys).select(
        *keys, F.greatest("start", "first").alias("start"), F.least("end", "last").alias("end")
    )
    # An empty interval at the end of the whole closes the last open part.
    closed = _by_start(inside, keys).union(bounds.select(*keys, "last", "last"))
    parts = closed.withColumn("reached", _reached(keys)).join(bounds.drop("last"), keys)
    parts = parts.withColumn("reached", F.coalesce("reached", "first")).where("reached < start")
    return parts.select(*keys, F.col("reached").alias("start"), F.col("start").alias("end"))


def rows_outside(rows: DataFrame, at: str, intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose time ``at`` lies in no interval of the same keys; a null time lies in none.

    Merged intervals are cut by calendar day, so rows meet only the few pieces of
    their own day: an equality join, whatever the lengths. The pieces are broadcast
    when they are few, so the rows stay where they are read.
    """
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = merge_intervals(intervals, keys).select(
        *(F.col(key).alias(f"covered_{key}") for key in keys),
        F.col("start").alias("covered_from"), F.col("end").alias("covered_to"),
        F.explode(F.sequence(F.to_date("start"), last_day)).alias("covered_day"),
    )
    if pieces.count() <= MAX_BROADCAST_INTERVALS:
        pieces = F.broadcast(pieces)
    inside = (F.to_date(at) == F.col("covered_day")) & (F.col(at) >= F.col("covered_from")) & (F.col(at) < F.col("covered_to"))
    for key in keys:
        inside &= F.col(key) == F.col(f"covered_{key}")
    return rows.join(pieces, inside, "left_anti")
