"""Load-window tests and the silver validity rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.fleets import Fleet, fleet as as_fleet

# The load window of the trip tables: both bounds inclusive.
WINDOW_START = dt.datetime(2023, 1, 1, 0, 0, 0)
WINDOW_END = dt.datetime(2023, 5, 31, 23, 59, 59)


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def inside_window(pickup: str, dropoff: str, start=WINDOW_START, end=WINDOW_END) -> Column:
    """Trip wholly inside the window: pickup at or after start, dropoff at or before end.

    Two different columns are tested; a null in either fails.
    """
    return F.coalesce((F.col(pickup) >= _ts(start)) & (F.col(dropoff) <= _ts(end)), F.lit(False))


def filter_trip_window(df: DataFrame, start=WINDOW_START, end=WINDOW_END,
                       pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> DataFrame:
    return df.where(inside_window(pickup, dropoff, start, end))


def in_pickup_range(pickup: str, start, end) -> Column:
    """Half-open pickup range [start, end): consecutive ranges never share a trip."""
    return F.coalesce((F.col(pickup) >= _ts(start)) & (F.col(pickup) < _ts(end)), F.lit(False))


def window_straddlers(df: DataFrame, start=WINDOW_START, end=WINDOW_END,
                      pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> DataFrame:
    """Trips crossing a window bound, which belong to neither adjacent window."""
    p, d = F.col(pickup), F.col(dropoff)
    crosses_start = (p < _ts(start)) & (d >= _ts(start))
    crosses_end = (p <= _ts(end)) & (d > _ts(end))
    boundary = (
        F.when(crosses_start & crosses_end, "both")
        .when(crosses_start, "start")
        .when(crosses_end, "end")
    )
    return df.where(p.isNotNull() & d.isNotNull()).withColumn("boundary", boundary).where(
        F.col("boundary").isNotNull()
    )


def rule_failures(amount: str, passengers: str, pickup: str, dropoff: str) -> dict[str, Column]:
    """The three silver rules as never-null failure flags.

    amount: null, NaN or negative (zero is valid); passengers: null or NaN (zero
    and large parties are valid); duration: pickup not strictly before dropoff.
    """
    a, n = F.col(amount), F.col(passengers)
    return {
        "fails_amount": a.isNull() | F.isnan(a) | (a < 0),
        "fails_passengers": n.isNull() | F.isnan(n),
        "fails_duration": F.coalesce(~(F.col(pickup) < F.col(dropoff)), F.lit(True)),
    }


def passes_rules(amount: str, passengers: str, pickup: str, dropoff: str) -> Column:
    f = rule_failures(amount, passengers, pickup, dropoff)
    return ~(f["fails_amount"] | f["fails_passengers"] | f["fails_duration"])


def refine(core: DataFrame, fleet: Fleet | str) -> DataFrame:
    """Silver rows of one fleet's core frame: valid trips, common names, silver types.

    The amount is widened from FLOAT to DOUBLE and the passenger count truncated
    to INT; repeats stay, since trips have no key.
    """
    fl = as_fleet(fleet)
    keep = passes_rules("total_amount", "passenger_count", fl.pickup, fl.dropoff)
    return core.where(keep).select(
        "vendor_id",
        F.col(fl.pickup).alias("pickup_datetime"),
        F.col(fl.dropoff).alias("dropoff_datetime"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.lit(fl.name).alias("source"),
    )


def rejects(core: DataFrame, fleet: Fleet | str) -> DataFrame:
    """Core rows of one fleet that fail at least one rule, with the rule flags."""
    fl = as_fleet(fleet)
    flags = rule_failures("total_amount", "passenger_count", fl.pickup, fl.dropoff)
    failed = flags["fails_amount"] | flags["fails_passengers"] | flags["fails_duration"]
    return core.where(failed).select(
        "vendor_id",
        F.col(fl.pickup).alias("pickup_datetime"),
        F.col(fl.dropoff).alias("dropoff_datetime"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.lit(fl.name).alias("source"),
        *[flag.alias(name) for name, flag in flags.items()],
    )


def with_rule_flags(core: DataFrame, fleet: Fleet | str) -> DataFrame:
    """Every core row in common names with its three failure flags."""
    fl = as_fleet(fleet)
    flags = rule_failures("total_amount", "passenger_count", fl.pickup, fl.dropoff)
    return core.select(
        "vendor_id",
        F.col(fl.pickup).alias("pickup_datetime"),
        F.col(fl.dropoff).alias("dropoff_datetime"),
        "total_amount",
        "passenger_count",
        F.lit(fl.name).alias("source"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
