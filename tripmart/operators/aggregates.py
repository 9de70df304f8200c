"""Grouped counts, the above-mean flag, monthly sums, statistics and occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import format_amount, hour_of_day, month_number

STAT_FIELDS = ("count", "mean", "stddev", "min", "max")


def count_by(df: DataFrame, keys: list[Column], count_name: str = "total_trips") -> DataFrame:
    """Rows per group as INT; a null key is a group of its own, empty groups get no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias(count_name))


def flag_above_mean(counts: DataFrame, value: str = "total_trips", flag: str = "is_above_average") -> DataFrame:
    """Flag rows whose value is strictly above the unweighted mean over all rows.

    The mean is a scalar subquery over the same frame, so the whole job is one
    lazy plan: no value comes back to the driver and nothing is cross-joined.
    Equal or lower values, and a missing mean, give false, never null.
    """
    mean = counts.agg(F.avg(value)).scalar()
    return counts.withColumn(flag, F.coalesce(F.col(value) > mean, F.lit(False)))


def mean_of(counts: DataFrame, value: str = "total_trips") -> DataFrame:
    """One row: how many groups there are and the unweighted mean of their value."""
    return counts.agg(F.count(F.lit(1)).alias("vendor_days"), F.avg(value).alias("mean_trips"))


def sum_by_month(df: DataFrame, when: str, amount: str = "total_amount",
                 extra_keys: tuple[str, ...] = (), with_trips: bool = False) -> DataFrame:
    """Amount summed per month number of ``when``, years merged; null times are left out."""
    aggs = [F.sum(amount).cast("double").alias("total_amount_sum")]
    if with_trips:
        aggs.insert(0, F.count(F.lit(1)).alias("trips"))
    return (
        df.where(F.col(when).isNotNull())
        .groupBy(*extra_keys, month_number(when).alias("month"))
        .agg(*aggs)
    )


def summary_statistics(df: DataFrame, value: str = "total_amount_sum") -> DataFrame:
    """count, mean, sample standard deviation, min and max of the non-null values."""
    v = F.col(value)
    return df.agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
    )


def describe_rows(stats: DataFrame, value_name: str = "total_amount_sum") -> DataFrame:
    """The one-row statistics as five labelled text rows, like ``DataFrame.describe``."""
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS STRING)" for f in STAT_FIELDS)
    return stats.selectExpr(f"stack({len(STAT_FIELDS)}, {pairs}) AS (summary, `{value_name}`)")


def formatted_statistics(stats: DataFrame) -> DataFrame:
    """Statistics for reading: two decimals with thousands commas, count kept numeric."""
    return stats.select("count", *[format_amount(f).alias(f) for f in STAT_FIELDS[1:]])


def mean_by_hour(df: DataFrame, when: str = "pickup_datetime", passengers: str = "passenger_count",
                 by_month: bool = False) -> DataFrame:
    """Mean passengers per trip by hour of ``when``; nulls skipped, zeros counted."""
    keys = [month_number(when).alias("month")] if by_month else []
    aggs = [F.avg(passengers).alias("avg_passenger_count")]
    if by_month:
        aggs.insert(0, F.count(F.lit(1)).alias("trips"))
    return df.where(F.col(when).isNotNull()).groupBy(*keys, hour_of_day(when).alias("hour")).agg(*aggs)


def hours_in_order(by_hour: DataFrame, hours: int = 24) -> DataFrame:
    """The hourly report in hour order; a day has ``hours`` rows at most."""
    return by_hour.orderBy("hour").limit(hours)


def quantiles_by_month(df: DataFrame, when: str, amount: str = "total_amount",
                       quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of the amount per month number, with the exact row count.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so no group is ever gathered; the rank error is at most
    ``1/accuracy`` of the group size.
    """
    rows = df.where(F.col(when).isNotNull() & F.col(amount).isNotNull())
    q = F.percentile_approx(F.col(amount).cast("double"), list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    return (
        rows.groupBy(month_number(when).alias("month"))
        .agg(F.count(F.lit(1)).alias("amounts"), q.alias("q"))
        .select("month", "amounts", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )
