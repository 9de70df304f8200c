"""Comparing core tables with the published exports, and repairing loads appended twice."""

from __future__ import annotations

from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.fleets import FLEETS
from tripmart.functions import trip_date
from tripmart.operators.joins import join_checked
from tripmart.operators.normalize import common_names, union_fleets
from tripmart.plans.exports import window_trips
from tripmart.sources.tables import TripTables

CORE_COLUMNS = ("vendor_id", "pickup_datetime", "dropoff_datetime", "total_amount", "passenger_count")
MAX_BROADCAST_DAYS = 1_000_000


def core_trips(tables: TripTables) -> DataFrame:
    """The core trips of every fleet under common names, each row tagged with its fleet."""
    return union_fleets(common_names(tables.core(fl), fl).select("source", *CORE_COLUMNS) for fl in FLEETS.values())


def _number(column: str) -> Column:
    """The column as a double, NaN as null."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def match_trips(core: DataFrame, exported: DataFrame) -> DataFrame:
    """Per fleet and pickup day, how many trips both sides hold and how many only one does.

    Trips match one to one when vendor, both times, whole cents and whole
    passengers are equal, null equal to null. Both sides are counted in one
    grouping, so a trip repeated many times is summed up before it is shuffled.
    """
    sides = core.select("source", *CORE_COLUMNS, F.lit(1).alias("core"), F.lit(0).alias("exported")).union(
        exported.select("source", *CORE_COLUMNS, F.lit(0), F.lit(1))
    )
    trips = sides.groupBy(
        "source",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        F.round(_number("total_amount"), 2).alias("cents"),
        _number("passenger_count").cast("bigint").alias("passengers"),
    ).agg(F.sum("core").alias("core"), F.sum("exported").alias("exported"))
    matched = F.sum(F.least("core", "exported"))
    return trips.groupBy("source", trip_date("pickup_datetime").alias("trip_date")).agg(
        F.sum("core").alias("core_trips"),
        F.sum("exported").alias("export_trips"),
        matched.alias("matched"),
        (F.sum("core") - matched).alias("only_core"),
        (F.sum("exported") - matched).alias("only_export"),
    )


def without_repeated_loads(trips: DataFrame) -> DataFrame:
    """Trips of days that were appended several times, each day once.

    A day counts as loaded k times when k is the largest number that divides the
    occurrences of every distinct trip of that day and fleet. Days on which only
    some trips repeat keep them all.
    """
    day = F.coalesce(F.unix_date(trip_date("pickup_datetime")), F.lit(-(2**31))).alias("day")
    counts = trips.groupBy("source", *CORE_COLUMNS).agg(F.count("*").alias("times")).withColumn("day", day)
    # Few distinct counts per day: n different ones need at least n * n / 2 trips.
    days = counts.groupBy("source", "day").agg(F.collect_set("times").alias("counts"))
    divisor = F.udf(lambda found: reduce(gcd, found), "bigint")
    days = days.select("source", "day", divisor("counts").alias("loads"))
    copies = F.sequence(F.lit(1), F.expr("times div loads"))
    kept = join_checked(counts, days, ["source", "day"], MAX_BROADCAST_DAYS).withColumn("copy", F.explode(copies))
    return kept.select("source", *CORE_COLUMNS)


def reconcile_core_with_exports(spark: SparkSession, folder: str) -> DataFrame:
    """What the API-fed core tables and the published exports lack of each other, per fleet and day."""
    return match_trips(core_trips(TripTables(spark, folder)), window_trips(spark, folder))


def undo_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Core trips of all fleets without the copies that repeated loads of a day left."""
    return without_repeated_loads(core_trips(TripTables(spark, folder)))


# --- DuckDB statement over views named after the tables ---------------------------------------

REPAIRED_CORE_TRIPS_SQL = """
WITH t AS (
  SELECT 'yellow' AS source, vendor_id, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, total_amount, passenger_count FROM yellow_core
  UNION ALL
  SELECT 'green', vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, total_amount, passenger_count FROM green_core),
n AS (SELECT *, count(*) AS times FROM t GROUP BY ALL),
d AS (SELECT source, CAST(pickup_datetime AS DATE) AS day,
             list_reduce(list(times), lambda a, b: gcd(a, b)) AS loads FROM n GROUP BY ALL)
SELECT source, vendor_id, pickup_datetime, dropoff_datetime, total_amount, passenger_count
FROM (SELECT n.*, unnest(range(times // loads)) AS copy FROM n JOIN d
      ON n.source = d.source AND CAST(pickup_datetime AS DATE) IS NOT DISTINCT FROM day)
"""
