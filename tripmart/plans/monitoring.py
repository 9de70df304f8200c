"""Watching the trips: unusual vendor-days, trips worth verifying and traffic on the road by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.fleets import YELLOW
from tripmart.functions import trip_date
from tripmart.operators import quality
from tripmart.operators.aggregates import count_by
from tripmart.plans.exports import WIDE_EXPORTS_SQL, union_wide_exports
from tripmart.plans.marts import YELLOW_VENDOR_DAYS_SQL
from tripmart.plans.silver import REFINED_TRIPS_SQL, refined_trips
from tripmart.sources.tables import TripTables

WEEKS = 4
HOUR_MICROS = 3_600_000_000


def unusual_days(counts: DataFrame, least_trips: int = 30, factor: float = 1.5) -> DataFrame:
    """Vendor-days far off the same weekday in the four weeks before.

    ``counts`` has vendor_id, trip_date and total_trips. Days without a row count 0,
    up to the last day of any vendor, so a vendor that falls silent is reported;
    a vendor's first four weeks aren't tested. The usual number is the median of the
    four earlier counts. Small numbers vary by chance: one of the two must reach
    ``least_trips``. Only counts per vendor and day are shuffled.
    """
    last = counts.agg(F.max("trip_date")).scalar()
    days = counts.groupBy("vendor_id").agg(F.min("trip_date").alias("first")).select(
        "vendor_id", F.explode(F.sequence("first", last)).alias("trip_date"), F.lit(0).alias("total_trips")
    )
    every_day = counts.select(*days.columns).union(days).groupBy("vendor_id", "trip_date").agg(
        F.sum("total_trips").cast("int").alias("total_trips")
    )
    by_day = Window.partitionBy("vendor_id").orderBy("trip_date")
    earlier = [F.lag("total_trips", 7 * week).over(by_day) for week in range(1, WEEKS + 1)]
    tested = every_day.withColumn("earlier", F.array_sort(F.array(*earlier))).where(~F.exists("earlier", F.isnull))
    tested = tested.withColumn("usual_trips", (F.col("earlier")[1] + F.col("earlier")[2]) / 2)
    more, less = F.greatest("total_trips", "usual_trips"), F.least("total_trips", "usual_trips")
    return tested.where((more >= least_trips) & (more > factor * less)).select(
        "vendor_id", "trip_date", "total_trips", "usual_trips",
        F.when(F.col("total_trips") > F.col("usual_trips"), "high").otherwise("low").alias("alert"),
    )


def outlier_fences(values: DataFrame, keys: list[str], value: str, width: float = 3.0) -> DataFrame:
    """Per group the bounds (low, high) beyond which a value lies far off the group's quartiles.

    Quartiles are values of the group, at a quarter and three quarters of its rows,
    rounded up. Rows are counted per distinct value first, so a group that holds most
    of the rows reaches one task only as its distinct values.
    """
    distinct = values.groupBy(*keys, value).count()
    group = Window.partitionBy(*keys)
    upto = F.sum("count").over(group.orderBy(value))
    placed = distinct.withColumn("upto", upto).withColumn("rows", F.sum("count").over(group))
    quartiles = placed.groupBy(*keys).agg(
        F.min(F.when(F.col("upto") * 4 >= F.col("rows"), F.col(value))).alias("q1"),
        F.min(F.when(F.col("upto") * 4 >= F.col("rows") * 3, F.col(value))).alias("q3"),
    )
    spread = width * (F.col("q3") - F.col("q1"))
    return quartiles.select(*keys, (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))


def trips_to_verify(trips: DataFrame, many: int = 8) -> DataFrame:
    """Trips with more than ``many`` passengers, or a duration or amount far off the usual for their route.

    A route is a fleet's pickup and dropoff zone as text; unknown zones form routes of
    their own. Each trip is returned as often as it occurs, with the reasons as flags.
    """
    route = F.struct("source", "PULocationID", "DOLocationID").alias("route")
    micros = F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")
    measured = trips.select(
        "*", route, micros.cast("double").alias("duration"), F.round(F.col("total_amount") * 100).alias("cents")
    )
    both = measured.select("route", F.explode(F.create_map(
        F.lit("duration"), F.col("duration"), F.lit("cents"), F.col("cents"))).alias("measure", "value"))
    fences = outlier_fences(both, ["route", "measure"], "value")

    def bounds(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.struct("low", "high"))).alias(f"usual_{measure}")

    usual = fences.groupBy(F.col("route").alias("usual_route")).agg(bounds("duration"), bounds("cents"))

    def odd(measure: str) -> Column:
        return (F.col(measure) < F.col(f"usual_{measure}.low")) | (F.col(measure) > F.col(f"usual_{measure}.high"))

    flagged = measured.join(usual, F.col("route").eqNullSafe(F.col("usual_route"))).select(
        "source", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "total_amount",
        "PULocationID", "DOLocationID",
        (F.col("passenger_count") > many).alias("many_passengers"),
        odd("duration").alias("odd_duration"),
        odd("cents").alias("odd_amount"),
    )
    return flagged.where("many_passengers OR odd_duration OR odd_amount")


def under_way_by_hour(trips: DataFrame) -> DataFrame:
    """Trips on the road per source and clock hour: how many, their peak, and the mean over the hour.

    A trip is on the road from its pickup up to, not including, its dropoff, and counts
    in every hour it touches. Each hour is worked out by itself: trips are cut at full
    hours, and their starts and ends are summed per moment before the shuffle, so an
    hour's rows are bounded by its moments and not by its trips.
    """
    hours = F.sequence(
        F.date_trunc("hour", "pickup_datetime"),
        F.date_trunc("hour", F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND")),
        F.expr("INTERVAL 1 HOUR"),
    )
    parts = trips.where("pickup_datetime < dropoff_datetime").select(
        "source", "passenger_count", F.explode(hours).alias("hour_start"),
        F.unix_micros("pickup_datetime").alias("start"), F.unix_micros("dropoff_datetime").alias("end"),
    )
    begin = F.unix_micros("hour_start")

    def change(at: Column, sign: int) -> Column:
        return F.struct(at.alias("at"), F.lit(sign).alias("trips"), (F.col("passenger_count") * sign).alias("passengers"))

    starts = change(F.greatest(F.col("start") - begin, F.lit(0)), 1)
    ends = change(F.least(F.col("end") - begin, F.lit(HOUR_MICROS)), -1)
    changes = parts.select("source", "hour_start", F.inline(F.array(starts, ends)))
    moments = changes.groupBy("source", "hour_start", "at").agg(
        F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"),
        F.count_if(F.col("trips") > 0).alias("started"),
    )
    so_far = Window.partitionBy("source", "hour_start").orderBy("at")
    levels = moments.select(
        "source", "hour_start", "started",
        (F.col("trips") * (HOUR_MICROS - F.col("at"))).alias("micros"),
        F.sum("trips").over(so_far).alias("level"), F.sum("passengers").over(so_far).alias("passengers"),
    )
    return levels.groupBy("source", "hour_start").agg(
        F.sum("started").alias("trips"), F.max("level").alias("peak_trips"), F.max("passengers").alias("peak_passengers"),
        (F.sum("micros") / HOUR_MICROS).alias("mean_trips"),
    )


def vendor_day_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow vendor-days with far more or fewer trips than usual: outages, missing loads, days loaded twice."""
    trips = refined_trips(TripTables(spark, folder)).where(F.col("source") == YELLOW.name)
    return unusual_days(count_by(trips, [F.col("vendor_id"), trip_date("pickup_datetime").alias("trip_date")]))


def suspicious_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid exported trips that an analyst should verify."""
    inside = quality.filter_trip_window(union_wide_exports(spark, folder))
    valid = quality.passes_rules("total_amount", "passenger_count", "pickup_datetime", "dropoff_datetime")
    return trips_to_verify(inside.where(valid))


def trips_under_way_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and passengers that each fleet has on the road in every hour."""
    return under_way_by_hour(refined_trips(TripTables(spark, folder)))


# --- DuckDB statements of what these jobs return, over views named after the tables ---------

UNUSUAL_VENDOR_DAYS_SQL = f"""
WITH c AS ({YELLOW_VENDOR_DAYS_SQL}),
     v AS (SELECT vendor_id, min(trip_date) AS first FROM c GROUP BY vendor_id),
     d AS (SELECT vendor_id, first, CAST(unnest(generate_series(
             CAST(first AS TIMESTAMP), (SELECT CAST(max(trip_date) AS TIMESTAMP) FROM c), INTERVAL 1 DAY)) AS DATE) AS trip_date FROM v),
     n AS (SELECT d.*, COALESCE(c.total_trips, 0) AS total_trips FROM d
           LEFT JOIN c ON c.vendor_id IS NOT DISTINCT FROM d.vendor_id AND c.trip_date = d.trip_date),
     u AS (SELECT a.vendor_id, a.trip_date, a.total_trips, median(b.total_trips) AS usual_trips
           FROM n a JOIN n b ON a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND a.trip_date - b.trip_date IN (7, 14, 21, 28)
           WHERE a.trip_date >= a.first + 28 GROUP BY ALL)
SELECT *, CASE WHEN total_trips > usual_trips THEN 'high' ELSE 'low' END AS alert FROM u
WHERE greatest(total_trips, usual_trips) >= 30 AND greatest(total_trips, usual_trips) > 1.5 * least(total_trips, usual_trips)
"""

TRIPS_TO_VERIFY_SQL = f"""
WITH t AS (SELECT *, epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS duration,
                  CAST(round(total_amount * 100) AS BIGINT) AS cents
           FROM ({WIDE_EXPORTS_SQL})
           WHERE pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' AND dropoff_datetime <= TIMESTAMP '2023-05-31 23:59:59'
             AND total_amount >= 0 AND NOT isnan(total_amount) AND passenger_count IS NOT NULL
             AND pickup_datetime < dropoff_datetime),
     r AS (SELECT source, PULocationID AS pu, DOLocationID AS do_, list_sort(list(duration)) AS d, list_sort(list(cents)) AS c,
                  CAST(ceil(count(*) / 4) AS BIGINT) AS i, CAST(ceil(3 * count(*) / 4) AS BIGINT) AS j FROM t GROUP BY ALL),
     f AS (SELECT t.*, passenger_count > 8 AS many_passengers,
                  duration < 4 * d[i] - 3 * d[j] OR duration > 4 * d[j] - 3 * d[i] AS odd_duration,
                  cents < 4 * c[i] - 3 * c[j] OR cents > 4 * c[j] - 3 * c[i] AS odd_amount
           FROM t JOIN r ON t.source = r.source AND t.PULocationID IS NOT DISTINCT FROM pu AND t.DOLocationID IS NOT DISTINCT FROM do_)
SELECT source, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount, PULocationID, DOLocationID,
       many_passengers, odd_duration, odd_amount
FROM f WHERE many_passengers OR odd_duration OR odd_amount
"""

#: The number on the road is greatest at some pickup or at the start of the hour, so those moments are looked at.
TRIPS_UNDER_WAY_SQL = f"""
WITH t AS ({REFINED_TRIPS_SQL}),
     h AS (SELECT source, pickup_datetime AS p, dropoff_datetime AS d, passenger_count AS n,
                  unnest(generate_series(date_trunc('hour', pickup_datetime),
                                         date_trunc('hour', dropoff_datetime - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
           FROM t),
     m AS (SELECT DISTINCT source, hour_start, greatest(p, hour_start) AS moment FROM h),
     l AS (SELECT m.source, m.hour_start, moment, count(*) AS level, sum(n) AS passengers
           FROM m JOIN h ON m.source = h.source AND m.hour_start = h.hour_start AND p <= moment AND moment < d GROUP BY ALL),
     k AS (SELECT source, hour_start, max(level) AS peak_trips, CAST(max(passengers) AS BIGINT) AS peak_passengers FROM l GROUP BY ALL),
     s AS (SELECT source, hour_start, count(*) AS trips,
                  sum(epoch_us(least(d, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(p, hour_start))) / 3600000000.0 AS mean_trips
           FROM h GROUP BY ALL)
SELECT source, hour_start, trips, peak_trips, peak_passengers, mean_trips FROM s JOIN k USING (source, hour_start)
"""
