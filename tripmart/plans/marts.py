"""Gold marts: trips per vendor and period, flagged against the mean over all groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.fleets import GREEN, YELLOW
from tripmart.functions import month_start, trip_date
from tripmart.operators.aggregates import count_by, flag_above_mean, mean_of
from tripmart.plans.lake import fresh_lakehouse
from tripmart.plans.silver import REFINED_TRIPS_SQL, refined_trips
from tripmart.schemas import GOLD_VENDOR_DAY
from tripmart.sources.lakehouse import Lakehouse
from tripmart.sources.tables import TripTables

GRAINS = {"day": ("trip_date", trip_date), "month": ("trip_month", month_start)}


def vendor_activity(trips: DataFrame, fleets: tuple[str, ...] | None = (YELLOW.name,), grain: str = "day",
                    flag: str = "is_above_average") -> DataFrame:
    """Trips per vendor and pickup period with the above-mean flag.

    ``fleets`` picks the silver sources (``None`` takes all, and a vendor code
    present in several fleets forms one group); ``grain`` is ``day`` or
    ``month``. A null vendor is its own group. The count is partially
    aggregated before its shuffle, so a hot vendor never lands whole in one task.
    """
    period, period_of = GRAINS[grain]
    if fleets is not None:
        trips = trips.where(F.col("source").isin(list(fleets)))
    counts = count_by(trips, [F.col("vendor_id"), period_of("pickup_datetime").alias(period)])
    return flag_above_mean(counts, flag=flag)


def flags_moved_by_mean(before: DataFrame, after: DataFrame) -> DataFrame:
    """Vendor-days of two builds whose flag differs only because the mean over all vendor-days moved.

    With the earlier mean, such a row's later count would have kept its earlier flag.
    Rows of one build only are left out; a null vendor matches a null one.
    """
    old, new = before.agg(F.avg("total_trips")).scalar(), after.agg(F.avg("total_trips")).scalar()
    earlier = before.select(
        F.struct("vendor_id", "trip_date").alias("key"), F.col("total_trips").alias("trips_before"),
        F.col("is_above_average").alias("above_before"), old.alias("mean_before"),
    )
    later = after.select(
        F.struct("vendor_id", "trip_date").alias("later_key"), F.col("total_trips").alias("trips_after"),
        F.col("is_above_average").alias("above_after"), new.alias("mean_after"),
    )
    same_flag = (F.col("trips_after") > F.col("mean_before")) == (F.col("trips_before") > F.col("mean_before"))
    both = earlier.join(later, F.col("key").eqNullSafe(F.col("later_key")))
    return both.where((F.col("above_before") != F.col("above_after")) & same_flag).select(
        "key.*", "trips_before", "trips_after", "mean_before", "mean_after", "above_before", "above_after"
    )


def publish_gold(lake: Lakehouse, silver: DataFrame) -> None:
    """Rewrite the whole gold table: one new day moves the mean behind every flag."""
    lake.overwrite(GOLD_VENDOR_DAY, vendor_activity(silver))


def vendor_day_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The gold vendor-day mart over refined yellow trips, written to its declared table."""
    lake = fresh_lakehouse(spark, "gold")
    publish_gold(lake, refined_trips(TripTables(spark, folder)))
    return lake.read(GOLD_VENDOR_DAY)


def vendor_day_activity_green(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor-day mart for the green fleet."""
    return vendor_activity(refined_trips(TripTables(spark, folder)), fleets=(GREEN.name,))


def vendor_day_activity_all_fleets(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor-day mart over both fleets together."""
    return vendor_activity(refined_trips(TripTables(spark, folder)), fleets=None)


def vendor_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly form of the yellow mart, flag named ``above_average``."""
    return vendor_activity(refined_trips(TripTables(spark, folder)), grain="month", flag="above_average")


def vendor_day_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold behind the gold flag: the unweighted mean of yellow vendor-day counts."""
    trips = refined_trips(TripTables(spark, folder)).where(F.col("source") == YELLOW.name)
    counts = count_by(trips, [F.col("vendor_id"), trip_date("pickup_datetime").alias("trip_date")])
    return mean_of(counts)


# --- DuckDB statements of what these jobs return, over views named after the tables ---------


def _vendor_period_sql(where: str, period: str, period_name: str, flag: str) -> str:
    return f"""
WITH c AS (SELECT vendor_id, {period} AS {period_name}, CAST(count(*) AS INTEGER) AS total_trips
           FROM ({REFINED_TRIPS_SQL}) WHERE {where} GROUP BY ALL)
SELECT *, COALESCE(total_trips > (SELECT avg(total_trips) FROM c), false) AS {flag} FROM c
"""


_DAY = "CAST(pickup_datetime AS DATE)"
_MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"
YELLOW_VENDOR_DAYS_SQL = _vendor_period_sql("source = 'yellow'", _DAY, "trip_date", "is_above_average")
GREEN_VENDOR_DAYS_SQL = _vendor_period_sql("source = 'green'", _DAY, "trip_date", "is_above_average")
ALL_FLEET_VENDOR_DAYS_SQL = _vendor_period_sql("true", _DAY, "trip_date", "is_above_average")
YELLOW_VENDOR_MONTHS_SQL = _vendor_period_sql("source = 'yellow'", _MONTH, "trip_month", "above_average")
YELLOW_VENDOR_DAY_MEAN_SQL = f"""
SELECT count(*) AS vendor_days, avg(total_trips) AS mean_trips FROM ({YELLOW_VENDOR_DAYS_SQL})
"""
