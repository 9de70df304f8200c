"""Monthly revenue and hourly occupancy reports.

Reports accept any trip frame and never cleanse it, as the analysis does: the
export reports count invalid trips and merge the same month of different
years. The ``*_refined`` variants read silver rows instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.fleets import GREEN, YELLOW, Fleet
from tripmart.operators import aggregates as agg
from tripmart.operators.normalize import normalize_export
from tripmart.plans.exports import (
    NORMALIZED_GREEN_EXPORT_SQL,
    NORMALIZED_YELLOW_EXPORT_SQL,
    WIDE_EXPORTS_SQL,
    union_wide_exports,
)
from tripmart.plans.silver import REFINED_TRIPS_SQL, refined_trips
from tripmart.sources.tables import TripTables


def _export(spark: SparkSession, folder: str, fleet: Fleet) -> DataFrame:
    return normalize_export(TripTables(spark, folder).export(fleet), fleet)


def revenue_by_month(trips: DataFrame, by: str) -> DataFrame:
    """Revenue total per month number of ``by`` (the dropoff or pickup column)."""
    return agg.sum_by_month(trips.select(by, "total_amount"), by)


def revenue_report(trips: DataFrame, fleets: tuple[str, ...] | None = (YELLOW.name,), by: str = "dropoff") -> DataFrame:
    """Statistics of monthly revenue totals over any trip frame in common names.

    ``fleets`` picks the ``source`` values (``None`` takes every row), ``by``
    dates revenue by ``dropoff`` or ``pickup``; months of different years merge.
    The headline is the mean of the monthly totals.
    """
    if fleets is not None:
        trips = trips.where(F.col("source").isin(list(fleets)))
    return agg.summary_statistics(revenue_by_month(trips, f"{by}_datetime"))


def monthly_revenue_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow export revenue per dropoff month number, years merged, nothing cleansed."""
    return revenue_by_month(_export(spark, folder, YELLOW), YELLOW.dropoff)


def monthly_revenue_by_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow export revenue per pickup month number instead of dropoff."""
    return revenue_by_month(_export(spark, folder, YELLOW), YELLOW.pickup)


def monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the yellow monthly totals; the headline is the mean monthly total."""
    return agg.summary_statistics(monthly_revenue_sums(spark, folder))


def monthly_revenue_describe(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly revenue statistics as five labelled text rows."""
    return agg.describe_rows(monthly_revenue_report(spark, folder))


def monthly_revenue_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly revenue statistics with two decimals and thousands commas."""
    return agg.formatted_statistics(monthly_revenue_report(spark, folder))


def monthly_revenue_green(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the green export's monthly totals, dated by dropoff."""
    return agg.summary_statistics(revenue_by_month(_export(spark, folder, GREEN), GREEN.dropoff))


def monthly_revenue_by_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per fleet and dropoff month number over both exports."""
    wide = union_wide_exports(spark, folder).select("source", "dropoff_datetime", "total_amount")
    return agg.sum_by_month(wide, "dropoff_datetime", extra_keys=("source",), with_trips=True)


def monthly_revenue_refined(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of yellow monthly totals over silver rows, so invalid trips no longer count."""
    trips = refined_trips(TripTables(spark, folder)).where(F.col("source") == YELLOW.name)
    return agg.summary_statistics(revenue_by_month(trips, "dropoff_datetime"))


def approx_amount_quantiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the yellow amount per dropoff month."""
    trips = _export(spark, folder, YELLOW).select(YELLOW.dropoff, "total_amount")
    return agg.quantiles_by_month(trips, YELLOW.dropoff)


def in_month(when: str, month: int, year: int | None = None):
    """Pickups in ``month`` of any year, or of ``year`` only.

    With a year the test is a timestamp range, which Parquet statistics can prune.
    """
    c = F.col(when)
    if year is None:
        return F.month(c) == month
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + month // 12, month % 12 + 1, 1)
    return (c >= F.lit(start)) & (c < F.lit(end))


def hourly_occupancy_of(trips: DataFrame, month: int = 5, year: int | None = None,
                        fleets: tuple[str, ...] | None = None) -> DataFrame:
    """Mean passengers by pickup hour for pickups in the month, in hour order.

    ``year`` keeps one year only (as a pickup range); ``fleets`` picks ``source``
    values, all rows when ``None``.
    """
    if fleets is not None:
        trips = trips.where(F.col("source").isin(list(fleets)))
    chosen = trips.select("pickup_datetime", "passenger_count").where(in_month("pickup_datetime", month, year))
    return agg.hours_in_order(agg.mean_by_hour(chosen))


def hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean passengers by pickup hour for May pickups of any year, both exports."""
    return hourly_occupancy_of(union_wide_exports(spark, folder))


def hourly_occupancy_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """Mean passengers by pickup hour in May, yellow export only."""
    yellow = _export(spark, folder, YELLOW).withColumnRenamed(YELLOW.pickup, "pickup_datetime")
    return hourly_occupancy_of(yellow)


def hourly_occupancy_may_2023(spark: SparkSession, folder: str) -> DataFrame:
    """Mean passengers by pickup hour in May 2023 only, both exports."""
    return hourly_occupancy_of(union_wide_exports(spark, folder), year=2023)


def hourly_occupancy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean passengers per pickup month number and hour, both exports."""
    wide = union_wide_exports(spark, folder).select("pickup_datetime", "passenger_count")
    return agg.mean_by_hour(wide, by_month=True)


def hourly_occupancy_refined(spark: SparkSession, folder: str) -> DataFrame:
    """Mean passengers by pickup hour in May over silver rows of both fleets."""
    return hourly_occupancy_of(refined_trips(TripTables(spark, folder)))


# --- DuckDB statements of what these jobs return, over views named after the tables ---------

def _sums_sql(source_sql: str, when: str) -> str:
    return f"""SELECT CAST(month({when}) AS INTEGER) AS month, sum(total_amount) AS total_amount_sum
FROM ({source_sql}) WHERE {when} IS NOT NULL GROUP BY 1"""


def _stats_sql(sums_sql: str) -> str:
    return f"""SELECT count(total_amount_sum) AS count, avg(total_amount_sum) AS mean,
       stddev_samp(total_amount_sum) AS stddev, min(total_amount_sum) AS min, max(total_amount_sum) AS max
FROM ({sums_sql})"""


def _hourly_sql(source_sql: str, where: str) -> str:
    return f"""SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, avg(passenger_count) AS avg_passenger_count
FROM ({source_sql}) WHERE pickup_datetime IS NOT NULL AND {where} GROUP BY 1"""


YELLOW_REVENUE_BY_DROPOFF_MONTH_SQL = _sums_sql(NORMALIZED_YELLOW_EXPORT_SQL, "tpep_dropoff_datetime")
YELLOW_REVENUE_BY_PICKUP_MONTH_SQL = _sums_sql(NORMALIZED_YELLOW_EXPORT_SQL, "tpep_pickup_datetime")
YELLOW_MONTHLY_REVENUE_STATS_SQL = _stats_sql(YELLOW_REVENUE_BY_DROPOFF_MONTH_SQL)
GREEN_MONTHLY_REVENUE_STATS_SQL = _stats_sql(_sums_sql(NORMALIZED_GREEN_EXPORT_SQL, "lpep_dropoff_datetime"))
REFINED_YELLOW_MONTHLY_REVENUE_STATS_SQL = _stats_sql(
    _sums_sql(f"SELECT * FROM ({REFINED_TRIPS_SQL}) WHERE source = 'yellow'", "dropoff_datetime")
)
YELLOW_MONTHLY_REVENUE_FORMATTED_SQL = f"""
SELECT count, format('{{:,.2f}}', mean) AS mean, format('{{:,.2f}}', stddev) AS stddev,
       format('{{:,.2f}}', min) AS min, format('{{:,.2f}}', max) AS max
FROM ({YELLOW_MONTHLY_REVENUE_STATS_SQL})
"""
REVENUE_BY_FLEET_DROPOFF_MONTH_SQL = f"""
SELECT source, CAST(month(dropoff_datetime) AS INTEGER) AS month, count(*) AS trips, sum(total_amount) AS total_amount_sum
FROM ({WIDE_EXPORTS_SQL}) WHERE dropoff_datetime IS NOT NULL GROUP BY ALL
"""
MAY_HOURLY_OCCUPANCY_SQL = _hourly_sql(WIDE_EXPORTS_SQL, "month(pickup_datetime) = 5")
YELLOW_MAY_HOURLY_OCCUPANCY_SQL = _hourly_sql(
    f"SELECT tpep_pickup_datetime AS pickup_datetime, passenger_count FROM ({NORMALIZED_YELLOW_EXPORT_SQL})",
    "month(pickup_datetime) = 5",
)
MAY_2023_HOURLY_OCCUPANCY_SQL = _hourly_sql(
    WIDE_EXPORTS_SQL,
    "pickup_datetime >= TIMESTAMP '2023-05-01 00:00:00' AND pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'",
)
REFINED_MAY_HOURLY_OCCUPANCY_SQL = _hourly_sql(REFINED_TRIPS_SQL, "month(pickup_datetime) = 5")
MONTH_HOUR_OCCUPANCY_SQL = f"""
SELECT CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, avg(passenger_count) AS avg_passenger_count
FROM ({WIDE_EXPORTS_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""
