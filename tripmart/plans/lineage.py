"""Tracing the vendor-day counts back to the API pages they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.fleets import YELLOW, Fleet
from tripmart.functions import trip_date
from tripmart.operators import quality
from tripmart.operators.quality import WINDOW_END, WINDOW_START
from tripmart.plans.ingest import WINNING_LOAD_OBJECTS_SQL, PageLog, _log, windowed
from tripmart.sources import pages as pg


def pages_behind_vendor_days(log: PageLog, fleet: Fleet, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Per vendor, pickup date and page: how many of the page's trips are counted and how many the rules reject.

    Only pages that the core load uses appear. Bodies are decoded where they are read,
    and trips are counted per page before anything is shuffled.
    """
    objects = log.objects(log.latest_loads(fleet), fleet)
    trips = windowed(pg.typed_trips(objects, fleet, keep=("page_id", "load_id")), fleet, start, end)
    valid = quality.passes_rules("total_amount", "passenger_count", fleet.pickup, fleet.dropoff)
    counts = trips.groupBy("vendor_id", trip_date(fleet.pickup).alias("trip_date"), "page_id", "load_id").agg(
        F.count_if(valid).alias("kept_trips"), F.count_if(~valid).alias("rejected_trips")
    )
    return counts.join(log.chosen.select("page_id", "page_offset"), "page_id").select(
        "vendor_id", "trip_date", "page_id", "load_id", "page_offset", "kept_trips", "rejected_trips"
    )


def trace_vendor_days_to_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The API pages behind each yellow vendor-day, so that a doubtful count can be audited page by page."""
    return pages_behind_vendor_days(_log(spark, folder, YELLOW), YELLOW)


# --- DuckDB statement of what the job returns, over views named after the tables ------------

PAGES_BEHIND_VENDOR_DAYS_SQL = f"""
WITH t AS (
  SELECT page_id, o.vendorid AS vendor_id, TRY_CAST(o.tpep_pickup_datetime AS TIMESTAMP) AS p,
         TRY_CAST(o.tpep_dropoff_datetime AS TIMESTAMP) AS d, TRY_CAST(o.total_amount AS FLOAT) AS a,
         TRY_CAST(o.passenger_count AS FLOAT) AS n
  FROM ({WINNING_LOAD_OBJECTS_SQL}) WHERE fleet = 'yellow'),
 k AS (SELECT *, COALESCE(a >= 0 AND NOT isnan(a) AND NOT isnan(n) AND p < d, false) AS kept FROM t
       WHERE p >= TIMESTAMP '2023-01-01 00:00:00' AND d <= TIMESTAMP '2023-05-31 23:59:59')
SELECT vendor_id, CAST(p AS DATE) AS trip_date, page_id, load_id, page_offset,
       count(*) FILTER (WHERE kept) AS kept_trips, count(*) FILTER (WHERE NOT kept) AS rejected_trips
FROM k JOIN (SELECT page_id, load_id, page_offset FROM trip_pages) USING (page_id) GROUP BY ALL
"""
