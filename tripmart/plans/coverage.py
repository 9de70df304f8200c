"""What the API loads of a window cover, and completing them from the CSV exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.fleets import FLEETS, fleet as as_fleet
from tripmart.operators.intervals import open_intervals, rows_outside
from tripmart.operators.normalize import common_names, union_fleets
from tripmart.operators.quality import WINDOW_END, WINDOW_START
from tripmart.plans.exports import EXPORT_TRIPS_INSIDE_WINDOW_SQL, window_trips
from tripmart.plans.ingest import (
    GREEN_CORE_FROM_PAGES_SQL,
    LOAD_COMPLETENESS_SQL,
    YELLOW_CORE_FROM_PAGES_SQL,
    PageLog,
    windowed,
)
from tripmart.sources.tables import TripTables

WINDOW_STOP = dt.datetime(2023, 6, 1)


def _slices(loads: DataFrame) -> DataFrame:
    return loads.select("fleet", F.col("slice_start").alias("start"), F.col("slice_end").alias("end"))


def coverage_gaps(log: PageLog, fleets=tuple(FLEETS), start=WINDOW_START, end=WINDOW_STOP) -> DataFrame:
    """The pickup intervals of [start, end) that no complete load covers, per fleet.

    These are the slices to fetch again. ``incomplete_loads`` counts the fleet's
    unfinished loads that asked for a part of the gap, so a gap with none was
    never asked for at all.
    """
    spark = log.pages.sparkSession
    whole = spark.createDataFrame(
        [(as_fleet(name).name, start, end) for name in fleets], "fleet string, start timestamp, end timestamp"
    )
    gaps = open_intervals(whole, _slices(log.complete_loads()), ["fleet"])
    # Both sides are cut by day, and a pair that shares several days counts once.
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    days = F.explode(F.sequence(F.to_date("start"), last_day)).alias("day")
    unfinished = log.incomplete().select(
        "fleet", "load_id",
        F.greatest("slice_start", F.lit(start)).alias("start"), F.least("slice_end", F.lit(end)).alias("end"),
    ).where("start < end")
    asked = unfinished.select("fleet", "load_id", F.col("start").alias("asked_from"), F.col("end").alias("asked_to"), days)
    met = gaps.select("*", days).join(asked, ["fleet", "day"]).where("asked_from < end and start < asked_to")
    counts = met.groupBy("fleet", "start", "end").agg(F.count_distinct("load_id").alias("incomplete_loads"))
    return gaps.join(counts, ["fleet", "start", "end"], "left").select(
        "fleet", F.col("start").alias("gap_start"), F.col("end").alias("gap_end"),
        F.coalesce("incomplete_loads", F.lit(0).cast("long")).alias("incomplete_loads"),
    )


def with_export_trips(log: PageLog, exported: DataFrame, fleets=tuple(FLEETS), start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """The window's trips from complete API loads, and exported trips for pickup times that none of them covers.

    ``exported`` holds typed export trips under common names, with the fleet in
    ``source``. Rows are not cleansed, and ``origin`` says where each comes from.
    """
    loaded = union_fleets(common_names(windowed(log.trips(name), as_fleet(name), start, end), name) for name in fleets)
    covered = _slices(log.complete_loads()).withColumnRenamed("fleet", "source")
    missing = rows_outside(exported, "pickup_datetime", covered, ["source"])

    def shaped(trips: DataFrame, origin: str) -> DataFrame:
        return trips.select(
            "vendor_id", "pickup_datetime", "dropoff_datetime", F.col("total_amount").cast("double").alias("total_amount"),
            F.col("passenger_count").try_cast("int").alias("passenger_count"), "source", F.lit(origin).alias("origin"),
        )

    return shaped(loaded, "api").union(shaped(missing, "export"))


def load_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup intervals of the load window that no complete load covers, per fleet, to fetch them again."""
    return coverage_gaps(PageLog(TripTables(spark, folder).pages()))


def fill_load_gaps_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of the load window from finished API loads, with export rows where none finished."""
    log = PageLog(TripTables(spark, folder).pages())
    return with_export_trips(log, window_trips(spark, folder))


# --- DuckDB statements of what these jobs return, over views named after the tables ---------

LOAD_COVERAGE_GAPS_SQL = f"""
WITH loads AS (SELECT * FROM ({LOAD_COMPLETENESS_SQL}) WHERE complete AND slice_start < slice_end),
     fleets AS (SELECT unnest(['yellow', 'green']) AS fleet),
     bounds AS (SELECT fleet, unnest([TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01']) AS a FROM fleets
                UNION SELECT fleet, slice_start FROM loads UNION SELECT fleet, slice_end FROM loads),
     steps AS (SELECT fleet, a, lead(a) OVER (PARTITION BY fleet ORDER BY a) AS b FROM bounds
               WHERE a BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-06-01'),
     free AS (SELECT * FROM steps s WHERE b IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM loads l WHERE l.fleet = s.fleet AND l.slice_start <= s.a AND l.slice_end >= s.b)),
     opened AS (SELECT *, a IS DISTINCT FROM lag(b) OVER (PARTITION BY fleet ORDER BY a) AS opens FROM free),
     parts AS (SELECT *, sum(opens::INT) OVER (PARTITION BY fleet ORDER BY a) AS part FROM opened),
     gaps AS (SELECT fleet, min(a) AS gap_start, max(b) AS gap_end FROM parts GROUP BY fleet, part)
SELECT fleet, gap_start, gap_end,
       (SELECT count(DISTINCT p.load_id) FROM trip_pages p
        WHERE p.fleet = gaps.fleet AND p.slice_start < gap_end AND p.slice_end > gap_start AND p.slice_start < p.slice_end
          AND p.load_id NOT IN (SELECT load_id FROM loads)) AS incomplete_loads
FROM gaps
"""

TRIPS_WITH_FILLED_GAPS_SQL = f"""
WITH loads AS (SELECT * FROM ({LOAD_COMPLETENESS_SQL}) WHERE complete)
SELECT vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       total_amount::DOUBLE AS total_amount, trunc(passenger_count)::INT AS passenger_count, 'yellow' AS source, 'api' AS origin
FROM ({YELLOW_CORE_FROM_PAGES_SQL})
UNION ALL
SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, total_amount::DOUBLE, trunc(passenger_count)::INT, 'green', 'api'
FROM ({GREEN_CORE_FROM_PAGES_SQL})
UNION ALL
SELECT vendor_id, pickup_datetime, dropoff_datetime, total_amount, passenger_count, source, 'export'
FROM ({EXPORT_TRIPS_INSIDE_WINDOW_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM loads l WHERE l.fleet = t.source
                  AND t.pickup_datetime >= l.slice_start AND t.pickup_datetime < l.slice_end)
"""
