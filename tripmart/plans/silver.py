"""Silver layer: validity rules, quarantine and the audits the core layer is kept for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.fleets import FLEETS, YELLOW, fleet as as_fleet
from tripmart.functions import month_start, trip_date
from tripmart.operators import quality
from tripmart.operators.normalize import union_fleets
from tripmart.operators.paging import ordered_page
from tripmart.plans.lake import fresh_lakehouse
from tripmart.schemas import SILVER_REJECTS, SILVER_TRIPS
from tripmart.sources.lakehouse import Lakehouse
from tripmart.sources.tables import TripTables


def core_frames(tables: TripTables) -> dict[str, DataFrame]:
    return {name: tables.core(name) for name in FLEETS}


def refine_all(cores: Mapping[str, DataFrame]) -> DataFrame:
    """Silver rows of any number of fleets: each core frame refined, then stacked."""
    return union_fleets(quality.refine(df, name) for name, df in cores.items())


def rejects_all(cores: Mapping[str, DataFrame]) -> DataFrame:
    return union_fleets(quality.rejects(df, name) for name, df in cores.items())


def flagged_all(cores: Mapping[str, DataFrame]) -> DataFrame:
    return union_fleets(quality.with_rule_flags(df, name) for name, df in cores.items())


def refined_trips(tables: TripTables) -> DataFrame:
    """Silver rows of both core tables, computed on the fly."""
    return refine_all(core_frames(tables))


def publish_silver(lake: Lakehouse, cores: Mapping[str, DataFrame]) -> None:
    """Write silver and its quarantine, replacing earlier contents (a rerun never appends)."""
    lake.overwrite(SILVER_TRIPS, refine_all(cores))
    lake.overwrite(SILVER_REJECTS, rejects_all(cores))


def refine_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build the documented silver table from both core tables and return its rows."""
    lake = fresh_lakehouse(spark, "silver")
    cores = core_frames(TripTables(spark, folder))
    lake.overwrite(SILVER_TRIPS, refine_all(cores))
    return lake.read(SILVER_TRIPS)


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Core rows the silver rules drop, written to the quarantine table, with their rule flags."""
    lake = fresh_lakehouse(spark, "quarantine")
    lake.overwrite(SILVER_REJECTS, rejects_all(core_frames(TripTables(spark, folder))))
    return lake.read(SILVER_REJECTS)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Core, silver and rejected row counts per fleet; core = silver + rejected.

    One pass over each core table: the rule flags are computed once per row and
    every count is a conditional sum of the same aggregate.
    """
    flagged = flagged_all(core_frames(TripTables(spark, folder)))
    failed = F.col("fails_amount") | F.col("fails_passengers") | F.col("fails_duration")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("core_rows"),
        n(~failed).alias("silver_rows"),
        n(failed).alias("rejected_rows"),
        n(F.col("fails_amount")).alias("fails_amount"),
        n(F.col("fails_passengers")).alias("fails_passengers"),
        n(F.col("fails_duration")).alias("fails_duration"),
    )
    # A fleet whose core table is empty has a row too.
    fleets = spark.createDataFrame([(name,) for name in FLEETS], "source string")
    return fleets.join(counts, "source", "left").na.fill(0)


def rejects_by_month_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Core rows failing each rule per fleet and pickup month, beside the month's core rows."""
    flagged = flagged_all(core_frames(TripTables(spark, folder)))
    monthly = flagged.groupBy("source", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("core_rows"),
        *[
            F.sum(F.col(f"fails_{rule}").cast("int")).cast("bigint").alias(rule)
            for rule in ("amount", "passengers", "duration")
        ],
    )
    return (
        monthly.select(
            "source", "pickup_month", "core_rows",
            F.expr("stack(3, 'amount', amount, 'passengers', passengers, 'duration', duration) AS (rule, failed_rows)"),
        )
        .where(F.col("failed_rows") > 0)
        .select("source", "pickup_month", "rule", "failed_rows", "core_rows")
    )


def core_repeated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet and pickup dates holding exact repeat rows, a sign of a day loaded twice.

    Rows are first counted per distinct value (partial aggregation shrinks the
    shuffle to distinct rows), then rolled up per date.
    """
    tables = TripTables(spark, folder)
    frames = []
    for name in FLEETS:
        fl = as_fleet(name)
        core = tables.core(fl)
        frames.append(
            core.groupBy(*fl.core_columns)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(fl.name).alias("source"), trip_date(fl.pickup).alias("trip_date"), "n")
        )
    per_day = union_fleets(frames).groupBy("source", "trip_date").agg(
        F.sum("n").cast("bigint").alias("core_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_day.where(F.col("core_rows") > F.col("distinct_rows"))


def daily_trips_by_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips and revenue of silver rows per fleet."""
    trips = refined_trips(TripTables(spark, folder))
    return trips.groupBy("source", trip_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_amount_sum")
    )


SERVING_VIEW_SQL = """
SELECT vendor_id        AS vendorID,
       pickup_datetime  AS tpep_pickup_datetime,
       dropoff_datetime AS tpep_dropoff_datetime,
       passenger_count,
       total_amount
FROM {silver}
WHERE source = 'yellow'
"""


def create_serving_view(lake: Lakehouse, view: str = "yellow_trips") -> str:
    """A SQL view over silver with the names SQL users ask for; names resolve without case."""
    name = f"{lake.database('silver')}.{view}"
    lake.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {SERVING_VIEW_SQL.format(silver=lake.name(SILVER_TRIPS))}")
    return name


def serving_view_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Refined yellow trips read through the serving view."""
    lake = fresh_lakehouse(spark, "serving")
    lake.overwrite(SILVER_TRIPS, refine_all(core_frames(TripTables(spark, folder))))
    view = create_serving_view(lake)
    return spark.sql(f"SELECT * FROM {view}")


def ordered_trip_page(spark: SparkSession, folder: str, offset: int = 1000, limit: int = 500) -> DataFrame:
    """One offset/limit page of refined yellow trips in a total order."""
    trips = refined_trips(TripTables(spark, folder)).where(F.col("source") == YELLOW.name).drop("source")
    order = [
        F.col("pickup_datetime").asc(), F.col("dropoff_datetime").asc(), F.col("vendor_id").asc_nulls_first(),
        F.col("total_amount").asc(), F.col("passenger_count").asc(),
    ]
    return ordered_page(
        trips.select("vendor_id", "pickup_datetime", "dropoff_datetime", "total_amount", "passenger_count"),
        order, offset, limit, when="pickup_datetime",
    )


# --- DuckDB statements of what these jobs return, over views named after the tables ---------


def _refined_sql(table: str, prefix: str, source: str) -> str:
    return f"""SELECT vendor_id, {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       CAST(total_amount AS DOUBLE) AS total_amount, CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       '{source}' AS source
FROM {table}
WHERE total_amount >= 0 AND NOT isnan(total_amount) AND passenger_count IS NOT NULL
  AND NOT isnan(passenger_count) AND {prefix}_pickup_datetime < {prefix}_dropoff_datetime"""


def _flagged_sql(table: str, prefix: str, source: str) -> str:
    return f"""SELECT vendor_id, {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       total_amount, passenger_count, '{source}' AS source,
       (total_amount IS NULL OR isnan(total_amount) OR total_amount < 0) AS fails_amount,
       (passenger_count IS NULL OR isnan(passenger_count)) AS fails_passengers,
       NOT COALESCE({prefix}_pickup_datetime < {prefix}_dropoff_datetime, false) AS fails_duration
FROM {table}"""


REFINED_TRIPS_SQL = (
    _refined_sql("yellow_core", "tpep", "yellow") + "\nUNION ALL\n" + _refined_sql("green_core", "lpep", "green")
)

FLAGGED_CORE_TRIPS_SQL = (
    _flagged_sql("yellow_core", "tpep", "yellow") + "\nUNION ALL\n" + _flagged_sql("green_core", "lpep", "green")
)

REJECTED_CORE_TRIPS_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(passenger_count AS DOUBLE) AS passenger_count, source, fails_amount, fails_passengers, fails_duration
FROM ({FLAGGED_CORE_TRIPS_SQL})
WHERE fails_amount OR fails_passengers OR fails_duration
"""

CORE_SILVER_RECONCILIATION_SQL = f"""
SELECT source, count(*) AS core_rows,
       count(*) FILTER (WHERE NOT (fails_amount OR fails_passengers OR fails_duration)) AS silver_rows,
       count(*) FILTER (WHERE fails_amount OR fails_passengers OR fails_duration) AS rejected_rows,
       count(*) FILTER (WHERE fails_amount) AS fails_amount,
       count(*) FILTER (WHERE fails_passengers) AS fails_passengers,
       count(*) FILTER (WHERE fails_duration) AS fails_duration
FROM ({FLAGGED_CORE_TRIPS_SQL}) GROUP BY source
"""

REJECTS_BY_FLEET_MONTH_RULE_SQL = f"""
WITH f AS (SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month FROM ({FLAGGED_CORE_TRIPS_SQL})),
     m AS (SELECT source, pickup_month, count(*) AS core_rows FROM f GROUP BY ALL),
     r AS (SELECT source, pickup_month, 'amount' AS rule, count(*) AS failed_rows FROM f WHERE fails_amount GROUP BY ALL
           UNION ALL SELECT source, pickup_month, 'passengers', count(*) FROM f WHERE fails_passengers GROUP BY ALL
           UNION ALL SELECT source, pickup_month, 'duration', count(*) FROM f WHERE fails_duration GROUP BY ALL)
SELECT r.source, r.pickup_month, r.rule, r.failed_rows, m.core_rows FROM r JOIN m USING (source, pickup_month)
"""

REPEATED_CORE_DAYS_SQL = """
SELECT source, trip_date, sum(n) AS core_rows, count(*) AS distinct_rows FROM (
  SELECT 'yellow' AS source, CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS n FROM yellow_core
  GROUP BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, passenger_count
  UNION ALL
  SELECT 'green', CAST(lpep_pickup_datetime AS DATE), count(*) FROM green_core
  GROUP BY vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, total_amount, passenger_count)
GROUP BY ALL HAVING sum(n) > count(*)
"""

DAILY_REFINED_TRIPS_BY_FLEET_SQL = f"""
SELECT source, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS total_trips, sum(total_amount) AS total_amount_sum
FROM ({REFINED_TRIPS_SQL}) GROUP BY ALL
"""

REFINED_YELLOW_SERVING_SQL = f"""
SELECT vendor_id AS vendorID, pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime,
       passenger_count, total_amount
FROM ({REFINED_TRIPS_SQL}) WHERE source = 'yellow'
"""

REFINED_YELLOW_PAGE_SQL = f"""
SELECT 1000 + row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime, vendor_id NULLS FIRST, total_amount,
                                          passenger_count) AS position,
       vendor_id, pickup_datetime, dropoff_datetime, total_amount, passenger_count
FROM (SELECT * FROM ({REFINED_TRIPS_SQL}) WHERE source = 'yellow'
      ORDER BY pickup_datetime, dropoff_datetime, vendor_id NULLS FIRST, total_amount, passenger_count
      LIMIT 500 OFFSET 1000)
"""
