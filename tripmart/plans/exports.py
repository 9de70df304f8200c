"""Jobs over the yearly CSV exports: typing, validation, stacking and windowing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.fleets import FLEETS, GREEN, YELLOW
from tripmart.operators import quality
from tripmart.operators.aggregates import count_by, flag_above_mean
from tripmart.operators.normalize import TRIP_COLUMNS, normalize_export, parse_errors, union_fleets, union_wide
from tripmart.functions import trip_date
from tripmart.session import use_wall_clock
from tripmart.sources.tables import TripTables, read_csv_export


def normalized_exports(tables: TripTables, strict: bool = False) -> dict[str, DataFrame]:
    return {name: normalize_export(tables.export(fl), fl, strict=strict) for name, fl in FLEETS.items()}


def normalize_yellow_export(spark: SparkSession, folder: str) -> DataFrame:
    """The yellow export with its five analysis columns typed, every other column as text."""
    return normalize_export(TripTables(spark, folder).export(YELLOW), YELLOW)


def normalize_green_export(spark: SparkSession, folder: str) -> DataFrame:
    """The green export with its five analysis columns typed, every other column as text."""
    return normalize_export(TripTables(spark, folder).export(GREEN), GREEN)


def normalize_export_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict yellow load: fails, returning nothing, when any typed value does not parse."""
    return normalize_export(TripTables(spark, folder).export(YELLOW), YELLOW, strict=True)


def export_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct text in a typed column of either export that strict parsing rejects."""
    tables = TripTables(spark, folder)
    return union_fleets(parse_errors(tables.export(fl), fl) for fl in FLEETS.values())


def union_wide_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Both normalized exports stacked at full width, tagged by fleet, missing columns null."""
    return union_wide(normalized_exports(TripTables(spark, folder)))


def load_export_files(spark: SparkSession, paths: Mapping[str, str], line_breaks: bool = True) -> DataFrame:
    """The CSV exports of several fleets, given as paths by fleet name, typed and stacked at full width.

    line_breaks is that of read_csv_export.
    """
    use_wall_clock(spark)
    files = {name: read_csv_export(spark, path, name, line_breaks) for name, path in paths.items()}
    return union_wide({name: normalize_export(raw, name) for name, raw in files.items()})


def window_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Exported trips wholly inside the load window, both bounds inclusive."""
    wide = union_wide_exports(spark, folder)
    return quality.filter_trip_window(wide).select(*TRIP_COLUMNS)


def window_straddlers(spark: SparkSession, folder: str) -> DataFrame:
    """Exported trips crossing a window bound, with the bound they cross."""
    wide = union_wide_exports(spark, folder).select(*TRIP_COLUMNS)
    return quality.window_straddlers(wide)


def refine_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Silver-shaped trips backfilled from the exports: window, validity rules, six columns."""
    inside = window_trips(spark, folder)
    keep = quality.passes_rules("total_amount", "passenger_count", "pickup_datetime", "dropoff_datetime")
    return inside.where(keep).select(
        "vendor_id", "pickup_datetime", "dropoff_datetime", "total_amount", "passenger_count", "source"
    )


def vendor_day_activity_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The yellow vendor-day mart rebuilt from the CSV export."""
    trips = refine_exports(spark, folder).where(F.col("source") == YELLOW.name)
    counts = count_by(trips, [F.col("vendor_id"), trip_date("pickup_datetime").alias("trip_date")])
    return flag_above_mean(counts)


# --- DuckDB statements of what these jobs return, over views named after the tables ---------

# US timestamp text to TIMESTAMP: exact padded shape, real date, else NULL.
_US_TS = (
    "CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} (AM|PM)') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)
_INT = "COALESCE(TRY_CAST({c} AS INTEGER), TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS INTEGER))"
_AMOUNT = "TRY_CAST(replace({c}, ',', '') AS DOUBLE)"


def _normalized_sql(table: str, prefix: str, columns: tuple[str, ...]) -> str:
    typed = {
        "VendorID": "VendorID AS vendor_id",
        f"{prefix}_pickup_datetime": _US_TS.format(c=f"{prefix}_pickup_datetime") + f" AS {prefix}_pickup_datetime",
        f"{prefix}_dropoff_datetime": _US_TS.format(c=f"{prefix}_dropoff_datetime") + f" AS {prefix}_dropoff_datetime",
        "passenger_count": _INT.format(c="passenger_count") + " AS passenger_count",
        "total_amount": _AMOUNT.format(c="total_amount") + " AS total_amount",
    }
    return "SELECT " + ",\n       ".join(typed.get(c, c) for c in columns) + f"\nFROM {table}"


NORMALIZED_YELLOW_EXPORT_SQL = _normalized_sql("yellow_export", "tpep", YELLOW.export_columns)
NORMALIZED_GREEN_EXPORT_SQL = _normalized_sql("green_export", "lpep", GREEN.export_columns)

WIDE_EXPORTS_SQL = f"""
WITH y AS ({NORMALIZED_YELLOW_EXPORT_SQL}),
     g AS ({NORMALIZED_GREEN_EXPORT_SQL})
SELECT * REPLACE (CAST(passenger_count AS INTEGER) AS passenger_count) FROM (
  SELECT * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime),
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         'yellow' AS source FROM y
  UNION ALL BY NAME
  SELECT * EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime),
         lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         'green' AS source FROM g)
"""

EXPORT_TRIPS_INSIDE_WINDOW_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount, source
FROM ({WIDE_EXPORTS_SQL})
WHERE pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' AND dropoff_datetime <= TIMESTAMP '2023-05-31 23:59:59'
"""

EXPORT_TRIPS_CROSSING_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount, source,
         CASE WHEN s AND e THEN 'both' WHEN s THEN 'start' WHEN e THEN 'end' END AS boundary
  FROM (SELECT *,
          pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' AND dropoff_datetime >= TIMESTAMP '2023-01-01 00:00:00' AS s,
          pickup_datetime <= TIMESTAMP '2023-05-31 23:59:59' AND dropoff_datetime > TIMESTAMP '2023-05-31 23:59:59' AS e
        FROM ({WIDE_EXPORTS_SQL}) WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL))
WHERE boundary IS NOT NULL
"""

VALID_EXPORT_TRIPS_INSIDE_WINDOW_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, total_amount, passenger_count, source
FROM ({EXPORT_TRIPS_INSIDE_WINDOW_SQL})
WHERE total_amount >= 0 AND NOT isnan(total_amount) AND passenger_count IS NOT NULL
  AND pickup_datetime < dropoff_datetime
"""

EXPORT_YELLOW_VENDOR_DAYS_SQL = f"""
WITH c AS (SELECT vendor_id, CAST(pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS INTEGER) AS total_trips
           FROM ({VALID_EXPORT_TRIPS_INSIDE_WINDOW_SQL}) WHERE source = 'yellow' GROUP BY ALL)
SELECT *, COALESCE(total_trips > (SELECT avg(total_trips) FROM c), false) AS is_above_average FROM c
"""

_TS_OK = (
    "regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} (AM|PM)') "
    "AND try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL"
)
_CHECKS = {
    "pickup_datetime": _TS_OK,
    "dropoff_datetime": _TS_OK,
    "passenger_count": "regexp_full_match({c}, '[+-]?[0-9]+')",
    "total_amount": "regexp_full_match(replace({c}, ',', ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')",
}


def _errors_sql() -> str:
    parts = []
    for table, source, prefix in (("yellow_export", "yellow", "tpep"), ("green_export", "green", "lpep")):
        for column, check in _CHECKS.items():
            name = f"{prefix}_{column}" if column.endswith("datetime") else column
            parts.append(
                f"SELECT '{source}' AS source, '{name}' AS column_name, {name} AS raw_value FROM {table} "
                f"WHERE {name} IS NOT NULL AND NOT COALESCE({check.format(c=name)}, false)"
            )
    body = "\n  UNION ALL ".join(parts)
    return f"SELECT source, column_name, raw_value, count(*) AS occurrences FROM (\n  {body}) GROUP BY ALL"


EXPORT_PARSE_ERRORS_SQL = _errors_sql()
