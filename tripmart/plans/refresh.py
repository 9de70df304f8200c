"""Layered refresh (pages -> core -> silver -> gold), catalog checks and incremental silver.

Each layer reads only the table of the layer before it, and every write
replaces instead of appending, so running a refresh twice gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.fleets import FLEETS, YELLOW, fleet as as_fleet
from tripmart.functions import month_start, trip_date
from tripmart.operators import quality
from tripmart.operators.aggregates import count_by, flag_above_mean
from tripmart.operators.normalize import union_fleets
from tripmart.operators.quality import WINDOW_END, WINDOW_START
from tripmart.plans.ingest import YELLOW_CORE_FROM_PAGES_SQL, PageLog, ingest_core
from tripmart.plans.lake import fresh_lakehouse
from tripmart.plans.silver import publish_silver
from tripmart.schemas import (
    CORE_CHANGES,
    GOLD_COUNTS,
    GOLD_VENDOR_DAY,
    SILVER_MONTHS,
    SILVER_REJECTS,
    SILVER_TRIPS,
    TableSpec,
    core_table,
)
from tripmart.session import shared_folder
from tripmart.sources.lakehouse import Lakehouse
from tripmart.sources.tables import TripTables


def refresh(lake: Lakehouse, pages: DataFrame, fleets=tuple(FLEETS), start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Take raw API pages through core, silver and gold; return the gold table.

    Core replaces the window's months; silver, its quarantine and the
    vendor-day counts are refreshed only for the fleet-months whose core rows
    changed; the gold table is then re-flagged from the small count table,
    because any change moves the mean behind every flag.
    """
    log = PageLog(pages)
    for name in fleets:
        ingest_core(lake, log, name, start, end)
    return refresh_marts(lake)


def refresh_marts(lake: Lakehouse) -> DataFrame:
    """Bring silver and gold up to date with the core months that loads changed; return the gold table.

    Only these months of core are read. They stay on record until every layer is
    written, so what a stopped run left undone is done by the next one.
    """
    lake.declare(CORE_CHANGES)
    noted = [row.asDict() for row in lake.read(CORE_CHANGES).collect()]  # a few rows per load
    months: dict[str, set] = {}
    for row in noted:
        months.setdefault(row["source"], set()).add(row["pickup_month"])
    if months:
        cores = {name: lake.read_months(core_table(as_fleet(name)), sorted(chosen)) for name, chosen in months.items()}
        refresh_silver(lake, cores, then=lambda changed: refresh_counts(lake, changed), months=months)
    lake.declare(GOLD_COUNTS)
    lake.overwrite(GOLD_VENDOR_DAY, flag_above_mean(fleet_counts(lake.read(GOLD_COUNTS))))
    done = F.col("load_run").isin(sorted({row["load_run"] for row in noted}))
    lake.overwrite(CORE_CHANGES, lake.staged(lake.read(CORE_CHANGES).where(~done)))
    return lake.read(GOLD_VENDOR_DAY)


def refresh_counts(lake: Lakehouse, changed: list[tuple[str, object]]) -> None:
    """Recount vendor-days of the changed fleet-months from silver (partition-pruned reads)."""
    for source in sorted({s for s, _ in changed}):
        months = [m for s, m in changed if s == source]
        rows = lake.read_months(SILVER_TRIPS, months).where(F.col("source") == source)
        counts = count_by(rows, [F.col("vendor_id"), trip_date("pickup_datetime").alias("trip_date")])
        lake.replace_months(GOLD_COUNTS, counts.withColumn("source", F.lit(source)), months, fixed={"source": source})


def fleet_counts(counts: DataFrame, fleets: tuple[str, ...] | None = (YELLOW.name,)) -> DataFrame:
    """Vendor-day counts of the chosen fleets (summed across them when several are chosen)."""
    if fleets is not None:
        counts = counts.where(F.col("source").isin(list(fleets)))
    return counts.groupBy("vendor_id", "trip_date").agg(F.sum("total_trips").cast("int").alias("total_trips"))


def layer_tables(fleets=tuple(FLEETS)) -> dict[str, TableSpec]:
    tables = {f"core_{name}": core_table(as_fleet(name)) for name in fleets}
    tables.update(silver=SILVER_TRIPS, gold=GOLD_VENDOR_DAY)
    return tables


COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("layer_table", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("has_comment", T.BooleanType()),
    ]
)


def table_comments(lake: Lakehouse, tables: Mapping[str, TableSpec]) -> DataFrame:
    """One row per table (column_name null) and per column, saying whether a description is stored.

    Reads catalog metadata only: a few rows per table, whatever the data size.
    """
    spark = lake.spark
    rows = []
    for label, spec in tables.items():
        name = lake.name(spec)
        table = spark.catalog.getTable(name)
        rows.append((label, None, None, bool((table.description or "").strip())))
        for column in spark.catalog.listColumns(name):
            rows.append((label, column.name, column.dataType.lower(), bool((column.description or "").strip())))
    return spark.createDataFrame(rows, COMMENT_SCHEMA)


def layered_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every layer from the page log and return the gold vendor-day table."""
    shared_folder(spark)
    lake = fresh_lakehouse(spark, "layers")
    return refresh(lake, TripTables(spark, folder).pages())


def catalog_table_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the layers, then read back every table's and column's description."""
    shared_folder(spark)
    lake = fresh_lakehouse(spark, "catalog")
    refresh(lake, TripTables(spark, folder).pages())
    return table_comments(lake, layer_tables())


# --- incremental silver ------------------------------------------------------------------------


def month_fingerprints(cores: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and an order-free hash of the core rows per fleet and pickup month.

    One partially aggregated pass; the result has one row per fleet and month.
    Summing 64-bit hashes as DECIMAL(38,0) cannot overflow, and repeats count,
    so a changed bag of rows changes the fingerprint.
    """
    frames = []
    for name, core in cores.items():
        fl = as_fleet(name)
        h = F.xxhash64(*[F.col(c) for c in fl.core_columns]).cast("decimal(38,0)")
        frames.append(
            core.groupBy(month_start(fl.pickup).alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("core_rows"), F.sum(h).alias("h"))
            .select(
                F.lit(fl.name).alias("source"),
                "pickup_month",
                "core_rows",
                F.pmod(F.col("h"), F.lit(2**63 - 1)).cast("bigint").alias("core_fingerprint"),
            )
        )
    return union_fleets(frames)


def in_months(when: str, months) -> Column:
    """Timestamp in any of the given calendar months, as ranges Parquet statistics can prune."""
    cond = F.lit(False)
    for m in months:
        start = dt.datetime(m.year, m.month, 1)
        end = dt.datetime(m.year + m.month // 12, m.month % 12 + 1, 1)
        cond = cond | ((F.col(when) >= F.lit(start)) & (F.col(when) < F.lit(end)))
    return F.coalesce(cond, F.lit(False))


def refresh_silver(
    lake: Lakehouse, cores: Mapping[str, DataFrame], then: Callable[[list], None] | None = None,
    months: Mapping[str, set[dt.date]] | None = None,
) -> list[tuple[str, object]]:
    """Bring silver up to date with the core frames, replacing only changed fleet-months.

    Fleets that aren't given keep what they have, as do months outside ``months``
    if these are named per fleet; the frames then hold no others. ``then`` gets the changed pairs
    and updates what depends on silver; only after it are the months' fingerprints
    stored, so a run that stops before is repeated by the next one.

    The current month fingerprints are compared with those stored when silver
    was last built; the list of changed (fleet, month) pairs is small (fleets
    times months). Changed months are refined again from core (read with
    pickup-range filters that reach the scan) and replace their silver
    partitions; unchanged months are not read or written, and a month whose
    core rows all disappeared ends with no silver rows. Returns the changed pairs.
    """
    # One aggregate pass over core, kept so the comparison, the stored copy
    # and the returned list do not scan core again.
    current = lake.staged(month_fingerprints(cores))
    if not (lake.exists(SILVER_TRIPS) and lake.exists(SILVER_MONTHS)):
        publish_silver(lake, cores)
        changed = [(r["source"], r["pickup_month"]) for r in current.select("source", "pickup_month").collect()]
        if then:
            then(changed)
        lake.overwrite(SILVER_MONTHS, current)
        return changed

    given = F.col("source").isin([as_fleet(name).name for name in cores])
    if months is not None:
        named = [(F.col("source") == name) & F.col("pickup_month").isin(sorted(chosen)) for name, chosen in months.items()]
        given = reduce(or_, named, F.lit(False))
    others = lake.staged(lake.read(SILVER_MONTHS).where(~given))
    stored = lake.read(SILVER_MONTHS).where(given)
    joined = current.alias("c").join(stored.alias("s"), ["source", "pickup_month"], "full_outer")
    differs = ~F.col("c.core_rows").eqNullSafe(F.col("s.core_rows")) | ~F.col("c.core_fingerprint").eqNullSafe(
        F.col("s.core_fingerprint")
    )
    changed = [(r["source"], r["pickup_month"]) for r in joined.where(differs).select("source", "pickup_month").collect()]
    if not changed:
        return changed

    for source in sorted({s for s, _ in changed}):
        months = [m for s, m in changed if s == source]
        fl = as_fleet(source)
        core = cores.get(source)
        if core is None:
            kept = lake.read_months(SILVER_TRIPS, months).limit(0)
            dropped = lake.read_months(SILVER_REJECTS, months).limit(0)
        else:
            changed_rows = core.where(in_months(fl.pickup, months))
            kept, dropped = quality.refine(changed_rows, fl), quality.rejects(changed_rows, fl)
        # Silver and quarantine are stored by fleet and month: only changed months are written.
        lake.replace_months(SILVER_TRIPS, kept, months, fixed={"source": source})
        lake.replace_months(SILVER_REJECTS, dropped, months, fixed={"source": source})
    if then:
        then(changed)
    lake.overwrite(SILVER_MONTHS, current.unionByName(others))
    return changed


# --- DuckDB statement of the gold rows a refresh from the page log returns -------------------

GOLD_FROM_PAGES_SQL = f"""
WITH s AS (SELECT vendor_id, tpep_pickup_datetime AS pickup_datetime FROM ({YELLOW_CORE_FROM_PAGES_SQL})
           WHERE total_amount >= 0 AND NOT isnan(total_amount) AND passenger_count IS NOT NULL
             AND NOT isnan(passenger_count) AND tpep_pickup_datetime < tpep_dropoff_datetime),
     c AS (SELECT vendor_id, CAST(pickup_datetime AS DATE) AS trip_date, CAST(count(*) AS INTEGER) AS total_trips
           FROM s GROUP BY ALL)
SELECT *, COALESCE(total_trips > (SELECT avg(total_trips) FROM c), false) AS is_above_average FROM c
"""


def core_month_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an order-free hash of the core rows per fleet and pickup month.

    The change detector behind the incremental silver refresh: two builds of a
    month hold the same bag of rows exactly when both numbers agree (up to hash
    collisions), so comparing two runs' fingerprints lists the months to redo.
    """
    tables = TripTables(spark, folder)
    return month_fingerprints({name: tables.core(name) for name in FLEETS})


CORE_MONTH_ROWS_SQL = """
SELECT 'yellow' AS source, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, count(*) AS core_rows
FROM yellow_core GROUP BY ALL
UNION ALL
SELECT 'green', CAST(date_trunc('month', lpep_pickup_datetime) AS DATE), count(*) FROM green_core GROUP BY ALL
"""
