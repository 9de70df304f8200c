"""Core layer: loading API page logs into typed per-fleet trip tables.

The whole page log is sorted out on a narrow per-fetch summary first (see
``tripmart.sources.pages``); only the bodies of chosen pages are decoded, where
they are read. Loading is a pure function of the page log, so a rerun over the
same log replaces rows instead of doubling them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import month_start
from tripmart.fleets import FLEETS, GREEN, YELLOW, Fleet, fleet as as_fleet
from tripmart.operators import quality
from tripmart.operators.joins import join_checked, semi_join_checked
from tripmart.operators.normalize import union_fleets
from tripmart.operators.partitioning import spread
from tripmart.operators.quality import WINDOW_END, WINDOW_START
from tripmart.plans.lake import fresh_lakehouse
from tripmart.schemas import CORE_CHANGES, INCOMPLETE_LOADS, LOAD_AUDIT, core_table
from tripmart.sources import pages as pg
from tripmart.sources.lakehouse import Lakehouse, months_between
from tripmart.sources.tables import TripTables
from tripmart.session import shared_folder


class PageLog:
    """Selections over one page log; the per-fetch summary is computed once."""

    def __init__(self, pages: DataFrame, max_broadcast_rows: int = 2_000_000):
        shared_folder(pages.sparkSession)
        self.pages = pages
        self.max_broadcast_rows = max_broadcast_rows
        # The summary, the chosen fetches and the load status are narrow (no
        # bodies; one row per fetch, page or load). Each is materialized once in
        # the shared checkpoint folder, so the bodies are parsed once for the
        # summary and every later step reads small files instead of recomputing.
        self.summary = pg.fetch_summary(spread(pages, "page_id")).checkpoint(eager=True)
        self.chosen = pg.chosen_fetches(self.summary).checkpoint(eager=True)
        self.status = pg.load_status(self.chosen).checkpoint(eager=True)
        # Any set of pages to decode is a subset of the chosen ones, so this one
        # count bounds every later broadcast of page ids.
        self.chosen_pages = self.chosen.count()

    def _fleet(self, df: DataFrame, fleet: Fleet | str | None) -> DataFrame:
        return df if fleet is None else df.where(F.col("fleet") == as_fleet(fleet).name)

    def latest_loads(self, fleet: Fleet | str | None = None) -> DataFrame:
        """Per slice, the complete load that wins."""
        return pg.latest_complete_loads(self._fleet(self.status, fleet))

    def complete_loads(self, fleet: Fleet | str | None = None) -> DataFrame:
        """Every complete load, a slice loaded twice included twice."""
        return self._fleet(self.status, fleet).where("complete")

    def objects(self, loads: DataFrame, fleet: Fleet | str | None = None) -> DataFrame:
        page_ids = pg.load_pages(self.chosen, loads).select("page_id")
        return pg.objects_of(self.pages, page_ids, fleet, self.max_broadcast_rows, known_rows=self.chosen_pages)

    def trips(self, fleet: Fleet | str, loads: DataFrame | None = None) -> DataFrame:
        """Core-typed trips of the given loads (default: the winning load of every slice)."""
        fl = as_fleet(fleet)
        loads = self.latest_loads(fl) if loads is None else loads
        return pg.typed_trips(self.objects(loads, fl), fl)

    def audit(self, fleet: Fleet | str | None = None) -> DataFrame:
        return pg.audit(self._fleet(self.chosen, fleet), self.status)

    def incomplete(self, fleet: Fleet | str | None = None) -> DataFrame:
        return pg.incomplete(self._fleet(self.summary, fleet), self.status)


def windowed(trips: DataFrame, fleet: Fleet, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    return trips.where(quality.inside_window(fleet.pickup, fleet.dropoff, start, end))


def record_audit(lake: Lakehouse, log: PageLog, fleet: Fleet) -> None:
    """Rows per page, running totals and the incomplete loads that were left out."""
    lake.overwrite_partition(LOAD_AUDIT, log.audit(fleet), {"fleet": fleet.name})
    lake.overwrite_partition(INCOMPLETE_LOADS, log.incomplete(fleet), {"fleet": fleet.name})


def ingest_core(lake: Lakehouse, log: PageLog, fleet: Fleet | str, start=WINDOW_START, end=WINDOW_END) -> str:
    """Load one fleet's window into its core table, uncleansed.

    Trips inside the window are replaced; all others stay, also those in the same months.
    """
    fl = as_fleet(fleet)
    replace_window(lake, fl, windowed(log.trips(fl), fl, start, end), start, end)
    record_audit(lake, log, fl)
    return lake.name(core_table(fl))


def replace_window(lake: Lakehouse, fleet: Fleet, trips: DataFrame, start, end) -> None:
    """Make the core table's trips inside the window exactly the given ones.

    A trip whose dropoff precedes its pickup can lie inside the window and yet be
    stored in a later month, so such months are rewritten too, with the rest of their rows.
    """
    spec, months = core_table(fleet), set(months_between(start, end))
    if lake.exists(spec):
        trips = lake.staged(trips)
        core = lake.read(spec)
        # Whole months after the window can be skipped or read by their folder names.
        later = core.where(month_start(fleet.pickup) >= month_start(F.lit(end)))
        late = windowed(later, fleet, start, end).where(F.col(fleet.pickup) > F.lit(end)).select(fleet.pickup)
        reached = trips.select(fleet.pickup).union(late).select(month_start(fleet.pickup).alias("month")).distinct()
        months |= {row["month"] for row in reached.collect()}
        inside = F.coalesce(quality.inside_window(fleet.pickup, fleet.dropoff, start, end), F.lit(False))
        trips = lake.staged(lake.read_months(spec, sorted(months)).where(~inside).unionByName(trips))
    mark_changed(lake, fleet, sorted(months))
    lake.replace_months(spec, trips, sorted(months))


def mark_changed(lake: Lakehouse, fleet: Fleet, months: list[dt.date]) -> None:
    """Note which months of core are about to change, so that later layers look at no others."""
    run = uuid.uuid4().hex
    rows = [(fleet.name, month, run) for month in months]
    lake.append(CORE_CHANGES, lake.spark.createDataFrame(rows, "source string, pickup_month date, load_run string").coalesce(1))


def ingest_pickup_range(lake: Lakehouse, log: PageLog, fleet: Fleet | str, start, end) -> str:
    """Load trips picked up in [start, end) and replace only that range's rows in the core table.

    The dropoff is not tested, so consecutive ranges hold every trip exactly once.
    The kept rows of the overlapped months and the new ones are staged in the
    shared folder before those months are rewritten, since the plan reads the
    partitions it replaces.
    """
    fl = as_fleet(fleet)
    spec = core_table(fl)
    months = months_between(start, end - dt.timedelta(microseconds=1))
    fresh = log.trips(fl).where(quality.in_pickup_range(fl.pickup, start, end))
    if lake.exists(spec):
        # Only the months the range overlaps are read and rewritten.
        kept = lake.read_months(spec, months).where(~quality.in_pickup_range(fl.pickup, start, end))
        fresh = lake.staged(kept.unionByName(fresh))
    mark_changed(lake, fl, months)
    lake.replace_months(spec, fresh, months)
    record_audit(lake, log, fl)
    return lake.name(spec)


def append_core_loads(lake: Lakehouse, log: PageLog, fleet: Fleet | str, start=WINDOW_START, end=WINDOW_END) -> str:
    """Append the rows of every complete load to the core table by name (no replacement)."""
    fl = as_fleet(fleet)
    trips = lake.staged(windowed(log.trips(fl, log.complete_loads(fl)), fl, start, end))
    months = trips.select(month_start(fl.pickup).alias("month")).distinct().collect()
    mark_changed(lake, fl, sorted(row["month"] for row in months))
    lake.append(core_table(fl), trips)
    return lake.name(core_table(fl))


# --- resumable loading -------------------------------------------------------------------------


def _finished_attempt(spark: SparkSession, batch_folder: str) -> str | None:
    """An attempt folder under ``batch_folder`` whose write committed (it holds ``_SUCCESS``)."""
    jvm = spark._jvm
    base = jvm.org.apache.hadoop.fs.Path(batch_folder)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    for status in fs.listStatus(base):
        attempt = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
            return attempt.toString()
    return None


def ingest_core_resumable(lake: Lakehouse, log: PageLog, fleet: Fleet | str, start=WINDOW_START,
                          end=WINDOW_END, after_batch=None) -> str:
    """Load a fleet's window in monthly batches that survive a restart.

    Each batch (the winning loads whose slice starts in one month) is written to
    a new attempt folder under the lakehouse; the job commit protocol leaves a
    ``_SUCCESS`` marker only when the write finished. A restart with the same
    inputs reuses committed attempts and redoes the rest, and a batch whose
    loads changed gets a new folder. The core table is only replaced once
    every batch is in place, so a stopped run never leaves a partial load
    visible; the window's months are then replaced in one write.
    ``after_batch(month)`` is called after each committed batch.
    """
    fl = as_fleet(fleet)
    spark = lake.spark
    month = F.date_format(F.col("slice_start"), "yyyy-MM")
    loads = log.latest_loads(fl).withColumn("batch", month)
    # One small row per month: the month, its number of chosen pages and an
    # order-free hash of their ids, so a month whose pages changed gets a new folder.
    batches = (
        pg.load_pages(log.chosen, loads)
        .groupBy(month.alias("batch"))
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum(F.xxhash64("load_id", "page_id").cast("decimal(38,0)")).alias("ids_hash"),
        )
        .orderBy("batch")
        .collect()
    )
    folders = []
    for row in batches:
        digest = hashlib.sha1(f"{row['pages']}:{row['ids_hash']}:{start}:{end}".encode()).hexdigest()[:16]
        batch_folder = f"{lake.root}/_batches/{fl.name}/{row['batch']}-{digest}"
        done = _finished_attempt(spark, batch_folder)
        if done is not None:
            folders.append(done)
            continue
        # Each attempt writes a new folder; an attempt cut short is left as it is
        # and ignored, so nothing a stopped run wrote is ever overwritten.
        attempt = f"{batch_folder}/attempt-{uuid.uuid4().hex[:12]}"
        month_loads = loads.where(F.col("batch") == row["batch"])
        windowed(log.trips(fl, month_loads), fl, start, end).write.mode("errorifexists").parquet(attempt)
        folders.append(attempt)
        if after_batch is not None:
            after_batch(row["batch"])
    spec = core_table(fl)
    if folders:
        rows = spark.read.schema(lake_schema(lake, spec)).parquet(*folders)
    else:
        rows = spark.createDataFrame([], lake_schema(lake, spec))
    replace_window(lake, fl, rows, start, end)
    record_audit(lake, log, fl)
    return lake.name(spec)


def lake_schema(lake: Lakehouse, spec):
    lake.declare(spec)
    return lake.read(spec).schema


# --- jobs over a data folder -------------------------------------------------------------------


def _log(spark: SparkSession, folder: str, fleet: Fleet | str | None = None) -> PageLog:
    """The page log; with a fleet, only its pages are read."""
    shared_folder(spark)  # the page log checkpoints its fetch summary there
    pages = TripTables(spark, folder).pages()
    return PageLog(pages if fleet is None else pages.where(F.col("fleet") == as_fleet(fleet).name))


def decode_trip_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every good fetch's body as one row per trip object, values kept as text.

    No fetch is dropped as a repeat here; this is the raw decoded log, made in
    one pass: each body is decoded where it is read (a log arriving in fewer
    splits than cores is first spread over them).
    """
    pages = spread(TripTables(spark, folder).pages(), "page_id")
    objects = pg.decoded_body("body", pg.all_keys())
    good = pages.where((F.col("status") == 200) & objects.isNotNull())
    return good.select("page_id", "fleet", F.posexplode(objects).alias("ordinal", "o")).select(
        "page_id",
        "ordinal",
        "fleet",
        F.col("o.vendorid").alias("vendorid"),
        F.col("o.passenger_count").alias("passenger_count"),
        F.col("o.total_amount").alias("total_amount"),
        pg.by_fleet("pickup_datetime").alias("pickup_datetime"),
        pg.by_fleet("dropoff_datetime").alias("dropoff_datetime"),
    )


def fetch_trip_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages worth loading: each slice's latest complete load, one good fetch per page.

    Loading them gives the same trips as loading the whole log, with failed,
    cut-off, repeated and outdated fetches gone. Bodies stay where they are read.
    """
    log = _log(spark, folder)
    won = pg.load_pages(log.chosen, log.latest_loads()).select("page_id")
    return semi_join_checked(log.pages, won, "page_id", log.max_broadcast_rows, known_rows=log.chosen_pages).select(*log.pages.columns)


def ingest_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Objects per chosen page with running totals and completeness, written to the audit table."""
    lake = fresh_lakehouse(spark, "audit")
    log = _log(spark, folder)
    for fl in FLEETS.values():
        lake.overwrite_partition(LOAD_AUDIT, log.audit(fl), {"fleet": fl.name})
    return lake.read(LOAD_AUDIT).select(*LOAD_AUDIT.column_names)


def incomplete_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads that never reached a short page, so they are never taken for finished ones."""
    lake = fresh_lakehouse(spark, "incomplete")
    log = _log(spark, folder)
    for fl in FLEETS.values():
        lake.overwrite_partition(INCOMPLETE_LOADS, log.incomplete(fl), {"fleet": fl.name})
    return lake.read(INCOMPLETE_LOADS).select(*INCOMPLETE_LOADS.column_names)


def page_boundary_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Page boundaries where offset paging repeated the previous page's last trip.

    Only the first and last object of each chosen page are kept, as sorted
    key/value text, so the self-join on (load, offset) moves two small values per page.
    """
    log = _log(spark, folder)
    chosen = log.chosen.where(F.col("page_rows") > 0)
    bodies = spread(
        semi_join_checked(
            log.pages, chosen.select("page_id"), "page_id", log.max_broadcast_rows, known_rows=log.chosen_pages
        ),
        "page_id",
    )
    as_maps = F.from_json("body", "array<map<string,string>>")

    def text(obj):
        return F.to_json(F.array_sort(F.map_entries(obj)))

    ends = bodies.select(
        "page_id",
        # Also tried on pages that aren't chosen, and an empty page has no first trip.
        text(F.try_element_at(as_maps, F.lit(1))).alias("first_text"),
        text(F.try_element_at(as_maps, F.lit(-1))).alias("last_text"),
    )
    pages = chosen.join(ends, "page_id").select("load_id", "fleet", "page_offset", "page_limit", "first_text", "last_text")
    prev = pages.select(
        "load_id",
        (F.col("page_offset") + F.col("page_limit")).alias("page_offset"),
        F.col("last_text").alias("prev_last_text"),
    )
    return (
        pages.where(F.col("page_offset") > 0)
        .join(prev, ["load_id", "page_offset"])
        .where(F.col("first_text") == F.col("prev_last_text"))
        .select("load_id", "page_offset", "fleet")
    )


def _ingest_fleet(spark: SparkSession, folder: str, fleet: Fleet) -> DataFrame:
    lake = fresh_lakehouse(spark, f"core_{fleet.name}")
    return spark.table(ingest_core(lake, _log(spark, folder, fleet), fleet))


def ingest_core_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """The yellow core table loaded from the page log for the January-May 2023 window."""
    return _ingest_fleet(spark, folder, YELLOW)


def ingest_core_green(spark: SparkSession, folder: str) -> DataFrame:
    """The green core table loaded from the page log for the January-May 2023 window."""
    return _ingest_fleet(spark, folder, GREEN)


def reload_core_window(spark: SparkSession, folder: str) -> DataFrame:
    """Load the yellow window twice into the same table; the second run changes nothing."""
    lake = fresh_lakehouse(spark, "reload")
    log = _log(spark, folder)
    ingest_core(lake, log, YELLOW)
    return spark.table(ingest_core(lake, log, YELLOW))


def ingest_window_half_open(spark: SparkSession, folder: str,
                            start: dt.datetime = dt.datetime(2023, 3, 1),
                            end: dt.datetime = dt.datetime(2023, 4, 1)) -> DataFrame:
    """A recurring yellow load for the pickup range [start, end)."""
    lake = fresh_lakehouse(spark, "range")
    return spark.table(ingest_pickup_range(lake, _log(spark, folder, YELLOW), YELLOW, start, end))


# --- DuckDB statements of what these jobs return, over views named after the tables ---------

_ALL_KEYS = "vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, lpep_pickup_datetime, lpep_dropoff_datetime"
_OBJECT_STRUCT = "[{" + ", ".join(f'"{k.strip()}": "VARCHAR"' for k in _ALL_KEYS.split(",")) + "}]"

GOOD_FETCHES_SQL = """
SELECT *, json_array_length(body) AS page_rows FROM trip_pages
WHERE status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
"""

CHOSEN_FETCHES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY load_id, page_offset ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM ({GOOD_FETCHES_SQL}))
WHERE rn = 1
"""

LOAD_COMPLETENESS_SQL = f"""
WITH c AS ({CHOSEN_FETCHES_SQL}),
     s AS (SELECT load_id, min(page_offset) FILTER (WHERE page_rows < page_limit) AS short_offset FROM c GROUP BY load_id),
     g AS (SELECT c.load_id, count(*) AS grid_pages FROM c JOIN s USING (load_id)
           WHERE c.page_offset <= s.short_offset AND c.page_offset % c.page_limit = 0 GROUP BY c.load_id)
SELECT DISTINCT c.load_id, c.fleet, c.slice_start, c.slice_end, c.page_limit, s.short_offset,
       COALESCE(s.short_offset IS NOT NULL AND s.short_offset % c.page_limit = 0
                AND g.grid_pages = s.short_offset // c.page_limit + 1, false) AS complete
FROM c JOIN s USING (load_id) LEFT JOIN g USING (load_id)
"""

WINNING_LOAD_OBJECTS_SQL = f"""
WITH c AS ({CHOSEN_FETCHES_SQL}),
     l AS ({LOAD_COMPLETENESS_SQL}),
     f AS (SELECT load_id, fetched_at AS first_at, page_id AS first_id FROM c WHERE page_offset = 0),
     w AS (SELECT * EXCLUDE (rn) FROM (
             SELECT l.*, row_number() OVER (PARTITION BY fleet, slice_start, slice_end
                                            ORDER BY first_at DESC, first_id DESC) AS rn
             FROM l JOIN f USING (load_id) WHERE complete) WHERE rn = 1)
SELECT c.page_id, c.fleet, unnest(from_json(c.body, '{_OBJECT_STRUCT}')) AS o
FROM c JOIN w USING (load_id)
WHERE c.page_offset <= w.short_offset AND c.page_offset % w.page_limit = 0
"""


def _core_sql(fleet: str, prefix: str, where: str) -> str:
    return f"""
SELECT * FROM (
  SELECT o.vendorid AS vendor_id,
         TRY_CAST(o.{prefix}_pickup_datetime AS TIMESTAMP) AS {prefix}_pickup_datetime,
         TRY_CAST(o.{prefix}_dropoff_datetime AS TIMESTAMP) AS {prefix}_dropoff_datetime,
         TRY_CAST(o.total_amount AS FLOAT) AS total_amount,
         TRY_CAST(o.passenger_count AS FLOAT) AS passenger_count
  FROM ({WINNING_LOAD_OBJECTS_SQL}) WHERE fleet = '{fleet}')
WHERE {where.format(p=prefix)}
"""


_WINDOW = (
    "{p}_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00' "
    "AND {p}_dropoff_datetime <= TIMESTAMP '2023-05-31 23:59:59'"
)
YELLOW_CORE_FROM_PAGES_SQL = _core_sql("yellow", "tpep", _WINDOW)
GREEN_CORE_FROM_PAGES_SQL = _core_sql("green", "lpep", _WINDOW)
YELLOW_MARCH_2023_PICKUPS_FROM_PAGES_SQL = _core_sql(
    "yellow", "tpep",
    "{p}_pickup_datetime >= TIMESTAMP '2023-03-01 00:00:00' AND {p}_pickup_datetime < TIMESTAMP '2023-04-01 00:00:00'",
)

DECODED_GOOD_FETCHES_SQL = f"""
SELECT page_id, CAST(ordinal AS INTEGER) AS ordinal, fleet, o.vendorid AS vendorid, o.passenger_count AS passenger_count,
       o.total_amount AS total_amount,
       CASE fleet WHEN 'yellow' THEN o.tpep_pickup_datetime WHEN 'green' THEN o.lpep_pickup_datetime END AS pickup_datetime,
       CASE fleet WHEN 'yellow' THEN o.tpep_dropoff_datetime WHEN 'green' THEN o.lpep_dropoff_datetime END AS dropoff_datetime
FROM (SELECT page_id, fleet, unnest(generate_series(0, len(x) - 1)) AS ordinal, unnest(x) AS o
      FROM (SELECT page_id, fleet, from_json(body, '{_OBJECT_STRUCT}') AS x FROM ({GOOD_FETCHES_SQL})))
"""

LOAD_AUDIT_SQL = f"""
SELECT c.load_id, c.page_offset, c.fleet, c.page_rows,
       sum(c.page_rows) OVER (PARTITION BY c.load_id ORDER BY c.page_offset) AS running_total, l.complete
FROM ({CHOSEN_FETCHES_SQL}) c JOIN ({LOAD_COMPLETENESS_SQL}) l USING (load_id)
"""

INCOMPLETE_LOADS_SQL = f"""
SELECT load_id, fleet, slice_start, slice_end,
       count(DISTINCT page_offset) FILTER (WHERE good) AS good_pages, count(*) FILTER (WHERE NOT good) AS bad_fetches
FROM (SELECT *, status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS good FROM trip_pages)
WHERE load_id NOT IN (SELECT load_id FROM ({LOAD_COMPLETENESS_SQL}) WHERE complete)
GROUP BY load_id, fleet, slice_start, slice_end
"""

_ENTRIES = """list_sort(map_entries(from_json(json_extract(body, '{path}'), '"MAP(VARCHAR, VARCHAR)"')))"""
REPEATED_PAGE_BOUNDARIES_SQL = f"""
WITH c AS (SELECT load_id, fleet, page_offset, page_limit,
                  {_ENTRIES.format(path='$[0]')} AS first_object,
                  {_ENTRIES.format(path='$[#-1]')} AS last_object
           FROM ({CHOSEN_FETCHES_SQL}) WHERE page_rows > 0)
SELECT cur.load_id, cur.page_offset, cur.fleet
FROM c AS cur JOIN c AS prev
  ON prev.load_id = cur.load_id AND prev.page_offset = cur.page_offset - cur.page_limit
WHERE cur.page_offset > 0 AND cur.first_object = prev.last_object
"""

BOTH_CORES_FROM_PAGES_SQL = f"""
SELECT 'yellow' AS fleet, vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       total_amount, passenger_count FROM ({YELLOW_CORE_FROM_PAGES_SQL})
UNION ALL
SELECT 'green', vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, total_amount, passenger_count
FROM ({GREEN_CORE_FROM_PAGES_SQL})
"""

YELLOW_CORE_WITH_COMPLETE_LOADS_APPENDED_SQL = f"""
WITH c AS ({CHOSEN_FETCHES_SQL}),
     l AS (SELECT * FROM ({LOAD_COMPLETENESS_SQL}) WHERE complete AND fleet = 'yellow'),
     o AS (SELECT unnest(from_json(c.body, '{_OBJECT_STRUCT}')) AS o FROM c JOIN l USING (load_id)
           WHERE c.page_offset <= l.short_offset AND c.page_offset % l.page_limit = 0),
     t AS (SELECT o.vendorid AS vendor_id, TRY_CAST(o.tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
                  TRY_CAST(o.tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
                  TRY_CAST(o.total_amount AS FLOAT) AS total_amount, TRY_CAST(o.passenger_count AS FLOAT) AS passenger_count
           FROM o)
SELECT * FROM t WHERE {_WINDOW.format(p="tpep")}
UNION ALL
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, passenger_count FROM yellow_core
"""


def late_reported(log: PageLog) -> DataFrame:
    """Trips that a newer complete load of a slice returned but the previous complete load lacked.

    Only slices loaded completely at least twice take part. The two newest
    complete loads of each such slice are decoded and compared as bags, so a
    trip reported twice in the newer load and once in the older counts once.
    """
    ranked = log.status.where("complete").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("fleet", "slice_start", "slice_end").orderBy(F.col("first_fetch").desc())
        ),
    )
    pair = ranked.where(F.col("rank") <= 2)
    reloaded = pair.where(F.col("rank") == 2).select("fleet", "slice_start", "slice_end")
    pair = pair.join(reloaded, ["fleet", "slice_start", "slice_end"], "left_semi")
    frames = []
    for fl in FLEETS.values():
        loads = pair.where(F.col("fleet") == fl.name)
        trips = pg.typed_trips(log.objects(loads, fl), fl, keep=("fleet", "slice_start", "slice_end", "load_id"))
        ranks = join_checked(trips, loads.select("load_id", "rank"), "load_id", log.max_broadcast_rows)
        frames.append(
            ranks.select(
                "rank", "fleet", "slice_start", "slice_end", "vendor_id",
                F.col(fl.pickup).alias("pickup_datetime"), F.col(fl.dropoff).alias("dropoff_datetime"),
                "total_amount", "passenger_count",
            )
        )
    rows = union_fleets(frames)
    newer = rows.where(F.col("rank") == 1).drop("rank")
    older = rows.where(F.col("rank") == 2).drop("rank")
    return newer.exceptAll(older)


def late_reported_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Late-reported trips: what a reload of a slice added over the load before it."""
    return late_reported(_log(spark, folder))

LATE_REPORTED_TRIPS_SQL = f"""
WITH c AS ({CHOSEN_FETCHES_SQL}),
     l AS (SELECT * FROM ({LOAD_COMPLETENESS_SQL}) WHERE complete),
     f AS (SELECT load_id, fetched_at AS first_at, page_id AS first_id FROM c WHERE page_offset = 0),
     r AS (SELECT l.*, row_number() OVER w AS rank, count(*) OVER (PARTITION BY fleet, slice_start, slice_end) AS loads
           FROM l JOIN f USING (load_id)
           WINDOW w AS (PARTITION BY fleet, slice_start, slice_end ORDER BY first_at DESC, first_id DESC)),
     p AS (SELECT * FROM r WHERE rank <= 2 AND loads >= 2),
     o AS (SELECT p.rank, p.fleet, p.slice_start, p.slice_end, unnest(from_json(c.body, '{_OBJECT_STRUCT}')) AS o
           FROM c JOIN p USING (load_id)
           WHERE c.page_offset <= p.short_offset AND c.page_offset % p.page_limit = 0),
     t AS (SELECT rank, fleet, slice_start, slice_end, o.vendorid AS vendor_id,
                  TRY_CAST(CASE fleet WHEN 'yellow' THEN o.tpep_pickup_datetime ELSE o.lpep_pickup_datetime END AS TIMESTAMP) AS pickup_datetime,
                  TRY_CAST(CASE fleet WHEN 'yellow' THEN o.tpep_dropoff_datetime ELSE o.lpep_dropoff_datetime END AS TIMESTAMP) AS dropoff_datetime,
                  TRY_CAST(o.total_amount AS FLOAT) AS total_amount, TRY_CAST(o.passenger_count AS FLOAT) AS passenger_count
           FROM o)
SELECT fleet, slice_start, slice_end, vendor_id, pickup_datetime, dropoff_datetime, total_amount, passenger_count
FROM t WHERE rank = 1
EXCEPT ALL
SELECT fleet, slice_start, slice_end, vendor_id, pickup_datetime, dropoff_datetime, total_amount, passenger_count
FROM t WHERE rank = 2
"""


def slice_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per fleet and slice, how long the winning load took and how many fetches it needed.

    Reads only the narrow per-fetch summary: pages are the winning load's chosen
    pages up to its short page, fetches count every attempt of that load
    (failed, cut-off and repeated ones included), and the time runs from its
    first fetch to the last chosen page. Slow or retry-heavy slices point at
    throttling by the API.
    """
    log = _log(spark, folder)
    winners = log.latest_loads()
    pages = pg.load_pages(log.chosen, winners).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("pages"), F.max("fetched_at").alias("last_fetched_at")
    )
    attempts = log.summary.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.min("fetched_at").alias("first_fetched_at")
    )
    return (
        winners.select("fleet", "slice_start", "slice_end", "load_id")
        .join(pages, "load_id")
        .join(attempts, "load_id")
        .select(
            "fleet", "slice_start", "slice_end", "load_id", "pages", "fetches", "first_fetched_at",
            "last_fetched_at",
            ((F.unix_micros("last_fetched_at") - F.unix_micros("first_fetched_at")) / 1e6).alias("load_seconds"),
        )
    )


SLICE_LOAD_LATENCY_SQL = f"""
WITH c AS ({CHOSEN_FETCHES_SQL}),
     l AS (SELECT * FROM ({LOAD_COMPLETENESS_SQL}) WHERE complete),
     f AS (SELECT load_id, fetched_at AS first_at, page_id AS first_id FROM c WHERE page_offset = 0),
     w AS (SELECT * EXCLUDE (rn) FROM (
             SELECT l.*, row_number() OVER (PARTITION BY fleet, slice_start, slice_end
                                            ORDER BY first_at DESC, first_id DESC) AS rn
             FROM l JOIN f USING (load_id)) WHERE rn = 1),
     p AS (SELECT c.load_id, count(*) AS pages, max(c.fetched_at) AS last_fetched_at
           FROM c JOIN w USING (load_id)
           WHERE c.page_offset <= w.short_offset AND c.page_offset % w.page_limit = 0 GROUP BY c.load_id),
     a AS (SELECT load_id, count(*) AS fetches, min(fetched_at) AS first_fetched_at FROM trip_pages GROUP BY load_id)
SELECT w.fleet, w.slice_start, w.slice_end, w.load_id, p.pages, a.fetches, a.first_fetched_at, p.last_fetched_at,
       (epoch_us(p.last_fetched_at) - epoch_us(a.first_fetched_at)) / 1e6 AS load_seconds
FROM w JOIN p USING (load_id) JOIN a USING (load_id)
"""
