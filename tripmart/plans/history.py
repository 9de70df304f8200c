"""Every past state of the vendor-day counts, told from when each page was fetched.

A page's trips count from the moment its load wins its slice until another load
wins, a later fetch replaces the page, or the load is no longer complete. All of
this is worked out on narrow rows, one per fetch, with the periods in which each
held; the bodies are decoded once, where they are read. A period runs from
valid_from up to but not including valid_to, null if it lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.fleets import YELLOW, Fleet
from tripmart.functions import trip_date
from tripmart.operators import quality
from tripmart.operators.joins import join_checked
from tripmart.operators.quality import WINDOW_END, WINDOW_START
from tripmart.plans.ingest import PageLog, windowed
from tripmart.plans.lake import fresh_lakehouse
from tripmart.schemas import VENDOR_DAY_HISTORY
from tripmart.sources import pages as pg
from tripmart.sources.tables import TripTables

SLICE = ("fleet", "slice_start", "slice_end")


def _shared_periods(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Matching rows of both sides whose periods overlap, with the period that they share."""
    right = right.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    both = left.join(right, on).withColumns(
        {"valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")}
    )
    return both.drop("_from", "_to").where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))


def _running(changes: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """Turn changes at moments into periods, each with the running total of the amount."""
    moments = changes.groupBy(*keys, "at").agg(F.sum(amount).alias(amount))
    order = Window.partitionBy(*keys).orderBy("at")
    return moments.select(
        *keys,
        F.col("at").alias("valid_from"),
        F.lead("at").over(order).alias("valid_to"),
        F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(amount),
    )


def _changes(periods: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """What each period adds when it begins and takes away when it ends."""
    ends = periods.where("valid_to is not null").select(*keys, F.col("valid_to").alias("at"), (-F.col(amount)).alias(amount))
    return periods.select(*keys, F.col("valid_from").alias("at"), amount).union(ends)


def chosen_periods(summary: DataFrame) -> DataFrame:
    """Good fetches on the offset grid, each with the period in which it is its page's latest."""
    after = F.lead("fetched_at").over(Window.partitionBy("load_id", "page_offset").orderBy("fetched_at", "page_id"))
    fetches = summary.where(F.col("good") & (F.col("page_offset") % F.col("page_limit") == 0))
    fetches = fetches.withColumns({"valid_from": F.col("fetched_at"), "valid_to": after})
    return fetches.where("valid_to is null or valid_from < valid_to")


def complete_periods(chosen: DataFrame) -> DataFrame:
    """The periods in which a load is complete, with its last page and the fetch of its first."""
    short = chosen.where("page_rows < page_limit").select(
        "load_id", F.col("page_offset").alias("short_offset"), "page_limit", "valid_from", "valid_to"
    )
    full = chosen.where("page_rows >= page_limit").select("load_id", "page_offset", "valid_from", "valid_to")
    keys = ["load_id", "short_offset", "page_limit"]
    # A load usually has one short page, its last, so this makes about one row per page.
    before = _shared_periods(short, full, ["load_id"]).where("page_offset < short_offset").withColumn("pages", F.lit(1))
    held = _changes(before, keys, "pages").union(_changes(short.withColumn("pages", F.lit(0)), keys, "pages"))
    # A page that is short again later has several periods; what lies between them is left out.
    whole = _running(held, keys, "pages").where(F.col("pages") * F.col("page_limit") == F.col("short_offset"))
    whole = _shared_periods(whole, short, keys).drop("pages", "page_limit")
    first = chosen.where("page_offset = 0").select(
        "load_id", *SLICE, F.struct("fetched_at", "page_id").alias("first_fetch"), "valid_from", "valid_to"
    )
    return _shared_periods(whole, first, ["load_id"])


def winning_periods(complete: DataFrame) -> DataFrame:
    """The periods in which each load is its slice's complete load with the latest first page."""
    # A load that stays complete ends every earlier one for good, which leaves few that overlap.
    better = Window.partitionBy(*SLICE).orderBy(F.desc("first_fetch")).rowsBetween(Window.unboundedPreceding, -1)
    lasting = F.min(F.when(F.col("valid_to").isNull(), F.col("valid_from"))).over(better)
    rows = complete.withColumn("valid_to", F.least("valid_to", lasting)).where("valid_to is null or valid_from < valid_to")
    moments = rows.select(*SLICE, F.col("valid_from").alias("at")).union(rows.select(*SLICE, "valid_to")).where("at is not null")
    moments = moments.distinct().select(
        *SLICE, F.col("at").alias("valid_from"), F.lead("at").over(Window.partitionBy(*SLICE).orderBy("at")).alias("valid_to")
    )
    winner = F.max_by(F.struct("load_id", "short_offset"), "first_fetch").alias("load")
    won = _shared_periods(moments, rows, list(SLICE)).groupBy(*SLICE, "valid_from", "valid_to").agg(winner)
    return won.select("load.*", "valid_from", "valid_to")


def count_history(log: PageLog, fleet: Fleet, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """vendor_id, trip_date and every period in which the fleet's valid trips had one unchanged count.

    The state at a moment is what a refresh would return from the fetches made up to
    it. Vendor-days without trips have no period; a null vendor is a group of its own.
    """
    chosen = chosen_periods(log.summary.where(F.col("fleet") == fleet.name)).checkpoint()
    won = winning_periods(complete_periods(chosen))
    pages = chosen.select("load_id", "page_offset", "page_id", "valid_from", "valid_to")
    pages = _shared_periods(pages, won, ["load_id"]).where("page_offset <= short_offset")
    pages = pages.select("page_id", "valid_from", "valid_to").checkpoint()

    objects = pg.objects_of(log.pages, pages.select("page_id"), fleet, log.max_broadcast_rows)
    trips = windowed(pg.typed_trips(objects, fleet, keep=("page_id",)), fleet, start, end)
    trips = trips.where(quality.passes_rules("total_amount", "passenger_count", fleet.pickup, fleet.dropoff))
    counts = trips.groupBy("page_id", "vendor_id", trip_date(fleet.pickup).alias("trip_date")).agg(F.count("*").alias("total_trips"))
    days = ["vendor_id", "trip_date"]
    changes = _changes(join_checked(counts, pages, "page_id", log.max_broadcast_rows), days, "total_trips")
    # Moments at which a count stays the same don't end a period.
    changes = changes.groupBy(*days, "at").agg(F.sum("total_trips").alias("total_trips")).where("total_trips <> 0")
    periods = _running(changes, days, "total_trips").where("total_trips > 0")
    return periods.select(*days, "valid_from", "valid_to", F.col("total_trips").cast("int").alias("total_trips"))


def vendor_day_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the yellow fleet's history of vendor-day counts as a documented table and return it."""
    lake = fresh_lakehouse(spark, "history")
    lake.overwrite(VENDOR_DAY_HISTORY, count_history(PageLog(TripTables(spark, folder).pages()), YELLOW))
    return lake.read(VENDOR_DAY_HISTORY)
