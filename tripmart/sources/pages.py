"""Decoding the page log of the paged trip API and choosing what to load from it.

The page log holds one row per HTTP fetch. A load asks for one fleet's trips
in one pickup slice, page by page at offsets 0, L, 2L, ... until a short page.
Fetches fail, bodies get cut off, pages are fetched twice and loads stop
early, so before any trip is loaded the fetches are sorted out on a narrow
per-fetch summary that never carries the bodies:

* a *good* fetch has status 200 and a body that is a JSON array of objects;
* the *chosen* fetch of a (load, offset) is its latest good fetch
  (``fetched_at``, then ``page_id``);
* a load is *complete* when chosen pages exist at 0, L, 2L, ... up to one
  holding fewer than L objects;
* per fleet and slice the complete load whose offset-0 fetch is latest wins.

Only then are the chosen bodies decoded into one row per trip object, with
all values kept as text, and typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.fleets import FLEETS, Fleet, fleet as as_fleet
from tripmart.functions import parse_float32, parse_iso_timestamp
from tripmart.operators.joins import semi_join_checked
from tripmart.operators.partitioning import spread

FETCH_COLUMNS = ("page_id", "load_id", "fleet", "slice_start", "slice_end", "page_offset", "page_limit", "fetched_at")
LOAD_COLUMNS = ("load_id", "fleet", "slice_start", "slice_end", "page_limit")


def all_keys() -> tuple[str, ...]:
    keys: list[str] = []
    for fl in FLEETS.values():
        keys += [k for k in fl.api_keys if k not in keys]
    return tuple(keys)


def objects_schema(keys: tuple[str, ...]) -> T.ArrayType:
    """An explicit all-text object schema: no inference, a missing key reads as null."""
    return T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in keys]))


def decoded_body(body: Column | str, keys: tuple[str, ...]) -> Column:
    """The body as an array of objects, or null when it is anything but one JSON array of objects.

    ``from_json`` alone would accept a bare object or text after the array. As
    the value of an object's only key, the body has to be whole; null elements
    are looked for separately.
    """
    body = F.col(body) if isinstance(body, str) else body
    bracketed = body.rlike(r"^\s*\[") & body.rlike(r"\]\s*$")
    wrapped = T.StructType([T.StructField("a", objects_schema(keys))])
    text = F.concat(F.lit('{"a":'), body, F.lit("}"))
    objects = F.from_json(text, wrapped, {"allowSingleQuotes": "false"})["a"]
    return F.when(bracketed & ~F.exists(objects, lambda o: o.isNull()), objects)


def fetch_summary(pages: DataFrame) -> DataFrame:
    """One narrow row per fetch: its metadata, whether it is good and how many objects it holds."""
    objects = decoded_body("body", ("vendorid",))
    good = (F.col("status") == 200) & objects.isNotNull()
    return pages.select(
        *FETCH_COLUMNS,
        "status",
        F.coalesce(good, F.lit(False)).alias("good"),
        F.when(good, F.size(objects)).cast("bigint").alias("page_rows"),
    )


def chosen_fetches(summary: DataFrame) -> DataFrame:
    """The chosen fetch of every (load, offset) that has a good one."""
    latest = F.max_by(F.struct(*FETCH_COLUMNS, "page_rows"), F.struct("fetched_at", "page_id"))
    return (
        summary.where("good")
        .groupBy("load_id", "page_offset")
        .agg(latest.alias("c"))
        .select("c.*")
    )


def load_status(chosen: DataFrame) -> DataFrame:
    """One row per load with chosen pages: whether it is complete and where it ends.

    ``short_offset`` is the first page on the offset grid that holds fewer than
    ``page_limit`` objects; the load is complete when every grid offset before it
    has a chosen page. Pages off the grid don't count.
    """
    is_short = (F.col("page_rows") < F.col("page_limit")) & (F.col("page_offset") % F.col("page_limit") == 0)
    short = F.min(F.when(is_short, F.col("page_offset")))
    first = F.max_by(F.struct("fetched_at", "page_id"), F.col("page_offset") == 0)
    has_first = F.max(F.col("page_offset") == 0)
    loads = chosen.groupBy(*LOAD_COLUMNS).agg(
        short.alias("short_offset"), has_first.alias("has_first"), first.alias("first_fetch")
    )
    # Chosen pages on the offset grid up to the short page, counted per load.
    on_grid = (F.col("page_offset") <= F.col("short_offset")) & (F.col("page_offset") % F.col("page_limit") == 0)
    grid = (
        chosen.select("load_id", "page_offset", "page_limit")
        .join(loads.select("load_id", "short_offset"), "load_id")
        .where(on_grid)
        .groupBy("load_id")
        .agg(F.count(F.lit(1)).alias("grid_pages"))
    )
    complete = (
        F.col("short_offset").isNotNull()
        & (F.col("short_offset") % F.col("page_limit") == 0)
        & (F.col("grid_pages") == F.col("short_offset") / F.col("page_limit") + 1)
    )
    return loads.join(grid, "load_id", "left").select(
        *LOAD_COLUMNS,
        "short_offset",
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.when(F.col("has_first"), F.col("first_fetch")).alias("first_fetch"),
    )


def latest_complete_loads(status: DataFrame) -> DataFrame:
    """Per fleet and slice, the complete load whose offset-0 chosen fetch is latest."""
    return (
        status.where("complete")
        .groupBy("fleet", "slice_start", "slice_end")
        .agg(F.max_by(F.struct(*LOAD_COLUMNS, "short_offset"), F.col("first_fetch")).alias("l"))
        .select("l.*")
    )


def load_pages(chosen: DataFrame, loads: DataFrame) -> DataFrame:
    """The chosen pages that make up the given loads: grid offsets up to the short page."""
    on_grid = (F.col("page_offset") <= F.col("short_offset")) & (F.col("page_offset") % F.col("page_limit") == 0)
    return chosen.join(loads.select("load_id", "short_offset"), "load_id").where(on_grid)


def objects_of(pages: DataFrame, page_ids: DataFrame, fleet: Fleet | str | None = None,
               max_broadcast_rows: int = 2_000_000, known_rows: int | None = None) -> DataFrame:
    """One row per trip object of the selected pages, values as text.

    ``page_ids`` is narrow and bounded by the number of pages; it is broadcast
    when its counted size (or a known upper bound, ``known_rows``) allows, so
    the bodies are decoded where they are read and never shuffled.
    """
    keys = as_fleet(fleet).api_keys if fleet is not None else all_keys()
    selected = semi_join_checked(pages, page_ids.select("page_id"), "page_id", max_broadcast_rows, known_rows)
    # Filter first, then spread what is left when it sits in fewer splits than cores.
    selected = spread(selected, "page_id", scan=pages)
    return selected.select(
        "page_id", "load_id", "fleet", "slice_start", "slice_end",
        F.posexplode(decoded_body("body", keys)).alias("ordinal", "o"),
    )


def typed_trips(objects: DataFrame, fleet: Fleet | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Core-typed trip rows of one fleet: text vendor code, ISO times, 32-bit numbers."""
    fl = as_fleet(fleet)
    return objects.select(
        *keep,
        F.col("o.vendorid").alias("vendor_id"),
        parse_iso_timestamp(F.col(f"o.{fl.pickup}")).alias(fl.pickup),
        parse_iso_timestamp(F.col(f"o.{fl.dropoff}")).alias(fl.dropoff),
        parse_float32(F.col("o.total_amount")).alias("total_amount"),
        parse_float32(F.col("o.passenger_count")).alias("passenger_count"),
    )


def by_fleet(column: str) -> Column:
    """The object value of ``<prefix>_<column>`` picked by each row's fleet."""
    choice = None
    for fl in FLEETS.values():
        value = F.col(f"o.{fl.prefix}_{column}")
        choice = F.when(F.col("fleet") == fl.name, value) if choice is None else choice.when(
            F.col("fleet") == fl.name, value
        )
    return choice


def audit(chosen: DataFrame, status: DataFrame) -> DataFrame:
    """Objects per chosen page, the running total within the load and the load's completeness."""
    running = F.sum("page_rows").over(
        Window.partitionBy("load_id").orderBy("page_offset").rowsBetween(Window.unboundedPreceding, 0)
    )
    return chosen.join(status.select("load_id", "complete"), "load_id").select(
        "load_id", "page_offset", "fleet", "page_rows", running.alias("running_total"), "complete"
    )


def incomplete(summary: DataFrame, status: DataFrame) -> DataFrame:
    """Loads that never reached a short page, with their good pages and bad fetches."""
    per_load = summary.groupBy("load_id", "fleet", "slice_start", "slice_end").agg(
        F.count_distinct(F.when(F.col("good"), F.col("page_offset"))).alias("good_pages"),
        F.sum(F.when(F.col("good"), 0).otherwise(1)).cast("bigint").alias("bad_fetches"),
    )
    done = status.where("complete").select("load_id")
    return per_load.join(done, "load_id", "left_anti")
