"""Recurring loads: one window of pickups at a time, through every layer, whatever happened to earlier runs."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.fleets import FLEETS, fleet as as_fleet
from tripmart.plans.ingest import PageLog, ingest_pickup_range
from tripmart.plans.refresh import refresh_marts
from tripmart.schemas import WINDOW_RUNS
from tripmart.sources.api import fetch_pages
from tripmart.sources.lakehouse import Lakehouse
from tripmart.sources.page_store import PageStore

#: Gets the pages of a fleet's pickups in [start, end).
Fetch = Callable[[str, dt.datetime, dt.datetime], DataFrame]


def from_api(lake: Lakehouse, url: str, pause_seconds: float = 5, lanes: int = 4, **options) -> Fetch:
    """Fetch from a trip API, with at least a pause between any two requests, however many tasks send them."""

    def fetch(fleet: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
        bounds = {"start": start.isoformat(), "end": end.isoformat()}
        return fetch_pages(lake.spark, url, fleet, **bounds, pause_seconds=pause_seconds, lanes=lanes, **options)

    return fetch


def _record(lake: Lakehouse, runs: list[tuple], finished: bool) -> None:
    rows = [(*run, finished, dt.datetime.now(dt.timezone.utc)) for run in runs]
    schema = "run_id string, source string, window_start timestamp, window_end timestamp, finished boolean, recorded_at timestamp"
    lake.append(WINDOW_RUNS, lake.spark.createDataFrame(rows, schema).coalesce(1))


def unfinished_windows(lake: Lakehouse) -> list[tuple]:
    """run_id, fleet, start and end of every run that began and didn't finish."""
    lake.declare(WINDOW_RUNS)
    runs = lake.read(WINDOW_RUNS).groupBy("run_id", "source", "window_start", "window_end")
    left = runs.agg(F.max("finished").alias("finished")).where("not finished").drop("finished")
    return sorted(map(tuple, left.collect()))


def load_window(lake: Lakehouse, fetch: Fetch, start: dt.datetime, end: dt.datetime, fleets=tuple(FLEETS)) -> DataFrame:
    """Load the trips picked up in [start, end) and bring silver and gold up to date; return the gold table.

    Every fetched page is kept in the lakehouse's page log. A window that is loaded
    again replaces its own trips and no others, so windows may come in any order. Runs
    that began and never finished are loaded again first. Fleets that aren't named
    keep their trips.
    """
    if start >= end:
        raise ValueError(f"the window from {start} to {end} is empty")
    runs = [(uuid.uuid4().hex, as_fleet(name).name, start, end) for name in fleets]
    left = unfinished_windows(lake)
    _record(lake, runs, finished=False)
    store = PageStore(lake)
    windows: dict[tuple, set[str]] = {}
    for _, name, first, last in left + runs:
        windows.setdefault((first, last), set()).add(name)
    for (first, last), names in windows.items():
        known = lake.staged(store.read().select("page_id"))
        fetched = reduce(DataFrame.unionByName, [fetch(name, first, last) for name in sorted(names)])
        store.append(time.time_ns(), fetched.join(known, "page_id", "left_anti"))
        asked = F.col("fleet").isin(sorted(names)) & (F.col("slice_start") < F.lit(last)) & (F.col("slice_end") > F.lit(first))
        log = PageLog(store.read().where(asked))
        for name in sorted(names):
            ingest_pickup_range(lake, log, name, first, last)
    gold = refresh_marts(lake)
    _record(lake, left + runs, finished=True)
    return gold
