"""Scheduled window loads: any order, repeated and stopped runs give the same tables."""

from __future__ import annotations

import datetime as dt
import http.client
import json
import urllib.request

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, spark_rows
from tripmart.fleets import YELLOW
from tripmart.plans import refresh, scheduled
from tripmart.plans.lake import fresh_lakehouse
from tripmart.plans.marts import vendor_activity
from tripmart.schemas import GOLD_VENDOR_DAY, SILVER_TRIPS, core_table
from tripmart.sources import api
from tripmart.sources.page_store import PageStore
from tripmart.sources.tables import TripTables

MONTHS = [dt.datetime(2023, month, 1) for month in range(3, 6)]


@pytest.fixture(scope="module")
def fetch(spark, small_dir):
    pages = TripTables(spark, small_dir).pages()

    def chosen(fleet, start, end):
        return pages.where((F.col("fleet") == fleet) & (F.col("slice_start") < F.lit(end)) & (F.col("slice_end") > F.lit(start)))

    return chosen


def test_windows_in_any_order_equal_one_load(spark, fetch):
    lake, whole = fresh_lakehouse(spark, "windows"), fresh_lakehouse(spark, "whole")
    scheduled.load_window(whole, fetch, MONTHS[0], MONTHS[2])
    want = spark_rows(whole.read(SILVER_TRIPS))
    scheduled.load_window(lake, fetch, MONTHS[1], MONTHS[2])

    def broken(fleet, start, end):
        if fleet != YELLOW.name:
            raise InterruptedError
        return fetch(fleet, start, end)

    with pytest.raises(InterruptedError):
        scheduled.load_window(lake, broken, MONTHS[0], MONTHS[1])
    assert [(name, start) for _, name, start, _ in scheduled.unfinished_windows(lake)].count(("green", MONTHS[0])) == 1
    # Loading another window finishes what the stopped run left undone.
    gold = scheduled.load_window(lake, fetch, MONTHS[1], MONTHS[2], fleets=("yellow",))
    assert scheduled.unfinished_windows(lake) == []
    silver = lake.read(SILVER_TRIPS)
    assert want and set(r.source for r in silver.select("source").distinct().collect()) == {"yellow", "green"}
    assert_same_bag(spark_rows(silver), want)
    assert_same_bag(spark_rows(gold), spark_rows(vendor_activity(silver)))
    pages = PageStore(lake).read().select("page_id")
    assert pages.count() == pages.distinct().count() > 0


def test_only_months_that_a_load_wrote_are_read(spark, fetch, monkeypatch):
    lake = fresh_lakehouse(spark, "months")
    scheduled.load_window(lake, fetch, MONTHS[0], MONTHS[2], fleets=("yellow",))
    seen = []
    prints = refresh.month_fingerprints

    def watched(cores):
        seen.extend(row.m for core in cores.values() for row in core.select(F.month(YELLOW.pickup).alias("m")).distinct().collect())
        return prints(cores)

    monkeypatch.setattr(refresh, "month_fingerprints", watched)
    before = spark_rows(lake.read(GOLD_VENDOR_DAY))
    scheduled.load_window(lake, fetch, MONTHS[0], MONTHS[1], fleets=("yellow",))
    assert seen == [3] and lake.read(core_table(YELLOW)).where(F.month(YELLOW.pickup) == 4).count() > 0
    assert_same_bag(spark_rows(lake.read(GOLD_VENDOR_DAY)), before)


def test_lanes_share_the_pause(monkeypatch):
    sent, now = [], [0.0]
    options = {"url": "http://trips.invalid", "start": "2023-05-01T00:00:00", "end": "2023-05-06T00:00:00", "page_size": "2",
               "pause_seconds": "5", "lanes": "2"}
    reader = api.TripApiReader(options)
    monkeypatch.setattr(api.time, "sleep", lambda seconds: now.__setitem__(0, now[0] + seconds))

    def answer(start, end, offset):
        sent.append(now[0])
        return 200, json.dumps([{}] * (2 if offset == 0 else 1))

    monkeypatch.setattr(reader, "_fetch", answer)
    lanes = reader.partitions()
    assert sorted(s for lane in lanes for s in lane.slices) == reader.slices and len(lanes) == 2
    for lane in lanes:
        now[0] = 0.0
        assert len(list(reader.read(lane))) == 2 * len(lane.slices)
    assert min(b - a for a, b in zip(sorted(sent), sorted(sent)[1:])) == 5


@pytest.mark.parametrize("error", [http.client.IncompleteRead(b"[{"), ConnectionResetError("gone"), TimeoutError("late")])
def test_cut_off_responses_are_logged_as_failures(monkeypatch, error):
    class Response:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

        def read(self):
            raise error

    monkeypatch.setattr(urllib.request, "urlopen", lambda *_, **__: Response())
    assert api.http_fetch("http://trips.invalid", {}, None, 1)[0] == 599
