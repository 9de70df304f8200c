"""Loads and refreshes leave alone what they don't cover; all trips here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_faults import fetch, page_log, trip, trips_of
from tripmart.fleets import GREEN, YELLOW
from tripmart.functions import parsing
from tripmart.plans import ingest, refresh
from tripmart.plans.lake import fresh_lakehouse
from tripmart.schemas import SILVER_TRIPS, core_table
from tripmart.sources.api import TripApiReader
from tripmart.sources.pages import decoded_body


def core_rows(spark, fleet, *pickups: str, minutes: int = 10):
    times = [dt.datetime.fromisoformat(p) for p in pickups]
    rows = [("1", t, t + dt.timedelta(minutes=minutes), 9.5, 1.0) for t in times]
    names = ("vendor_id", fleet.pickup, fleet.dropoff, "total_amount", "passenger_count")
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, ("string", "timestamp", "timestamp", "float", "float")))
    return spark.createDataFrame(rows, schema).select(*fleet.core_columns)


def test_a_load_keeps_trips_outside_its_window(spark):
    lake, spec = fresh_lakehouse(spark, "safe"), core_table(YELLOW)
    lake.overwrite(spec, core_rows(spark, YELLOW, "2023-05-01T09:00", "2023-05-20T10:00", "2023-06-03T10:00"))
    log = ingest.PageLog(page_log(spark, [fetch(1, 10, 0, 50, [trip(1), trip(2)])]))
    ingest.ingest_core(lake, log, YELLOW, dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 15))
    days = sorted(r[0].day for r in lake.read(spec).select(YELLOW.pickup).collect())
    assert days == [1, 1, 3, 20]


def test_refreshing_one_fleet_keeps_the_other(spark):
    lake = fresh_lakehouse(spark, "fleets")
    cores = {f.name: core_rows(spark, f, "2023-03-01T10:00", "2023-04-01T10:00") for f in (YELLOW, GREEN)}
    refresh.refresh_silver(lake, cores)
    refresh.refresh_silver(lake, {YELLOW.name: core_rows(spark, YELLOW, "2023-03-01T10:00")})
    counts = {r["source"]: r["count"] for r in lake.read(SILVER_TRIPS).groupBy("source").count().collect()}
    assert counts == {"yellow": 1, "green": 2}
    assert refresh.refresh_silver(lake, {GREEN.name: cores[GREEN.name]}) == []


def test_a_stopped_refresh_is_repeated(spark):
    lake = fresh_lakehouse(spark, "stopped")
    refresh.refresh_silver(lake, {YELLOW.name: core_rows(spark, YELLOW, "2023-03-01T10:00")})
    newer = {YELLOW.name: core_rows(spark, YELLOW, "2023-03-01T10:00", "2023-03-02T10:00")}

    def stop(changed):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        refresh.refresh_silver(lake, newer, then=stop)
    seen = []
    refresh.refresh_silver(lake, newer, then=seen.extend)
    assert seen == [("yellow", dt.date(2023, 3, 1))]


def test_a_resumed_load_with_a_wider_window_is_whole(spark):
    pages = [fetch(1, 10, 0, 50, [trip(1), trip(30), trip(59)])]
    lake, log = fresh_lakehouse(spark, "wider"), ingest.PageLog(page_log(spark, pages))
    start = dt.datetime(2023, 5, 1)
    for end, rows in ((dt.datetime(2023, 5, 1, 11, 15), 1), (dt.datetime(2023, 5, 2), 3)):
        ingest.ingest_core_resumable(lake, log, YELLOW, start, end)
        assert lake.read(core_table(YELLOW)).count() == rows


def test_short_pages_off_the_grid_do_not_end_a_load(spark):
    pages = [fetch(1, 10, 0, 2, [trip(1), trip(2)]), fetch(2, 10, 1, 2, [trip(2)]), fetch(3, 10, 2, 2, [trip(3)])]
    assert trips_of(spark, pages).count() == 3


def test_ids_of_runs_and_fleets_differ():
    options = {"url": "https://trips.invalid", "start": "2023-01-01", "end": "2023-01-03"}
    ids = set()
    for fleet in ("yellow", "yellow", "green"):
        reader = TripApiReader(options | {"fleet": fleet})
        reader._fetch = lambda *_: (200, "[]")
        ids |= {row[:2] for part in reader.partitions() for row in reader.read(part)}
    assert len({page for page, _ in ids}) == len({load for _, load in ids}) == 6


@pytest.mark.parametrize("text", ["12d", "NaN", "Infinity", "5\n", "1e400", ""])
def test_only_whole_numbers_parse(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        parsing.parse_float32("t"), parsing.parse_int_lenient("t"), parsing.parse_grouped_number("t"),
        parsing.integer_text_is_valid("t"),
    )
    assert tuple(row.first()) == (None, None, None, False)


def test_strict_integers_fit_their_type(spark):
    row = spark.createDataFrame([("99999999999",)], "t string")
    assert row.select(parsing.integer_text_is_valid("t")).first()[0] is False


def test_a_body_is_one_array_of_objects(spark):
    bad = ['[{"a":1}] [{"a":2}]', '[{"a":1}] x', '[{"a":1}, null]', "[{'a':1}]", '{"a":1}', '[{"a":1}', "", None]
    rows = spark.createDataFrame([(b,) for b in [*bad, '[{"vendorid":"1"}]', "[]"]], "body string")
    sizes = [r[0] for r in rows.select(F.size(decoded_body("body", ("vendorid",)))).collect()]
    assert [s for s in sizes if s is not None and s >= 0] == [1, 0]
