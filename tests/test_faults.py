"""Page-log faults and the paged API source, on small made-up page logs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.replay import replayed_pages, write_replay
from tripmart.fleets import YELLOW
from tripmart.plans import ingest
from tripmart.plans.lake import fresh_lakehouse
from tripmart.schemas import core_table
from tripmart.sources import api
from tripmart.sources.api import PAGE_LOG_SCHEMA

SLICE = (dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 2))


def trip(minute: int, amount: str = "10.00", **extra) -> dict:
    # A made-up trip object as the API would send it.
    obj = {"vendorid": "1", "passenger_count": "1.0", "total_amount": amount,
           "tpep_pickup_datetime": f"2023-05-01T10:{minute:02d}:00.000",
           "tpep_dropoff_datetime": f"2023-05-01T11:{minute:02d}:00.000"}
    obj.update(extra)
    return {k: v for k, v in obj.items() if v is not None}


def fetch(page_id, load_id, offset, limit, body, status=200, second=0, slice_=SLICE):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (page_id, load_id, "yellow", slice_[0], slice_[1], offset, limit,
            dt.datetime(2023, 6, 1, 0, 0, second), status, text)


def page_log(spark, fetches):
    return spark.createDataFrame(fetches, PAGE_LOG_SCHEMA)


def trips_of(spark, fetches):
    return ingest.PageLog(page_log(spark, fetches)).trips(YELLOW)


def test_empty_first_page_gives_no_rows_and_full_schema(spark):
    out = trips_of(spark, [fetch(1, 10, 0, 50, [])])
    assert out.count() == 0
    assert out.columns == list(YELLOW.core_columns)


def test_row_count_an_exact_multiple_of_the_page_size(spark):
    fetches = [fetch(1, 10, 0, 2, [trip(1), trip(2)]), fetch(2, 10, 2, 2, [trip(3), trip(4)]),
               fetch(3, 10, 4, 2, [])]
    assert trips_of(spark, fetches).count() == 4


def test_repeats_at_page_boundaries_are_found_beside_an_empty_page(spark, tmp_path):
    fetches = [fetch(1, 10, 0, 2, [trip(1), trip(2)]), fetch(2, 10, 2, 2, [trip(2), trip(3)]), fetch(3, 10, 4, 2, [])]
    page_log(spark, fetches).write.parquet(f"{tmp_path}/trip_pages.parquet")
    found = ingest.page_boundary_repeats(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in found] == [(10, 2, "yellow")]


def test_key_missing_from_a_whole_page_reads_as_null(spark):
    out = trips_of(spark, [fetch(1, 10, 0, 50, [trip(1, passenger_count=None), trip(2, passenger_count=None)])])
    assert [r["passenger_count"] for r in out.collect()] == [None, None]


def test_failed_cut_and_repeated_fetches_are_skipped(spark):
    fetches = [
        fetch(1, 10, 0, 2, "<html>503</html>", status=503, second=1),
        fetch(2, 10, 0, 2, [trip(1), trip(2)], second=2),
        fetch(3, 10, 2, 2, '[{"vendorid": "1", "total_am', second=3),
        fetch(4, 10, 2, 2, [trip(3)], second=4),
        fetch(5, 10, 2, 2, [trip(3)], second=5),
    ]
    out = trips_of(spark, fetches)
    assert out.count() == 3


def test_incomplete_load_is_left_out_and_reported(spark):
    fetches = [fetch(1, 10, 0, 2, [trip(1), trip(2)]), fetch(2, 10, 2, 2, None, status=500)]
    log = ingest.PageLog(page_log(spark, fetches))
    assert log.trips(YELLOW).count() == 0
    row = log.incomplete(YELLOW).collect()[0]
    assert (row["load_id"], row["good_pages"], row["bad_fetches"]) == (10, 1, 1)


def test_newer_complete_load_replaces_the_slice(spark):
    fetches = [fetch(1, 10, 0, 5, [trip(1)], second=1),
               fetch(2, 11, 0, 5, [trip(1), trip(2, amount="7.00")], second=9)]
    out = trips_of(spark, fetches)
    assert out.count() == 2


def test_reload_replaces_and_append_doubles(spark):
    pages = page_log(spark, [fetch(1, 10, 0, 5, [trip(1), trip(2)])])
    log = ingest.PageLog(pages)
    lake = fresh_lakehouse(spark, "faults")
    ingest.ingest_core(lake, log, YELLOW)
    name = ingest.ingest_core(lake, log, YELLOW)
    assert spark.table(name).count() == 2
    ingest.append_core_loads(lake, log, YELLOW)
    ingest.append_core_loads(lake, log, YELLOW)
    assert lake.read(core_table(YELLOW)).count() == 6
    comments = {c.name: c.description for c in spark.catalog.listColumns(name)}
    assert all(comments.values())


def _replay(spark, folder, objects):
    rows = [("yellow", SLICE[0], o) for o in objects]
    schema = ("fleet string, slice_start timestamp, o struct<vendorid:string, passenger_count:string, "
              "total_amount:string, tpep_pickup_datetime:string, tpep_dropoff_datetime:string>")
    frame = spark.createDataFrame(
        [(f, s, tuple(o.get(k) for k in YELLOW.api_keys)) for f, s, o in rows], schema
    )
    write_replay(frame, folder)


@pytest.mark.parametrize("page_size", [1, 2, 3, 50])
def test_api_source_pages_every_row_once(spark, tmp_path, page_size):
    # Equal pickup times straddle page boundaries; two trips are identical.
    objects = [trip(5), trip(5, amount="11.00"), trip(5), trip(5, amount="12.00"), trip(6)]
    folder = str(tmp_path / "replay")
    _replay(spark, folder, objects)
    pages = replayed_pages(spark, folder, "yellow", slices=[("2023-05-01T00:00:00", "2023-05-02T00:00:00")],
                            page_size=page_size)
    loaded = ingest.PageLog(pages).trips(YELLOW)
    amounts = sorted(r["total_amount"] for r in loaded.collect())
    assert amounts == pytest.approx([10.0, 10.0, 10.0, 11.0, 12.0])
    fetch_count = pages.count()
    assert fetch_count == len(objects) // page_size + 1


def test_api_source_fails_after_bounded_retries(spark):
    pages = api.fetch_pages(spark, "http://127.0.0.1:9/trips", "yellow",
                            slices=[("2023-05-01T00:00:00", "2023-05-02T00:00:00")],
                            max_retries=1, pause_seconds=0.01, timeout_seconds=2)
    with pytest.raises(Exception, match="no good response"):
        pages.collect()


def test_regular_slices_are_half_open_and_cover_the_window():
    slices = api.regular_slices("2023-01-01T00:00:00", "2023-01-03T12:00:00", 1440)
    assert slices == [("2023-01-01T00:00:00", "2023-01-02T00:00:00"),
                      ("2023-01-02T00:00:00", "2023-01-03T00:00:00"),
                      ("2023-01-03T00:00:00", "2023-01-03T12:00:00")]


def test_window_options_choose_the_slices(spark, tmp_path):
    folder = str(tmp_path / "replay")
    _replay(spark, folder, [trip(1), trip(2)])
    pages = replayed_pages(spark, folder, "yellow", start="2023-04-30T00:00:00", end="2023-05-03T00:00:00",
                            slice_minutes=1440, page_size=10)
    assert pages.rdd.getNumPartitions() == 3
    rows = {r["slice_start"]: r["body"] for r in pages.collect()}
    assert len(json.loads(rows[dt.datetime(2023, 5, 1)])) == 2
    assert json.loads(rows[dt.datetime(2023, 4, 30)]) == []
