"""Page-log jobs against their DuckDB statements, and the ingest laws."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_bag, check_against_sql, spark_rows
from tripmart.fleets import YELLOW
from tripmart.plans import ingest, refresh
from tripmart.plans.lake import fresh_lakehouse
from tripmart.sources.tables import TripTables

CASES = [
    (ingest.decode_trip_pages, ingest.DECODED_GOOD_FETCHES_SQL),
    (ingest.ingest_core_yellow, ingest.YELLOW_CORE_FROM_PAGES_SQL),
    (ingest.ingest_core_green, ingest.GREEN_CORE_FROM_PAGES_SQL),
    (ingest.reload_core_window, ingest.YELLOW_CORE_FROM_PAGES_SQL),
    (ingest.ingest_window_half_open, ingest.YELLOW_MARCH_2023_PICKUPS_FROM_PAGES_SQL),
    (ingest.ingest_load_audit, ingest.LOAD_AUDIT_SQL),
    (ingest.incomplete_loads, ingest.INCOMPLETE_LOADS_SQL),
    (ingest.page_boundary_repeats, ingest.REPEATED_PAGE_BOUNDARIES_SQL),
    (refresh.layered_refresh, refresh.GOLD_FROM_PAGES_SQL),
    (ingest.late_reported_trips, ingest.LATE_REPORTED_TRIPS_SQL),
    (ingest.slice_load_latency, ingest.SLICE_LOAD_LATENCY_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_page_job_matches_sql(spark, duck, sf_dir, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql, job.__name__)


def test_adjacent_half_open_ranges_add_up(spark, sf_dir):
    log = ingest.PageLog(TripTables(spark, sf_dir).pages())
    a, b, c = dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 15), dt.datetime(2023, 5, 1)
    split = fresh_lakehouse(spark, "split")
    ingest.ingest_pickup_range(split, log, YELLOW, a, b)
    name = ingest.ingest_pickup_range(split, log, YELLOW, b, c)
    whole = fresh_lakehouse(spark, "whole")
    whole_name = ingest.ingest_pickup_range(whole, log, YELLOW, a, c)
    assert_same_bag(spark_rows(spark.table(name)), spark_rows(spark.table(whole_name)), "ranges")


def test_catalog_comments_everywhere(spark, sf_dir):
    rows = refresh.catalog_table_comments(spark, sf_dir).collect()
    assert rows and all(r["has_comment"] for r in rows)
    assert {r["layer_table"] for r in rows} == {"core_yellow", "core_green", "silver", "gold"}
    silver_types = {r["column_name"]: r["data_type"] for r in rows if r["layer_table"] == "silver" and r["column_name"]}
    assert silver_types == {
        "vendor_id": "string", "pickup_datetime": "timestamp", "dropoff_datetime": "timestamp",
        "total_amount": "double", "passenger_count": "int", "source": "string",
    }


def test_rerun_of_layered_refresh_changes_nothing(spark, sf_dir):
    lake = fresh_lakehouse(spark, "rerun")
    pages = TripTables(spark, sf_dir).pages()
    first = spark_rows(refresh.refresh(lake, pages))
    second = spark_rows(refresh.refresh(lake, pages))
    assert_same_bag(first, second, "rerun")


def test_incomplete_load_rows_never_reach_core(spark, sf_dir):
    log = ingest.PageLog(TripTables(spark, sf_dir).pages())
    bad = log.incomplete().select("load_id")
    used = log.latest_loads().select("load_id")
    assert used.join(bad, "load_id").count() == 0
    assert bad.count() > 0
