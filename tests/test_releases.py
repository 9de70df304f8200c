"""Published releases, moved flags and a new fleet's export, on made-up rows and the given tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, spark_rows
from tripmart.fleets import BLUE
from tripmart.plans import marts, onboarding
from tripmart.plans.lake import fresh_lakehouse
from tripmart.plans.releases import Releases, with_silver_trips
from tripmart.schemas import GOLD_VENDOR_DAY, SILVER_TRIPS
from tripmart.session import run_folder
from tripmart.sources.tables import TripTables

DAY = dt.datetime(2023, 5, 1, 9)


def silver(spark, counts):
    """One valid trip per count, vendor and day."""
    rows = [(vendor, DAY + dt.timedelta(days=day), DAY + dt.timedelta(days=day, hours=1), 1.0, 1, "yellow")
            for (vendor, day), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "vendor_id string, pickup_datetime timestamp, dropoff_datetime timestamp, "
                                       "total_amount double, passenger_count int, source string")


def test_readers_see_one_release(spark):
    lake = fresh_lakehouse(spark, "releases")
    releases = Releases(lake)
    assert releases.published() is None and releases.read()[0].count() == 0
    first = releases.write(silver(spark, {("1", 0): 3, (None, 1): 1}))
    releases.publish(first)
    begun = releases.read()
    second = releases.write(silver(spark, {("1", 0): 5, (None, 1): 2, ("2", 1): 4}))

    def shown():
        trips, days = (spark.table(f"{lake.database(layer)}.{view}")
                       for layer, view in (("silver", "published_trips"), ("gold", "published_vendor_days")))
        return {(r.vendor_id, r.trip_date.day): (r.total_trips, r.silver_trips) for r in with_silver_trips(days, trips).collect()}

    old, new = {("1", 1): (3, 3), (None, 2): (1, 1)}, {("1", 1): (5, 5), (None, 2): (2, 2), ("2", 2): (4, 4)}
    assert shown() == old and releases.read()[0].count() == 4
    for _ in range(2):
        releases.publish(second)
        assert shown() == new and releases.published() == second
    # A reader that began earlier finishes on the release it began with.
    assert [frame.count() for frame in begun] == [4, 2]
    releases.publish(first)
    assert shown() == old
    for name, spec in (("silver.published_trips", SILVER_TRIPS), ("gold.published_vendor_days", GOLD_VENDOR_DAY)):
        columns = spark.catalog.listColumns(f"{lake.prefix}{name}")
        assert [c.description for c in columns] == [c.comment for c in spec.columns]


def test_only_flags_that_the_mean_moved_are_listed(spark):
    def build(counts):
        return marts.vendor_activity(silver(spark, counts))

    before = build({("1", 0): 10, (None, 0): 6, ("2", 0): 2, ("3", 0): 2, ("5", 0): 5})  # mean 5
    after = build({("1", 0): 30, (None, 0): 7, ("2", 0): 20, ("4", 0): 2, ("5", 0): 6})  # mean 13
    moved = marts.flags_moved_by_mean(before, after).collect()
    assert [tuple(r) for r in moved] == [(None, DAY.date(), 6, 7, 5.0, 13.0, True, False)]
    assert marts.flags_moved_by_mean(before, before).count() == 0


@pytest.mark.parametrize("reverse", [False, True])
def test_a_new_fleet_is_reported_column_by_column(spark, small_dir, reverse):
    raw = TripTables(spark, small_dir).export(BLUE)
    raw = raw.select(*reversed(raw.columns)) if reverse else raw
    path = f"{run_folder(spark, 'blue')}/trips"
    report = {r.column_name: tuple(r)[1:] for r in onboarding.onboard_export(raw, BLUE, path).collect()}
    written = spark.read.parquet(path)
    assert written.count() == raw.count() and {r.source for r in written.select("source").distinct().collect()} == {"blue"}
    assert {n for n, (status, *_) in report.items() if status == "added"} == {"booking_channel", "wait_minutes", "shared_ride"}
    assert report["ehail_fee"] == report["trip_type"] == ("lacking", 0, 0) and report["PULocationID"][0] == "shared"
    filled = written.select([F.count(name).alias(name) for name in written.columns]).first()
    texts = raw.select([F.count(name).alias(name) for name in raw.columns]).first()
    for header in raw.columns:
        name = next(n for n in report if n.lower() == onboarding.common_name(header, BLUE).lower())
        assert report[name][1:] == (filled[name], texts[header] - filled[name])
    assert report["total_amount"][2] > 0 and report["vendor_id"][2] == 0


def test_an_empty_export_is_all_unfilled(spark, small_dir):
    raw = TripTables(spark, small_dir).export(BLUE).limit(0)
    report = onboarding.onboard_export(raw, BLUE, f"{run_folder(spark, 'blue')}/none")
    assert_same_bag(spark_rows(report.agg(F.sum("filled_rows"), F.sum("unparsed_rows"))), [(0, 0)])
