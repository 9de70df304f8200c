"""Alerts, trips to verify, traffic by hour and lineage: against SQL on all rows and on small made-up cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import check_against_sql
from tripmart.plans import lineage, monitoring

DAY = dt.date(2023, 1, 2)

JOBS = [
    (monitoring.vendor_day_alerts, monitoring.UNUSUAL_VENDOR_DAYS_SQL),
    (monitoring.suspicious_trips, monitoring.TRIPS_TO_VERIFY_SQL),
    (monitoring.trips_under_way_by_hour, monitoring.TRIPS_UNDER_WAY_SQL),
    (lineage.trace_vendor_days_to_pages, lineage.PAGES_BEHIND_VENDOR_DAYS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda value: getattr(value, "__name__", ""))
def test_jobs_match_sql(spark, duck, sf_dir, job, sql):
    result = job(spark, sf_dir)
    check_against_sql(result, duck, sql, job.__name__)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_silent_vendors_and_doubled_days_are_reported(spark):
    rows = [("1", DAY + dt.timedelta(i), 100) for i in range(40) if i != 30]
    rows += [(None, DAY + dt.timedelta(i), 200 if i == 33 else 90) for i in range(35)]  # falls silent after day 34
    rows += [("2", DAY + dt.timedelta(i), 2) for i in range(29)]  # too few trips to tell
    counts = spark.createDataFrame(rows, "vendor_id string, trip_date date, total_trips int")
    found = {(r.vendor_id, (r.trip_date - DAY).days): (r.total_trips, r.usual_trips, r.alert)
             for r in monitoring.unusual_days(counts).collect()}
    expected = {("1", 30): (0, 100.0, "low"), (None, 33): (200, 90.0, "high")}
    expected |= {(None, day): (0, 90.0, "low") for day in range(35, 40)}
    assert found == expected


def at(hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2023, 3, 1, hour, minute, second)


def test_trips_that_meet_at_a_moment_are_not_on_the_road_together(spark):
    trips = spark.createDataFrame(
        [("a", at(8), at(8, 30), 1), ("a", at(8, 30), at(9), 6), ("a", at(8, 45), at(11, 15), 2), ("b", at(8), at(8), 1)],
        "source string, pickup_datetime timestamp, dropoff_datetime timestamp, passenger_count int",
    )
    found = sorted(map(tuple, monitoring.under_way_by_hour(trips).collect()))
    assert found == [
        ("a", at(8), 3, 2, 8, 1.25), ("a", at(9), 1, 1, 2, 1.0), ("a", at(10), 1, 1, 2, 1.0), ("a", at(11), 1, 1, 2, 0.25),
    ]


def test_short_routes_are_only_checked_for_passengers(spark):
    def trip(zone, minutes, amount=10.0, passengers=1):
        return "a", "1", at(8), at(8) + dt.timedelta(minutes=minutes), passengers, amount, zone, None

    rows = [trip("1", 10)] * 2 + [trip("1", 600)] + [trip("2", 10)] * 7 + [trip("2", 11), trip("2", 10, 10.01)]
    rows += [trip("3", 5, passengers=9)] * 2
    trips = spark.createDataFrame(
        rows, "source string, vendor_id string, pickup_datetime timestamp, dropoff_datetime timestamp, "
        "passenger_count int, total_amount double, PULocationID string, DOLocationID string",
    )
    found = sorted((r.PULocationID, r.many_passengers, r.odd_duration, r.odd_amount)
                   for r in monitoring.trips_to_verify(trips).collect())
    assert found == [("2", False, False, True), ("2", False, True, False), ("3", True, False, False), ("3", True, False, False)]
