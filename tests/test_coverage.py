"""Coverage of the load window: intervals against a minute-by-minute version, jobs against SQL."""

from __future__ import annotations

import datetime as dt
import random

from tests.conftest import check_against_sql, data_dir, duck_connection
from tests.test_faults import fetch, page_log, trip
from tripmart.operators.intervals import merge_intervals, open_intervals, rows_outside
from tripmart.plans import coverage
from tripmart.plans.ingest import PageLog

DAY = dt.datetime(2023, 5, 1)
INTERVAL = "source string, start timestamp, end timestamp"


def minute(n: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=n)


def runs(minutes: set[int]) -> list[tuple[int, int]]:
    """The longest runs of successive minutes."""
    starts = sorted(m for m in minutes if m - 1 not in minutes)
    ends = sorted(m + 1 for m in minutes if m + 1 not in minutes)
    return list(zip(starts, ends))


def test_intervals_match_a_minute_by_minute_version(spark):
    chosen = random.Random(2)
    length = 3000  # two days and a bit, so that intervals cross midnight
    rows, points = [], []
    for key in "abcdef":
        for _ in range(chosen.choice([1, 4, 15])):
            start = chosen.randint(-300, length)
            rows.append((key, start, start + chosen.choice([0, 0, 5, 60, 60, 700, -5])))
        points += [(key, chosen.randint(-400, length + 400)) for _ in range(300)]
    rows += [rows[0], ("a", 100, 200), ("a", 200, 300), ("a", 120, 130)]  # repeated, touching and nested
    intervals = spark.createDataFrame([(k, minute(a), minute(b)) for k, a, b in rows], INTERVAL)
    covered = {key: {m for k, a, b in rows if k == key for m in range(a, b)} for key in "abcdefg"}
    merged = sorted(map(tuple, merge_intervals(intervals, ["source"]).collect()))
    assert merged == [(k, minute(a), minute(b)) for k in "abcdef" for a, b in runs(covered[k])]
    whole = spark.createDataFrame([(k, minute(0), minute(length)) for k in "abcdefg"], INTERVAL)
    left = sorted(map(tuple, open_intervals(whole, intervals, ["source"]).collect()))
    assert left == [(k, minute(a), minute(b)) for k in "abcdefg" for a, b in runs(set(range(length)) - covered[k])]
    trips = spark.createDataFrame([(k, minute(m)) for k, m in points] + [("a", None)], "source string, at timestamp")
    outside = rows_outside(trips, "at", intervals, ["source"])
    assert outside.count() == 1 + sum(m not in covered[k] for k, m in points)
    plan = outside._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_gaps_of_a_small_log(spark):
    def slice_(a, b):
        return minute(a), minute(b)

    log = PageLog(page_log(spark, [
        fetch(1, 10, 0, 50, [], slice_=slice_(0, 60)),
        fetch(2, 11, 0, 50, [trip(1)], slice_=slice_(60, 90)),
        fetch(3, 12, 0, 1, [trip(1)], slice_=slice_(80, 200)),  # never reached a short page
        fetch(4, 13, 0, 50, None, status=500, slice_=slice_(90, 120)),
        fetch(5, 14, 0, 50, None, status=500, slice_=slice_(30, 60)),
        fetch(6, 15, 0, 50, [], slice_=slice_(200, 230)),
    ]))
    gaps = coverage.coverage_gaps(log, start=minute(0), end=minute(300)).collect()
    assert sorted((r.fleet, r.gap_start, r.gap_end, r.incomplete_loads) for r in gaps) == [
        ("green", minute(0), minute(300), 0), ("yellow", minute(90), minute(200), 2), ("yellow", minute(230), minute(300), 0)
    ]


def test_jobs_match_sql(spark, sf_dir):
    for folder in (sf_dir, data_dir("sf0.001")):
        duck = duck_connection(folder)
        check_against_sql(coverage.load_coverage_gaps(spark, folder), duck, coverage.LOAD_COVERAGE_GAPS_SQL)
        check_against_sql(coverage.fill_load_gaps_from_exports(spark, folder), duck, coverage.TRIPS_WITH_FILLED_GAPS_SQL)


def test_without_complete_loads_the_exports_fill_everything(spark, small_dir):
    from tripmart.plans.exports import window_trips

    log = PageLog(page_log(spark, [fetch(1, 10, 0, 50, None, status=500)]))
    exported = window_trips(spark, small_dir)
    filled = coverage.with_export_trips(log, exported)
    assert {r.origin for r in filled.select("origin").distinct().collect()} == {"export"}
    assert filled.count() == exported.count()
