"""Calendar, filter and rule boundaries on fourteen hand-written trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.fleets import GREEN, YELLOW
from tripmart.operators import aggregates as agg
from tripmart.operators import quality
from tripmart.operators.normalize import normalize_export, union_wide
from tripmart.plans.marts import vendor_activity
from tripmart.plans.reports import hourly_occupancy_of
from tripmart.plans.silver import refine_all

# Made-up trips for the test: (id, fleet, vendor, pickup, dropoff, amount, passengers).
TRIPS = [
    (1, "yellow", "1", "2023-05-01 00:05:00", "2023-05-01 00:20:00", 14.30, 1),
    (2, "yellow", "1", "2023-05-01 12:05:00", "2023-05-01 12:30:00", 0.00, 0),
    (3, "yellow", "1", "2023-05-01 12:10:00", "2023-05-01 13:40:00", 1234.50, 9),
    (4, "yellow", "2", "2023-05-01 00:30:00", "2023-05-01 00:45:00", -5.00, 2),
    (5, "yellow", "2", "2023-05-01 12:00:00", "2023-05-01 12:10:00", 10.00, None),
    (6, "yellow", "2", "2023-05-02 08:00:00", "2023-05-02 08:00:00", 7.00, 1),
    (7, "yellow", "2", "2023-05-02 08:30:00", "2023-05-02 08:20:00", 8.00, 3),
    (8, "yellow", "2", "2023-05-31 23:50:00", "2023-06-01 00:10:00", 20.00, 2),
    (9, "yellow", None, "2023-01-01 00:00:00", "2023-01-01 00:10:00", 9.00, 1),
    (10, "yellow", "2", "2022-05-10 08:00:00", "2022-05-10 08:15:00", 11.00, 5),
    (11, "yellow", "2", "2023-04-30 23:50:00", "2023-05-01 00:05:00", 30.00, 1),
    (12, "yellow", "2", "2023-04-30 10:00:00", "2023-04-30 10:30:00", 12.00, 1),
    (13, "green", "2", "2023-05-31 23:40:00", "2023-05-31 23:59:59", 6.00, 1),
    (14, "green", "2", "2023-05-03 12:00:00", "2023-05-03 12:10:00", None, 3),
]
FLEET = {"yellow": YELLOW, "green": GREEN}


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _core(spark, fleet):
    rows = [
        (v, _ts(p), _ts(d), a, float(n) if n is not None else None)
        for _, f, v, p, d, a, n in TRIPS if f == fleet.name
    ]
    schema = f"vendor_id string, {fleet.pickup} timestamp, {fleet.dropoff} timestamp, total_amount float, passenger_count float"
    return spark.createDataFrame(rows, schema)


def _us(text: str) -> str:
    return _ts(text).strftime("%m/%d/%Y %I:%M:%S %p")


def _export(spark, fleet):
    def amount(a):
        return None if a is None else f"{a:,.2f}"

    rows = []
    for _, f, v, p, d, a, n in TRIPS:
        if f != fleet.name:
            continue
        values = {"VendorID": v, fleet.pickup: _us(p), fleet.dropoff: _us(d),
                  "passenger_count": None if n is None else str(n), "total_amount": amount(a)}
        rows.append(tuple(values.get(c) for c in fleet.export_columns))
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in fleet.export_columns))


def _ids(rows, keys):
    lookup = {(f, _ts(p)): i for i, f, _, p, *_ in TRIPS}
    return sorted(lookup[(r[keys[0]], r[keys[1]])] for r in rows)


def test_window_keeps_inclusive_bounds(spark):
    kept = []
    for name, fl in FLEET.items():
        core = _core(spark, fl)
        inside = core.where(quality.inside_window(fl.pickup, fl.dropoff))
        kept += [(name, r[fl.pickup]) for r in inside.collect()]
    lookup = {(f, _ts(p)): i for i, f, _, p, *_ in TRIPS}
    assert sorted(lookup[k] for k in kept) == [i for i in range(1, 15) if i not in (8, 10)]


def test_silver_rules(spark):
    cores = {name: _core(spark, fl).where(quality.inside_window(fl.pickup, fl.dropoff)) for name, fl in FLEET.items()}
    silver = refine_all(cores).collect()
    assert _ids(silver, ("source", "pickup_datetime")) == [1, 2, 3, 9, 11, 12, 13]
    big = [r for r in silver if r["passenger_count"] == 9]
    assert len(big) == 1 and abs(big[0]["total_amount"] - 1234.5) < 1e-9


def test_gold_flags_against_mean(spark):
    cores = {name: _core(spark, fl).where(quality.inside_window(fl.pickup, fl.dropoff)) for name, fl in FLEET.items()}
    gold = {(r["vendor_id"], r["trip_date"]): (r["total_trips"], r["is_above_average"])
            for r in vendor_activity(refine_all(cores)).collect()}
    assert gold == {
        (None, dt.date(2023, 1, 1)): (1, False),
        ("2", dt.date(2023, 4, 30)): (2, False),
        ("1", dt.date(2023, 5, 1)): (3, True),
    }


def test_monthly_revenue_from_export_text(spark):
    yellow = normalize_export(_export(spark, YELLOW), YELLOW)
    sums = {r["month"]: r["total_amount_sum"] for r in agg.sum_by_month(yellow, YELLOW.dropoff).collect()}
    assert sums == pytest.approx({1: 9.0, 4: 12.0, 5: 1309.8, 6: 20.0})
    stats = agg.summary_statistics(agg.sum_by_month(yellow, YELLOW.dropoff)).collect()[0]
    assert stats["count"] == 4
    assert stats["mean"] == pytest.approx(337.70)
    assert stats["stddev"] == pytest.approx(648.08, abs=0.005)
    assert (stats["min"], stats["max"]) == pytest.approx((9.0, 1309.8))
    text = agg.formatted_statistics(agg.summary_statistics(agg.sum_by_month(yellow, YELLOW.dropoff))).collect()[0]
    assert text["max"] == "1,309.80" and text["count"] == 4


def test_hourly_occupancy_both_fleets(spark):
    wide = union_wide({"yellow": normalize_export(_export(spark, YELLOW), YELLOW),
                       "green": normalize_export(_export(spark, GREEN), GREEN)})
    hours = {r["hour"]: r["avg_passenger_count"] for r in hourly_occupancy_of(wide).collect()}
    assert hours == pytest.approx({0: 1.5, 8: 3.0, 12: 4.0, 23: 1.5})


def test_single_month_has_null_stddev(spark):
    one = spark.createDataFrame([(dt.datetime(2023, 5, 1, 1), 5.0), (dt.datetime(2023, 5, 2, 1), 7.0)],
                                "dropoff_datetime timestamp, total_amount double")
    stats = agg.summary_statistics(agg.sum_by_month(one, "dropoff_datetime")).collect()[0]
    assert stats["count"] == 1 and stats["stddev"] is None and stats["mean"] == 12.0


def test_identical_trips_are_both_kept(spark):
    core = _core(spark, YELLOW).where(F.col("vendor_id") == "1")
    doubled = core.unionByName(core)
    assert refine_all({"yellow": doubled}).count() == 2 * refine_all({"yellow": core}).count()


def test_nan_amount_fails_the_rule(spark):
    rows = [("1", _ts("2023-05-01 00:00:00"), _ts("2023-05-01 00:10:00"), float("nan"), 1.0),
            ("1", _ts("2023-05-01 00:00:00"), _ts("2023-05-01 00:10:00"), 5.0, float("nan"))]
    core = spark.createDataFrame(rows, "vendor_id string, tpep_pickup_datetime timestamp, "
                                       "tpep_dropoff_datetime timestamp, total_amount float, passenger_count float")
    assert refine_all({"yellow": core}).count() == 0
    flags = quality.rejects(core, YELLOW).collect()
    assert [(r["fails_amount"], r["fails_passengers"]) for r in flags] == [(True, False), (False, True)]


def test_report_functions_take_fleets_and_dating(spark):
    from tripmart.plans.reports import revenue_report

    wide = union_wide({"yellow": normalize_export(_export(spark, YELLOW), YELLOW),
                       "green": normalize_export(_export(spark, GREEN), GREEN)})
    yellow = revenue_report(wide).collect()[0]
    assert yellow["count"] == 4 and yellow["max"] == pytest.approx(1309.8)
    by_pickup = revenue_report(wide, by="pickup").collect()[0]
    assert by_pickup["count"] == 3
    green_hours = {r["hour"]: r["avg_passenger_count"] for r in hourly_occupancy_of(wide, fleets=("green",)).collect()}
    assert green_hours == pytest.approx({12: 3.0, 23: 1.0})
