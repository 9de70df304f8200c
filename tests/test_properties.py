"""Laws that hold for any core rows: silver plus quarantine is core, gold counts add up."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, spark_rows
from tripmart.fleets import YELLOW
from tripmart.operators import quality
from tripmart.plans.marts import vendor_activity
from tripmart.plans.silver import refine_all

BASE = dt.datetime(2023, 5, 1)
amounts = st.one_of(st.none(), st.just(float("nan")), st.floats(-50, 500, allow_nan=False, width=32))
parties = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.0, 2.0, 9.0, 1.5]))
# Made-up core rows: vendor, pickup offset, duration (minutes, may be zero or negative), amount, passengers.
rows = st.lists(
    st.tuples(st.sampled_from([None, "1", "2", "6"]), st.integers(0, 60 * 24 * 3), st.integers(-30, 90), amounts, parties),
    min_size=0, max_size=25,
)

SCHEMA = ("vendor_id string, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
          "total_amount float, passenger_count float")


def _core(spark, data):
    materialized = [
        (v, BASE + dt.timedelta(minutes=p), BASE + dt.timedelta(minutes=p + d), a, n) for v, p, d, a, n in data
    ]
    return spark.createDataFrame(materialized, SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_silver_plus_rejects_is_core(spark, data):
    core = _core(spark, data)
    kept = refine_all({"yellow": core}).count()
    rejected = quality.rejects(core, YELLOW)
    assert kept + rejected.count() == len(data)
    assert rejected.where(~(F.col("fails_amount") | F.col("fails_passengers") | F.col("fails_duration"))).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_gold_counts_sum_to_silver_rows(spark, data):
    silver = refine_all({"yellow": _core(spark, data)})
    gold = vendor_activity(silver).collect()
    assert sum(r["total_trips"] for r in gold) == silver.count()
    if gold:
        mean = sum(r["total_trips"] for r in gold) / len(gold)
        assert all(r["is_above_average"] == (r["total_trips"] > mean) for r in gold)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_refine_is_a_bag_operation(spark, data):
    core = _core(spark, data)
    once = refine_all({"yellow": core})
    twice = refine_all({"yellow": core.unionByName(core)})
    assert_same_bag(spark_rows(twice), spark_rows(once.unionByName(once)), "doubled")
