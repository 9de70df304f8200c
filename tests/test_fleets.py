"""A fleet is a value: a third fleet goes through the same code paths."""

from __future__ import annotations

import datetime as dt

from tripmart.fleets import YELLOW, Fleet
from tripmart.operators.normalize import normalize_export, union_wide
from tripmart.plans.marts import vendor_activity
from tripmart.plans.silver import refine_all

# A made-up fleet for the test: its own timestamp prefix and a short export layout.
BLUE = Fleet(
    name="blue",
    prefix="bpep",
    export_columns=("VendorID", "bpep_pickup_datetime", "bpep_dropoff_datetime", "passenger_count",
                    "total_amount", "zone_fee"),
)


def _core(spark, fleet, rows):
    schema = (f"vendor_id string, {fleet.pickup} timestamp, {fleet.dropoff} timestamp, "
              "total_amount float, passenger_count float")
    return spark.createDataFrame(rows, schema)


def test_third_fleet_refines_and_counts(spark):
    day = dt.datetime(2023, 5, 1, 9)
    later = day + dt.timedelta(minutes=20)
    # Made-up trips: two valid blue trips, one blue refund, one valid yellow trip.
    blue = _core(spark, BLUE, [("6", day, later, 12.0, 1.0), ("6", day, later, 8.0, 2.0), ("6", day, later, -3.0, 1.0)])
    yellow = _core(spark, YELLOW, [("6", day, later, 20.0, 1.0)])
    silver = refine_all({YELLOW: yellow, BLUE: blue})
    assert sorted(r["source"] for r in silver.collect()) == ["blue", "blue", "yellow"]
    mart = vendor_activity(silver, fleets=None).collect()
    assert [(r["vendor_id"], r["total_trips"]) for r in mart] == [("6", 3)]
    only_blue = vendor_activity(silver, fleets=("blue",)).collect()
    assert only_blue[0]["total_trips"] == 2


def test_third_fleet_export_joins_the_wide_union(spark):
    cols = BLUE.export_columns
    # A made-up export row of the third fleet.
    raw = spark.createDataFrame([("6", "05/01/2023 09:00:00 AM", "05/01/2023 09:20:00 AM", "2", "1,005.00", "0.50")],
                                ", ".join(f"`{c}` string" for c in cols))
    wide = union_wide({BLUE: normalize_export(raw, BLUE)})
    row = wide.collect()[0]
    assert row["source"] == "blue" and row["total_amount"] == 1005.0 and row["zone_fee"] == "0.50"
    assert row["pickup_datetime"] == dt.datetime(2023, 5, 1, 9)
