"""Plan shape: filters reach the scans, partitions are pruned, row-local layers do not shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.fleets import YELLOW
from tripmart.plans.lake import fresh_lakehouse
from tripmart.plans.silver import core_frames, refine_all
from tripmart.schemas import SILVER_TRIPS, core_table
from tripmart.sources import pages as pg
from tripmart.sources.tables import TripTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_build_does_not_shuffle_and_pushes_rules(spark, small_dir):
    plan = _plan(refine_all(core_frames(TripTables(spark, small_dir))))
    assert "Exchange" not in plan
    assert "GreaterThanOrEqual(total_amount,0.0)" in plan
    assert "IsNotNull(passenger_count)" in plan


def test_decoding_chosen_pages_only_broadcasts(spark, small_dir):
    pages = TripTables(spark, small_dir).pages()
    ids = spark.createDataFrame([(1,)], "page_id bigint")
    plan = _plan(pg.objects_of(pages, ids, YELLOW))
    # The selection is a broadcast join: bodies are never shuffled to meet their ids.
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_fleet_filter_prunes_silver_partitions(spark, small_dir):
    lake = fresh_lakehouse(spark, "t_plans")
    lake.overwrite(SILVER_TRIPS, refine_all(core_frames(TripTables(spark, small_dir))))
    plan = _plan(lake.read(SILVER_TRIPS).where(F.col("source") == "yellow"))
    assert "PartitionFilters: [isnotnull(source" in plan and "(source" in plan and "= yellow)" in plan


def test_pickup_range_reaches_the_core_scan(spark, small_dir):
    lake = fresh_lakehouse(spark, "t_plans_core")
    lake.overwrite(core_table(YELLOW), TripTables(spark, small_dir).core(YELLOW))
    df = lake.read(core_table(YELLOW)).where(F.col(YELLOW.pickup) >= F.lit(dt.datetime(2023, 3, 1)))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in _plan(df)


def test_report_reads_only_the_columns_it_needs(spark, small_dir):
    from tripmart.plans.reports import monthly_revenue_sums

    plan = _plan(monthly_revenue_sums(spark, small_dir))
    assert "ReadSchema: struct<tpep_dropoff_datetime:string,total_amount:string>" in plan
