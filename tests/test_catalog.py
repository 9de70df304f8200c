"""Catalog declarations, write modes and the CSV reader."""

from __future__ import annotations

import os

from tests.conftest import assert_same_bag, spark_rows
from tripmart.fleets import GREEN, YELLOW
from tripmart.plans.lake import fresh_lakehouse
from tripmart.schemas import GOLD_VENDOR_DAY, core_table
from tripmart.sources.tables import TripTables, read_csv_export


def test_core_table_is_a_documented_view_over_monthly_storage(spark):
    lake = fresh_lakehouse(spark, "t_external")
    spec = core_table(YELLOW)
    name = lake.declare(spec)
    view = spark.catalog.getTable(name)
    assert view.tableType == "VIEW" and view.description
    assert [c.name for c in spark.catalog.listColumns(name)] == list(YELLOW.core_columns)
    assert all(c.description for c in spark.catalog.listColumns(name))
    stored = spark.catalog.getTable(lake.stored_name(spec))
    assert stored.tableType == "EXTERNAL"
    partitions = [c.name for c in spark.catalog.listColumns(lake.stored_name(spec)) if c.isPartition]
    assert partitions == ["pickup_month"]
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {lake.stored_name(spec)}").where("col_name = 'Location'").collect()[0][1]
    assert location.rstrip("/").endswith("core/yellow_trips")


def test_a_load_replaces_only_its_own_months(spark, small_dir):
    import datetime as dt

    from tripmart.plans import ingest

    lake = fresh_lakehouse(spark, "t_months")
    log = ingest.PageLog(TripTables(spark, small_dir).pages())
    name = ingest.ingest_core(lake, log, YELLOW, dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 28, 23, 59, 59))
    early = spark.table(name).count()
    ingest.ingest_core(lake, log, YELLOW, dt.datetime(2023, 3, 1), dt.datetime(2023, 5, 31, 23, 59, 59))
    whole = fresh_lakehouse(spark, "t_months_whole")
    expected = spark.table(ingest.ingest_core(whole, log, YELLOW)).count()
    assert early > 0 and spark.table(name).count() == expected
    months = [r[0] for r in spark.sql(f"SHOW PARTITIONS {lake.stored_name(core_table(YELLOW))}").collect()]
    assert len(months) == 5


def test_overwrite_keeps_comments_and_rows_replace(spark, small_dir):
    lake = fresh_lakehouse(spark, "t_modes")
    core = TripTables(spark, small_dir).core(GREEN)
    spec = core_table(GREEN)
    lake.overwrite(spec, core)
    lake.overwrite(spec, core)
    assert lake.read(spec).count() == core.count()
    lake.append(spec, core)
    assert lake.read(spec).count() == 2 * core.count()
    assert all(c.description for c in spark.catalog.listColumns(lake.name(spec)))


def test_gold_declared_name_is_the_written_one(spark, small_dir):
    from tripmart.plans.marts import publish_gold
    from tripmart.plans.silver import refined_trips

    lake = fresh_lakehouse(spark, "t_gold")
    publish_gold(lake, refined_trips(TripTables(spark, small_dir)))
    tables = {t.name for t in spark.catalog.listTables(lake.database("gold"))}
    assert tables == {GOLD_VENDOR_DAY.table}


def test_csv_round_trip_is_lossless(spark, small_dir, tmp_path):
    for fleet in (YELLOW, GREEN):
        raw = TripTables(spark, small_dir).export(fleet)
        path = str(tmp_path / f"{fleet.name}.csv")
        raw.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(path)
        back = read_csv_export(spark, path, fleet)
        assert back.columns == list(fleet.export_columns)
        assert_same_bag(spark_rows(back), spark_rows(raw), f"{fleet.name} csv")
        assert any(name.endswith(".csv") for name in os.listdir(path))


def test_replaced_month_without_rows_ends_empty(spark):
    import datetime as dt

    lake = fresh_lakehouse(spark, "t_drop")
    spec = core_table(YELLOW)
    schema = "vendor_id string, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, " \
             "total_amount float, passenger_count float"
    # Made-up trips in February and March.
    feb = ("1", dt.datetime(2023, 2, 3, 10), dt.datetime(2023, 2, 3, 11), 5.0, 1.0)
    mar = ("2", dt.datetime(2023, 3, 3, 10), dt.datetime(2023, 3, 3, 11), 7.0, 2.0)
    months = [dt.date(2023, 2, 1), dt.date(2023, 3, 1)]
    lake.replace_months(spec, spark.createDataFrame([feb, mar], schema), months)
    assert lake.read(spec).count() == 2
    lake.replace_months(spec, spark.createDataFrame([mar], schema), months)
    rows = lake.read(spec).collect()
    assert [r["vendor_id"] for r in rows] == ["2"]
    lake.replace_months(spec, spark.createDataFrame([], schema), months)
    assert lake.read(spec).count() == 0
