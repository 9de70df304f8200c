"""Matching core trips with exported ones, repairing repeated loads, and reading CSV files."""

from __future__ import annotations

import datetime as dt

from tests.conftest import assert_same_bag, check_against_sql, spark_rows
from tripmart.fleets import YELLOW
from tripmart.plans import reconcile
from tripmart.sources.tables import read_csv_export

SCHEMA = "source string, vendor_id string, pickup_datetime timestamp, dropoff_datetime timestamp, " \
         "total_amount double, passenger_count double"


def trip(hour: int, amount: float | None = 5.0, day: int = 1):
    # Made-up trips of one vendor.
    start = dt.datetime(2023, 3, day, hour)
    return ("yellow", "1", start, start + dt.timedelta(minutes=9), amount, 1.0)


def test_repaired_core_matches_sql(spark, duck, sf_dir):
    check_against_sql(reconcile.undo_repeated_loads(spark, sf_dir), duck, reconcile.REPAIRED_CORE_TRIPS_SQL)


def test_a_day_loaded_twice_is_kept_once_and_real_repeats_stay(spark):
    real = [trip(1), trip(1), trip(2), trip(3, float("nan"))]
    other_day = [trip(1, day=2), trip(1, day=2), trip(2, day=2)]
    trips = spark.createDataFrame(real * 2 + other_day, SCHEMA)
    repaired = reconcile.without_repeated_loads(trips)
    assert_same_bag(spark_rows(repaired), real + other_day)
    assert_same_bag(spark_rows(reconcile.without_repeated_loads(repaired)), real + other_day)


def test_trips_match_one_to_one(spark):
    core = spark.createDataFrame([trip(1), trip(1), trip(1), trip(2, float("nan"))], SCHEMA)
    exported = spark.createDataFrame([trip(1, 5.001), trip(1), trip(2, None), trip(4)], SCHEMA)
    found = reconcile.match_trips(core, exported)
    assert spark_rows(found) == [("yellow", dt.date(2023, 3, 1), 4, 4, 3, 1, 1)]


def test_csv_columns_are_found_by_name_in_every_file(spark, tmp_path):
    names = list(YELLOW.export_columns)
    for number, header in enumerate((names, names[::-1])):
        # Made-up fields with quotes, commas, line breaks and outer spaces.
        fields = {name: "" for name in names} | {names[0]: f" a{number} ", names[3]: 'x, "y"\n\\z'}
        cells = ('"' + fields[name].replace('"', '""') + '"' if fields[name] else "" for name in header)
        (tmp_path / f"{number}.csv").write_text(",".join(header) + "\n" + ",".join(cells) + "\n")
    rows = sorted(spark_rows(read_csv_export(spark, str(tmp_path), YELLOW).select(names[0], names[3], names[5])))
    assert rows == [(" a0 ", 'x, "y"\n\\z', None), (" a1 ", 'x, "y"\n\\z', None)]


def test_csv_files_without_line_breaks_in_fields_are_split(spark, tmp_path):
    names = list(YELLOW.export_columns)
    lines = [",".join(names), *(",".join([str(i)] * len(names)) for i in range(500))]
    (tmp_path / "export.csv").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000b")
    try:
        rows = read_csv_export(spark, str(tmp_path), YELLOW, line_breaks=False)
        assert rows.rdd.getNumPartitions() > 1
        assert sorted(int(row[0]) for row in rows.collect()) == list(range(500))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
