"""Export jobs against their DuckDB statements, plus the strict-load and parse rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, check_against_sql, spark_rows
from tripmart.fleets import YELLOW
from tripmart.operators.normalize import ParseError, normalize_export
from tripmart.plans import exports
from tripmart.sources.tables import read_csv_export


@pytest.mark.parametrize(
    "job, sql",
    [
        (exports.normalize_yellow_export, exports.NORMALIZED_YELLOW_EXPORT_SQL),
        (exports.normalize_green_export, exports.NORMALIZED_GREEN_EXPORT_SQL),
        (exports.union_wide_exports, exports.WIDE_EXPORTS_SQL),
        (exports.window_trips, exports.EXPORT_TRIPS_INSIDE_WINDOW_SQL),
        (exports.window_straddlers, exports.EXPORT_TRIPS_CROSSING_WINDOW_SQL),
        (exports.refine_exports, exports.VALID_EXPORT_TRIPS_INSIDE_WINDOW_SQL),
        (exports.vendor_day_activity_exports, exports.EXPORT_YELLOW_VENDOR_DAYS_SQL),
        (exports.export_parse_errors, exports.EXPORT_PARSE_ERRORS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_export_job_matches_sql(spark, duck, sf_dir, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql, job.__name__)


def test_union_keeps_every_row(spark, sf_dir):
    from tripmart.sources.tables import TripTables

    t = TripTables(spark, sf_dir)
    wide = exports.union_wide_exports(spark, sf_dir)
    assert wide.count() == t.export("yellow").count() + t.export("green").count()


def test_strict_load_fails_on_bad_text(spark, sf_dir):
    with pytest.raises(ParseError, match="yellow export column"):
        exports.normalize_export_strict(spark, sf_dir)


def _raw(spark, rows):
    cols = YELLOW.export_columns
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in cols))


def test_parsing_edge_cases(spark):
    # Made-up export rows for the test.
    rows = [
        {"VendorID": "1", "tpep_pickup_datetime": "05/01/2023 12:05:00 AM", "tpep_dropoff_datetime": "05/01/2023 12:20:00 PM",
         "passenger_count": "1.0", "total_amount": "1,234.50"},
        {"VendorID": None, "tpep_pickup_datetime": "5/1/2023 1:05:00 PM", "tpep_dropoff_datetime": "junk",
         "passenger_count": "x", "total_amount": "-5.00"},
        {"VendorID": "2", "tpep_pickup_datetime": "02/30/2023 01:00:00 AM", "tpep_dropoff_datetime": " ",
         "passenger_count": None, "total_amount": None},
    ]
    out = normalize_export(_raw(spark, rows), YELLOW).orderBy(F.col("vendor_id").asc_nulls_last()).collect()
    first, bad_date, second = out[0], out[1], out[2]
    assert first["tpep_pickup_datetime"].hour == 0 and first["tpep_dropoff_datetime"].hour == 12
    assert first["passenger_count"] == 1 and first["total_amount"] == 1234.5
    assert bad_date["tpep_pickup_datetime"] is None and bad_date["tpep_dropoff_datetime"] is None
    assert second["tpep_pickup_datetime"] is None and second["passenger_count"] is None
    assert second["total_amount"] == -5.0
    assert [c for c in normalize_export(_raw(spark, rows), YELLOW).columns][0] == "vendor_id"


def test_strict_load_passes_clean_input(spark):
    # A made-up clean export row.
    rows = [{"VendorID": "1", "tpep_pickup_datetime": "05/01/2023 12:05:00 AM",
             "tpep_dropoff_datetime": "05/01/2023 12:20:00 AM", "passenger_count": "2", "total_amount": "14.30"}]
    out = normalize_export(_raw(spark, rows), YELLOW, strict=True).collect()
    assert out[0]["passenger_count"] == 2


def test_strict_load_rejects_decimal_passenger_count(spark):
    # A made-up export row whose passenger count is decimal text.
    rows = [{"VendorID": "1", "tpep_pickup_datetime": "05/01/2023 12:05:00 AM",
             "tpep_dropoff_datetime": "05/01/2023 12:20:00 AM", "passenger_count": "1.0", "total_amount": "1"}]
    with pytest.raises(ParseError, match="passenger_count"):
        normalize_export(_raw(spark, rows), YELLOW, strict=True)


@pytest.mark.parametrize("quote_all", [True, False])
def test_tasks_share_a_file_whose_fields_hold_line_breaks(spark, tmp_path, quote_all):
    # Made-up field texts for the test.
    texts = ["a\nb", 'say ""hi""\n', "\n\n", ' "x",\n"y" ', "1,234.50", "back\\slash", "a\r\nb", "plain", None]
    rows = [tuple(texts[(i * 7 + j * (i % 5 + 1)) % len(texts)] for j in range(len(YELLOW.export_columns))) for i in range(60)]
    frame = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in YELLOW.export_columns))
    frame.coalesce(1).write.options(
        header=True, escape='"', quoteAll=quote_all, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{tmp_path}/export")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = read_csv_export(spark, f"{tmp_path}/export", YELLOW)
        assert found.rdd.getNumPartitions() > 4
        assert_same_bag(spark_rows(found), rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
