"""Queries SQL cannot state exactly, checked by brute force or an exact round trip."""

from __future__ import annotations

import math

from tests.replay import replayed_pages, write_replay
from tests.conftest import assert_same_bag, spark_rows
from tripmart.fleets import FLEETS
from tripmart.plans import ingest, reports
from tripmart.sources.tables import TripTables


def test_describe_text_parses_to_the_report(spark, sf_dir):
    report = reports.monthly_revenue_report(spark, sf_dir).collect()[0].asDict()
    described = {r["summary"]: r["total_amount_sum"] for r in reports.monthly_revenue_describe(spark, sf_dir).collect()}
    assert list(described) == ["count", "mean", "stddev", "min", "max"]
    for field, text in described.items():
        value = report[field]
        if value is None:
            assert text is None
        else:
            assert math.isclose(float(text), float(value), rel_tol=1e-9)


def test_quantiles_hold_a_rank_within_one_percent(spark, sf_dir):
    from tripmart.fleets import YELLOW
    from tripmart.operators.normalize import normalize_export

    rows = (
        normalize_export(TripTables(spark, sf_dir).export(YELLOW), YELLOW)
        .where("tpep_dropoff_datetime IS NOT NULL AND total_amount IS NOT NULL")
        .selectExpr("month(tpep_dropoff_datetime) AS month", "total_amount")
        .collect()
    )
    by_month: dict[int, list[float]] = {}
    for r in rows:
        by_month.setdefault(r["month"], []).append(r["total_amount"])
    result = {r["month"]: r for r in reports.approx_amount_quantiles_by_month(spark, sf_dir).collect()}
    assert set(result) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        row = result[month]
        assert row["amounts"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{name} of month {month} is not one of its amounts"
            # One rank is the finest a returned value can resolve in a small month.
            assert min(abs(p - q * n) for p in positions) <= max(1.0, 0.01 * n), (month, name)


def same_trips(pages, want):
    """Whether loading some pages gives the trips of a page log."""
    got = ingest.PageLog(pages)
    for fleet in FLEETS.values():
        rows = [spark_rows(ingest.windowed(log.trips(fleet), fleet)) for log in (got, want)]
        assert_same_bag(*rows, fleet.name)


def test_winning_pages_load_the_same_trips(spark, sf_dir):
    pages = TripTables(spark, sf_dir).pages()
    won = ingest.fetch_trip_pages(spark, sf_dir)
    assert won.columns == pages.columns and won.where("status <> 200").isEmpty()
    assert won.count() == won.select("load_id", "page_offset").distinct().count() < pages.count()
    same_trips(won, ingest.PageLog(pages))


def test_paging_again_loads_the_same_trips(spark, small_dir, tmp_path):
    log = ingest.PageLog(TripTables(spark, small_dir).pages())
    write_replay(log.objects(log.latest_loads()), str(tmp_path / "trips"))
    parts = []
    for name in FLEETS:
        slices = [(r.slice_start.isoformat(), r.slice_end.isoformat()) for r in log.latest_loads(name).collect()]
        parts.append(replayed_pages(spark, str(tmp_path / "trips"), name, slices, page_size=300, run_id=1, lanes=5))
    same_trips(parts[0].union(parts[1]).checkpoint(), log)


def test_month_fingerprints_count_rows_and_ignore_order(spark, sf_dir, duck):
    from pyspark.sql import functions as F

    from tripmart.fleets import YELLOW
    from tripmart.plans.refresh import CORE_MONTH_ROWS_SQL, core_month_fingerprints, month_fingerprints

    prints = core_month_fingerprints(spark, sf_dir)
    counts = [tuple(r) for r in prints.select("source", "pickup_month", "core_rows").collect()]
    assert_same_bag(counts, duck.execute(CORE_MONTH_ROWS_SQL).fetchall(), "month rows")

    core = TripTables(spark, sf_dir).core(YELLOW)
    base = {(r[0], r[1]): r[3] for r in month_fingerprints({"yellow": core}).collect()}
    shuffled = {(r[0], r[1]): r[3] for r in month_fingerprints({"yellow": core.repartition(7)}).collect()}
    assert shuffled == base
    bumped = core.withColumn("total_amount", F.when(F.month(YELLOW.pickup) == 3, (F.col("total_amount") + 1).cast("float"))
                             .otherwise(F.col("total_amount")))
    changed = {(r[0], r[1]): r[3] for r in month_fingerprints({"yellow": bumped}).collect()}
    assert [k for k in base if base[k] != changed[k]] == [k for k in base if k[1].month == 3]
