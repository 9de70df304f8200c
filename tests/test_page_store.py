"""Merging the small batches of the stored page log, on made-up pages."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, spark_rows
from tripmart.plans.ingest import PageLog
from tripmart.plans.lake import fresh_lakehouse
from tripmart.schemas import PAGE_LOG
from tripmart.sources.page_store import PageStore
from tripmart.sources.tables import TripTables


@pytest.fixture
def store(spark):
    return PageStore(fresh_lakehouse(spark, "store"))


def files_per_day(store):
    """How many files readers open for each fleet and day."""
    rows = store.read().select("fleet", F.to_date("slice_start").alias("day"), F.input_file_name().alias("file")).distinct()
    return Counter((r.fleet, r.day) for r in rows.collect())


def add_batches(store, pages, batches, first=0):
    for batch in range(batches):
        store.append(first + batch, pages.where(F.col("page_id") % batches == batch))


def test_merging_keeps_every_page_in_fewer_files(spark, store, small_dir):
    pages = TripTables(spark, small_dir).pages()
    add_batches(store, pages, 5)
    before, want = files_per_day(store), spark_rows(pages.select(*store.read().columns))
    assert_same_bag(spark_rows(store.read()), want)
    trips = spark_rows(PageLog(store.read()).trips("yellow"))
    assert store.merge() == 5
    after = files_per_day(store)
    assert_same_bag(spark_rows(store.read()), want)
    assert_same_bag(spark_rows(PageLog(store.read()).trips("yellow")), trips)
    assert set(after) == set(before) and all(after[day] <= before[day] for day in before)
    assert sum(after.values()) < sum(before.values())
    assert store.merge() == 0 and files_per_day(store) == after


def test_a_stopped_merge_neither_loses_nor_doubles_pages(spark, store, small_dir):
    pages = TripTables(spark, small_dir).pages()
    want = spark_rows(pages.select(*store.read().columns))
    add_batches(store, pages, 3)

    def stop():
        raise InterruptedError

    for _ in range(2):
        with pytest.raises(InterruptedError):
            store.merge(before_switch=stop)
        assert_same_bag(spark_rows(store.read()), want)
    assert store.merge() == 3
    assert_same_bag(spark_rows(store.read()), want)


def test_later_batches_join_the_merged_ones(spark, store):
    day = dt.datetime(2023, 5, 1)
    fields = store.lake.spark.table(store.lake.stored_name(PAGE_LOG)).schema
    schema = type(fields)([field for field in fields if field.name not in ("batch_id", "slice_day")])
    names = schema.names

    def page(i, body):
        values = dict(page_id=i, load_id=1, fleet="yellow", slice_start=day, slice_end=day, page_offset=0, page_limit=5,
                      fetched_at=day, status=200, body=body)
        return tuple(values[name] for name in names)

    bodies = [None, "", "[]", " x\n\t'é\" ", "[{}]", "5"]
    for batch, body in enumerate(bodies):
        store.append(batch, spark.createDataFrame([page(batch, body)], schema))
        if batch in (1, 3):
            store.merge()
    store.merge(through=4)
    assert store.merge(through=4) == 0
    assert [r.body for r in store.read().orderBy("page_id").collect()] == bodies
    assert len(store._shown()[0]) == 3
    assert store.merge(again=True) == 1 and len(store._shown()[0]) == 1
    assert [r.body for r in store.read().orderBy("page_id").collect()] == bodies
    assert files_per_day(store) == {("yellow", day.date()): 1}
