"""Pages at any offset against a plain sort, on made-up times."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripmart.operators import paging

DAY = dt.datetime(2023, 5, 1)


@pytest.fixture(scope="module")
def times():
    chosen = random.Random(6)
    # A third of the rows lie in one minute, some have no time, and some days have none.
    minutes = [chosen.randrange(9 * 1440) // 300 * 300 + chosen.randrange(40) for _ in range(600)] + [2880 + 5] * 400
    return [None] * 30 + sorted(DAY + dt.timedelta(minutes=m, seconds=chosen.randrange(60)) for m in minutes)


@pytest.mark.parametrize("start, limit", [(0, 10), (25, 10), (30, 5), (200, 1), (410, 300), (0, 2000), (995, 100), (1029, 9), (1030, 5), (5000, 5)])
def test_pages_equal_slices_of_the_whole(spark, monkeypatch, times, start, limit):
    monkeypatch.setattr(paging, "NEAR", -1)
    rows = spark.createDataFrame([(t,) for t in times], "at timestamp").repartition(5)
    page = paging.ordered_page(rows, [F.col("at").asc()], start, limit, when="at").collect()
    assert [(r.position, r.at) for r in page] == list(enumerate(times, 1))[start : start + limit]


def test_a_page_far_in_reads_only_its_minutes(spark, times):
    rows = spark.createDataFrame([(t,) for t in times], "at timestamp")
    around, before = paging._around(rows, "at", 700, 10)
    assert around.count() < 100 and 600 < before <= 700
