"""Column parsers checked against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.functions import parse_grouped_number, parse_int_lenient, parse_us_timestamp

SHAPE = re.compile(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)")


def python_us_timestamp(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def python_int(text):
    if text is None:
        return None
    try:
        return int(text.strip())
    except ValueError:
        pass
    try:
        value = float(text.strip())
    except ValueError:
        return None
    if value != value or abs(value) >= 2**31:
        return None
    return int(value)


stamps = st.one_of(
    st.builds(
        lambda mo, d, y, h, mi, s, ap, pad: (f"{mo:02d}/{d:02d}/{y:04d}" if pad else f"{mo}/{d}/{y}")
        + f" {h:02d}:{mi:02d}:{s:02d} {ap}",
        st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2025), st.integers(0, 13),
        st.integers(0, 59), st.integers(0, 59), st.sampled_from(["AM", "PM", "am", "XM"]), st.booleans(),
    ),
    st.sampled_from(["N/A", "0", "unknown", " ", "--", "2023-05-01 00:05:00", " 05/01/2023 12:05:00 AM"]),
    st.none(),
)
numbers = st.one_of(
    st.integers(-20, 20).map(str),
    st.floats(-50, 50, allow_nan=False).map(lambda x: f"{x:.1f}"),
    st.sampled_from(["x", "", "1e2", " 3 ", "+4", "-0", "1.9", "-1.9"]),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(stamps, min_size=1, max_size=60))
def test_us_timestamps_follow_the_strict_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_us_timestamp("t")).collect()]
    assert got == [python_us_timestamp(t) for t in texts]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(numbers, min_size=1, max_size=40))
def test_passenger_counts_truncate_toward_zero(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_lenient("t")).collect()]
    assert got == [python_int(t) for t in texts]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.decimals(-99999, 99999, places=2, allow_nan=False, allow_infinity=False), min_size=1,
                       max_size=30))
def test_grouped_amounts_read_back(spark, values):
    texts = [f"{float(v):,.2f}" for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_grouped_number("t")).collect()]
    assert got == [float(t.replace(",", "")) for t in texts]
    assert df.select(F.count("t")).collect()[0][0] == len(texts)
