"""Shared fixtures: a local Spark session, the data folders and a DuckDB oracle connection.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from tripmart.session import build_session

    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table, timestamps read as UTC wall-clock values."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if not name.endswith(".parquet"):
            continue
        table = name[: -len(".parquet")]
        path = os.path.join(folder, name)
        columns = con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()
        select = ", ".join(
            f'CAST("{c[0]}" AS TIMESTAMP) AS "{c[0]}"' if c[1] == "TIMESTAMP WITH TIME ZONE" else f'"{c[0]}"'
            for c in columns
        )
        con.execute(f"CREATE VIEW {table} AS SELECT {select} FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_connection(sf_dir)


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.4f}"))
        else:
            key.append((1, str(v)))
    return key


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_bag(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Equal as multisets of rows, floats compared with a small tolerance."""
    a = sorted([tuple(_plain(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_plain(v) for v in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{label}: row {i}: {x} != {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    quoted = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {quoted} FROM ({sql})").fetchall()


def check_against_sql(spark_df, con, sql: str, label: str = "") -> None:
    columns = spark_df.columns
    assert_same_bag(spark_rows(spark_df), duck_rows(con, sql, columns), label)
