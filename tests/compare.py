"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["user_orders_log", "user_activity_log", "customer_research", "price_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("n", float(value)) if value != value.to_integral_value() else ("n", int(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("n", round(value, 9))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, dt.date):
        return ("d", value)
    if value is None:
        return ("0",)
    return ("s", str(value))


def normalise(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    out.sort(key=repr)
    return out


def assert_same(spark_df, con, sql: str) -> None:
    got = normalise(spark_df.collect())
    want = normalise(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
