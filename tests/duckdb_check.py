"""Run check SQL in DuckDB over the raw Parquet tables and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("order_lines", "products", "stores", "customers", "exchange_rates")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return decimal.Decimal(value)  # money and counts agree to the last digit
    if isinstance(value, float):
        f = value
        if math.isnan(f):
            return "nan"
        if abs(f) < 1e-6:
            return 0.0
        if abs(f) < 1:
            return round(f, 7) + 0.0
        return float(f"{f:.7g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when Spark and DuckDB return the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if list(cols) != list(got_cols):
        return False, f"columns differ: spark {got_cols} vs sql {cols}"
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(expected)
    if got == want:
        return True, f"{sum(want.values())} rows agree"
    missing = list((want - got).items())[:3]
    extra = list((got - want).items())[:3]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; sql only {missing}; spark only {extra}"
