"""Helpers to compare a Spark result with rows from DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

PROJECT_TABLES = ["order_topic", "order_status_changes", "dim_customers", "dim_restaurants", "dim_menu_items", "reviews"]


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def normalised(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, ref_rows, digits: int = 6, show: int = 5) -> str:
    a, b = normalised(spark_rows, digits), normalised(ref_rows, digits)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (
        f"{sum(only_a.values())} rows only in spark, e.g. {list(only_a)[:show]}; "
        f"{sum(only_b.values())} rows only in reference, e.g. {list(only_b)[:show]}"
    )
