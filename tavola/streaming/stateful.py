"""Stateful streams: running totals per restaurant, first deliveries of each
order, and event-time hourly windows that still count late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.payload import line_revenue
from tavola.functions.time import iso_timestamp
from tavola.operators.silver import gives_lines, parse_records
from tavola.sources.store import TableStore
from tavola.streaming.runner import compact_changes, drain_to_table, drain_updates

RUNNING_REVENUE = "running_revenue_by_restaurant"
DISTINCT_ORDERS = "distinct_orders"
HOURLY_WINDOWS = "hourly_windows"


def running_revenue_by_restaurant(lines: DataFrame, store: TableStore, table: str = RUNNING_REVENUE) -> DataFrame:
    """Keep line counts and revenue per restaurant up to date as lines stream in;
    returns the current totals."""
    totals = lines.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("subtotal").alias("total_revenue")
    )
    drain_updates(totals, store.location(table), store.checkpoint(f"running_{table}"), store.fmt)
    return compact_changes(store, table, ["restaurant_id"])


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per distinct non-empty order id among records that give lines:
    the first delivery, with its line count and revenue. Re-delivered copies are
    dropped however late they arrive, so the seen ids stay in the state store."""
    parsed = parse_records(records, keep=()).where(gives_lines())
    orders = parsed.where(F.col("order_id") != "").select(
        "order_id",
        iso_timestamp(F.col("timestamp")).alias("order_timestamp"),
        "restaurant_id",
        "customer_id",
        F.size("items").alias("lines"),
        line_revenue(F.col("items")).alias("order_revenue"),
    )
    return orders.dropDuplicates(["order_id"])


def distinct_orders(records: DataFrame, store: TableStore, table: str = DISTINCT_ORDERS) -> DataFrame:
    """Append the first delivery of every order to a table; returns its rows."""
    drain_to_table(first_deliveries(records), store.location(table), store.checkpoint(f"dedup_{table}"), store.fmt)
    return store.read_appended(table)


def hourly_windows(lines: DataFrame, store: TableStore, table: str = HOURLY_WINDOWS) -> DataFrame:
    """Lines and revenue per UTC clock hour of order time, maintained as lines
    arrive. A line counts however late it comes: the state is one small row for each
    hour, so no watermark has to drop any."""
    windows = (
        lines.where(F.col("order_timestamp").isNotNull())
        .groupBy(F.window("order_timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("subtotal").alias("total_revenue"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "lines",
            "total_revenue",
        )
    )
    drain_updates(windows, store.location(table), store.checkpoint(f"windows_{table}"), store.fmt)
    return compact_changes(store, table, ["window_start"])


# Reference SQL (DuckDB), each the final SELECT after the silver CTE.
RUNNING_REVENUE_BY_RESTAURANT_SQL = """
SELECT restaurant_id, count(*) AS lines, sum(subtotal) AS total_revenue FROM silver GROUP BY 1"""

HOURLY_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, order_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, order_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS lines, sum(subtotal) AS total_revenue
FROM silver WHERE order_timestamp IS NOT NULL GROUP BY 1, 2"""
