"""Orders that are still open long after they were placed, from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.text import label_key
from tavola.operators.silver import silver_lines
from tavola.operators.timelines import CLOSING
from tavola.sources.store import TableStore
from tavola.streaming.runner import compact_changes, drain_updates

OVERDUE = "overdue_orders"
STATE = "open_and_closed_orders"


def overdue_orders(records: DataFrame, changes: DataFrame, store: TableStore, hours: int = 2) -> DataFrame:
    """Store the orders that weren't closed within ``hours``, as far as the newest change of
    any order tells.

    Per order, the earliest times are kept, so neither the order of arrival nor repeated
    messages matter. One more row, without an order id, holds the time of the newest change."""
    placed = silver_lines(records).where(F.col("order_id") != "").select("order_id", "restaurant_id", F.col("order_timestamp").alias("placed_at"))
    closed = F.when(label_key(F.col("new_status")).isin(*CLOSING) & (F.col("order_id") != ""), F.struct("order_id", F.col("changed_at").alias("closed_at"), F.lit(None).cast("timestamp").alias("newest")))
    clock = F.struct(F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("timestamp").alias("closed_at"), F.col("changed_at").alias("newest"))
    moves = changes.where(F.col("changed_at").isNotNull()).select(F.inline(F.array_compact(F.array(closed, clock))))
    times = placed.unionByName(moves, allowMissingColumns=True).groupBy("order_id").agg(
        F.min("restaurant_id").alias("restaurant_id"), F.min("placed_at").alias("placed_at"), F.min("closed_at").alias("closed_at"), F.max("newest").alias("newest")
    )
    drain_updates(times, store.location(STATE), store.checkpoint(STATE), store.fmt)
    state = compact_changes(store, STATE, ["order_id"])
    newest = state.where("order_id is null").agg(F.max("newest")).first()[0]
    deadline = F.col("placed_at") + F.make_dt_interval(hours=F.lit(hours))
    late = state.where(F.col("order_id").isNotNull() & (deadline <= F.lit(newest)) & (F.col("closed_at").isNull() | (F.col("closed_at") > deadline)))
    return store.replace(late.select("order_id", "restaurant_id", "placed_at", "closed_at"), OVERDUE)


# Reference SQL (DuckDB), the final SELECT after the silver CTE.
OVERDUE_ORDERS_SQL = """,
closing AS (
    SELECT order_id, min(changed_at) AS closed_at FROM order_status_changes
    WHERE lower(trim(new_status, chr(32) || chr(9) || chr(10) || chr(13))) IN ('delivered', 'cancelled', 'refunded') GROUP BY 1
),
placed AS (SELECT order_id, min(restaurant_id) AS restaurant_id, min(order_timestamp) AS placed_at FROM silver WHERE order_id != '' GROUP BY 1)
SELECT order_id, restaurant_id, placed_at, closed_at FROM placed LEFT JOIN closing USING (order_id)
WHERE placed_at + INTERVAL 2 HOUR <= (SELECT max(changed_at) FROM order_status_changes)
  AND (closed_at IS NULL OR closed_at > placed_at + INTERVAL 2 HOUR)"""
