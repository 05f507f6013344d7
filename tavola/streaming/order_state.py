"""One up-to-date row per order, from two streams: order messages and the changes of
their status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.payload import line_revenue
from tavola.functions.text import is_blank, label_key
from tavola.functions.time import iso_timestamp
from tavola.operators.silver import gives_lines, parse_records
from tavola.sources.store import TableStore
from tavola.streaming.runner import compact_changes, drain_updates

ORDER_STATE = "order_current_state"


def order_events(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Both streams as one, by order id. Each row fills ``message`` or ``change``, which
    start with what makes one newer than another."""
    parsed = parse_records(records).where(gives_lines() & (F.col("order_id") != ""))
    message = F.struct(
        "kafka_timestamp",
        "partition",
        "offset",
        "restaurant_id",
        "customer_id",
        iso_timestamp(F.col("timestamp")).alias("order_timestamp"),
        F.size("items").cast("long").alias("lines"),
        line_revenue(F.col("items")).alias("order_revenue"),
        "order_status",
    )
    sound = F.col("order_id").isNotNull() & F.col("changed_at").isNotNull() & ~is_blank(F.col("new_status"))
    change = F.struct("changed_at", "change_id", "new_status")
    return parsed.select("order_id", message.alias("message")).unionByName(
        changes.where(sound).select("order_id", change.alias("change")), allowMissingColumns=True
    )


def order_current_state(records: DataFrame, changes: DataFrame, store: TableStore, table: str = ORDER_STATE) -> DataFrame:
    """Keep the newest message and the latest status of every order; returns the orders
    that have a message with lines.

    The maximum decides what is newest, so the order of arrival doesn't matter, and a
    change may come before its order. One row for each order stays in the state."""
    newest = order_events(records, changes).groupBy("order_id").agg(F.max("message").alias("message"), F.max("change").alias("change"))
    drain_updates(newest, store.location(table), store.checkpoint(f"state_{table}"), store.fmt)
    orders = compact_changes(store, table, ["order_id"]).where(F.col("message").isNotNull())
    shown = ["restaurant_id", "customer_id", "order_timestamp", "lines", "order_revenue"]
    return orders.select(
        "order_id",
        *[F.col(f"message.{name}").alias(name) for name in shown],
        label_key(F.coalesce("change.new_status", "message.order_status")).alias("current_status"),
        F.col("change.changed_at").alias("status_since"),
    )
