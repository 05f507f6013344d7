"""The three order marts, kept up to date from new order lines only.

Each micro-batch of order messages is parsed once and leaves two small tables: money per
restaurant, customer and item, and the orders seen with their hour. These add up over
all batches. Every refresh joins the totals with the dimensions as they are then, so a
new or repeated dimension row also reaches old lines, and an order that comes again
isn't counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.time import utc_hour
from tavola.operators.enrich import customer_attributes, restaurant_attributes
from tavola.operators.marts import CUSTOMER_GROUP, RESTAURANT_GROUP
from tavola.operators.silver import silver_lines
from tavola.sources.store import TableStore
from tavola.streaming.runner import drain_batches

MONEY = "counted_money"
ORDERS = "counted_orders"
LINE_KEYS = ["restaurant_id", "customer_id", "item_id"]

REVENUE_MART = "revenue_by_restaurant"
HOUR_MART = "orders_by_hour"
CUSTOMER_MART = "customer_order_patterns"


def count_new_lines(records: DataFrame, store: TableStore) -> None:
    """Add the lines of new order messages (a stream) to the counted totals.

    Totals are kept per batch. A batch that runs again after a stop takes the place of its
    first attempt, so nothing counts twice."""

    def count(batch: DataFrame, batch_id: int) -> None:
        lines = silver_lines(batch).persist()
        try:
            priced = F.count("subtotal").alias("priced_lines")
            money = lines.groupBy(*LINE_KEYS).agg(F.sum("subtotal").alias("revenue"), priced)
            store.put_part(money, MONEY, batch_id)
            seen = lines.select("order_id", "restaurant_id", "customer_id", utc_hour(F.col("order_timestamp")).alias("order_hour"))
            store.put_part(seen.distinct(), ORDERS, batch_id)
        finally:
            lines.unpersist()

    drain_batches(records, count, store.checkpoint("count_order_lines"))


def _matches(dimension: DataFrame, keys: list[str], name: str) -> DataFrame:
    """How many rows of a dimension a line with these keys meets, where it is more than one."""
    return dimension.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def _mart(money: DataFrame, seen: DataFrame, key: str, others: list[str], attributes: DataFrame, group: list[str]) -> DataFrame:
    """Orders and revenue per row of a dimension. ``others`` are the columns that tell how
    often the other dimensions repeat a line."""
    times = F.lit(1)
    for name in others:
        times = times * F.coalesce(F.col(name), F.lit(1))
    totals = money.select(key, (F.col("revenue") * times).alias("revenue"), (F.col("priced_lines") * times).alias("priced_lines"))
    # Money and orders meet in one grouping, where null keys are keys like others.
    orders = seen.groupBy(key).agg(F.count_distinct("order_id").alias("orders"))
    both = totals.unionByName(orders, allowMissingColumns=True).groupBy(key).agg(F.sum("revenue").alias("revenue"), F.sum("priced_lines").alias("priced_lines"), F.max("orders").alias("orders"))
    return both.join(attributes, key, "left").groupBy(*group).agg(
        F.max("orders").alias("total_orders"), F.sum("revenue").alias("revenue"), F.sum("priced_lines").alias("priced_lines")
    )


def refresh_marts(store: TableStore, customers: DataFrame, restaurants: DataFrame, menu_items: DataFrame) -> None:
    """Replace the three marts by what all counted lines and the given dimensions make.

    They equal ``marts.revenue_by_restaurant``, ``orders_by_hour`` and
    ``customer_order_patterns`` over all lines so far."""
    seen = store.read_parts(ORDERS, "order_id string, restaurant_id string, customer_id string, order_hour int")
    money = store.read_parts(MONEY, "restaurant_id string, customer_id string, item_id string, revenue double, priced_lines long")
    money = (
        money.join(_matches(customers, ["customer_id"], "customer_rows"), "customer_id", "left")
        .join(_matches(restaurants, ["restaurant_id"], "restaurant_rows"), "restaurant_id", "left")
        .join(_matches(menu_items, ["restaurant_id", "item_id"], "menu_rows"), ["restaurant_id", "item_id"], "left")
    )
    revenue = _mart(money, seen, "restaurant_id", ["customer_rows", "menu_rows"], restaurant_attributes(restaurants), RESTAURANT_GROUP)
    mean = F.col("revenue") / F.nullif(F.col("priced_lines"), F.lit(0))
    store.replace(revenue.select(*RESTAURANT_GROUP, "total_orders", F.col("revenue").alias("total_revenue"), mean.alias("avg_item_revenue")), REVENUE_MART)
    store.replace(seen.groupBy("order_hour").agg(F.count_distinct("order_id").alias("total_orders")), HOUR_MART)
    spend = _mart(money, seen, "customer_id", ["restaurant_rows", "menu_rows"], customer_attributes(customers), CUSTOMER_GROUP)
    store.replace(spend.select(*CUSTOMER_GROUP, "total_orders", F.col("revenue").alias("total_spend")), CUSTOMER_MART)


def mart_rows(store: TableStore) -> DataFrame:
    """The rows of all three marts in one table; columns that a mart lacks are null."""
    shapes = {
        REVENUE_MART: ("restaurant_id", "restaurant_name", "restaurant_city", "country", "total_revenue", "avg_item_revenue"),
        HOUR_MART: ("order_hour", None, None, None, None, None),
        CUSTOMER_MART: ("customer_id", "customer_name", "customer_city", None, "total_spend", None),
    }
    names = ["id", "name", "city", "country", "total_revenue", "avg_item_revenue"]
    rows = None
    for mart, columns in shapes.items():
        kinds = ["string"] * 4 + ["double"] * 2
        given = [(F.col(x) if x else F.lit(None)).cast(kind).alias(n) for x, kind, n in zip(columns, kinds, names, strict=True)]
        part = store.read(mart).select(F.lit(mart).alias("mart"), *given[:4], "total_orders", *given[4:])
        rows = part if rows is None else rows.unionByName(part)
    return rows
