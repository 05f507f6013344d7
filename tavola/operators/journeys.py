"""How orders, baskets and customers develop: status paths, delivery times, dishes
that sell each other, and what customers spend in their first months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.text import label_key
from tavola.functions.time import seconds_between, utc_month_start
from tavola.operators.menu import item_pairs_together
from tavola.session import ensure_checkpoint_dir

HORIZON_DAYS = (30, 60, 90)


def order_funnel_by_status(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders per status path, from ``placed`` on.

    Changes without a time or a status count for nothing, repeated ones count once,
    and a status that follows itself is left out of the path."""
    orders = lines.where(F.col("order_id") != "").select("order_id").distinct()
    status = F.lower(F.btrim("new_status", F.lit(" \t\r\n")))
    steps = (
        changes.withColumn("status", status)
        .where((F.col("status") != "") & F.col("changed_at").isNotNull())
        .groupBy("order_id", "changed_at", "status")
        .agg(F.min("change_id").alias("change_id"))
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(F.struct("changed_at", "change_id", "status"))).alias("steps"))
    )
    path = F.concat(F.array(F.lit("placed")), F.coalesce(F.col("steps.status"), F.array().cast("array<string>")))
    found = orders.join(steps, "order_id", "left").withColumn("path", path)
    moves = F.filter("path", lambda x, k: (k == 0) | (x != F.get("path", k - 1)))
    return found.groupBy(F.array_join(moves, " > ").alias("status_path")).agg(F.count(F.lit(1)).alias("orders"))


def delivery_time_by_restaurant(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Minutes from placing an order to its first delivery, per restaurant: their mean,
    median and 90th percentile. Orders without one of the times, or delivered before
    they were placed, are left out.

    The exact percentiles come from counts per value. Ranks are summed over whole
    minutes first and then inside each minute, so no task sorts all orders of a
    restaurant."""
    ensure_checkpoint_dir(lines.sparkSession)
    placed = (
        lines.where(F.col("restaurant_id").isNotNull() & (F.col("order_id") != ""))
        .groupBy("restaurant_id", "order_id")
        .agg(F.min("order_timestamp").alias("placed"))
    )
    delivered = (
        changes.where(label_key(F.col("new_status")) == "delivered").groupBy("order_id").agg(F.min("changed_at").alias("delivered"))
    )
    values = (
        placed.join(delivered, "order_id")
        .where(F.col("delivered") >= F.col("placed"))
        .select("restaurant_id", (seconds_between(F.col("delivered"), F.col("placed")) / 60).alias("minutes"))
        .groupBy("restaurant_id", F.floor("minutes").alias("minute"), "minutes")
        .agg(F.count(F.lit(1)).alias("orders"))
        .checkpoint()
    )
    restaurant = Window.partitionBy("restaurant_id")
    up_to_minute = restaurant.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        values.groupBy("restaurant_id", "minute")
        .agg(F.sum("orders").alias("n"))
        .select(
            "restaurant_id",
            "minute",
            F.coalesce(F.sum("n").over(up_to_minute), F.lit(0)).alias("before"),
            F.sum("n").over(restaurant).alias("total"),
        )
    )
    inside = Window.partitionBy("restaurant_id", "minute").orderBy("minutes")
    ranked = values.withColumn("upto", F.sum("orders").over(inside)).join(before, ["restaurant_id", "minute"])
    no_longer = (F.col("before") + F.col("upto")) * 100
    reaches = lambda percent: F.min(F.when(no_longer >= F.col("total") * percent, F.col("minutes")))
    return ranked.groupBy("restaurant_id").agg(
        F.sum("orders").alias("delivered_orders"),
        (F.sum(F.col("minutes") * F.col("orders")) / F.sum("orders")).alias("avg_minutes"),
        reaches(50).alias("median_minutes"),
        reaches(90).alias("p90_minutes"),
    )


def basket_affinity_lift(lines: DataFrame) -> DataFrame:
    """Confidence and lift of the item pairs that a restaurant sells together."""
    per_restaurant = (
        lines.where(F.col("restaurant_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count_distinct("order_id").alias("restaurant_orders"))
    )
    together, a, b = F.col("orders_together"), F.col("orders_with_a"), F.col("orders_with_b")
    return item_pairs_together(lines).join(per_restaurant, "restaurant_id").select(
        "restaurant_id",
        "item_a",
        "item_b",
        "orders_together",
        "restaurant_orders",
        (together / a).alias("confidence_a_to_b"),
        (together / b).alias("confidence_b_to_a"),
        (together * F.col("restaurant_orders") / (a * b)).alias("lift"),
    )


def customer_lifetime_value(lines: DataFrame) -> DataFrame:
    """Spend per customer in their first 30, 60 and 90 days, by the month of the
    first order. Only customers whose time is over by the newest order count."""
    ensure_checkpoint_dir(lines.sparkSession)
    spend = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .select("customer_id", "order_timestamp", "subtotal")
        .checkpoint()
    )
    newest = spend.agg(F.max("order_timestamp")).first()[0]
    end = lambda days: F.col("start") + F.make_dt_interval(hours=F.lit(24 * days))
    within = [F.sum(F.when(F.col("order_timestamp") < end(d), F.col("subtotal"))).alias(f"spend_{d}") for d in HORIZON_DAYS]
    starts = spend.groupBy("customer_id").agg(F.min("order_timestamp").alias("start"))
    customers = spend.join(starts, "customer_id").groupBy("customer_id", "start").agg(*within)
    horizons = F.array(
        *[F.struct(F.lit(d).alias("horizon_days"), (end(d) <= F.lit(newest)).alias("over"), F.col(f"spend_{d}").alias("spend")) for d in HORIZON_DAYS]
    )
    rows = customers.select(utc_month_start(F.col("start")).alias("cohort_month"), F.inline(horizons))
    return (
        rows.groupBy("cohort_month", "horizon_days")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.count_if("over").alias("customers"),
            F.coalesce(F.sum(F.when(F.col("over"), F.col("spend"))), F.lit(0.0)).alias("total_spend"),
        )
        .where("customers > 0")
        .withColumn("spend_per_customer", F.col("total_spend") / F.col("customers"))
    )
