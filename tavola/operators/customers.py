"""Customer analytics: recency, repeat customers, first orders, monthly cohort
retention and behaviour segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.time import utc_date, utc_month_start


def customer_recency(lines: DataFrame) -> DataFrame:
    """Per customer: first and last order time, distinct orders and
    restaurants, and spend over all lines (re-deliveries included)."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        # One row for each order, as two distinct counts multiply the rows.
        .groupBy("customer_id", "restaurant_id", "order_id")
        .agg(F.min("order_timestamp").alias("first"), F.max("order_timestamp").alias("last"), F.sum("subtotal").alias("subtotal"))
        .groupBy("customer_id")
        .agg(
            F.min("first").alias("first_order_at"),
            F.max("last").alias("last_order_at"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("restaurant_id").alias("restaurants"),
            F.sum("subtotal").alias("total_spend"),
        )
    )


def repeat_customers_per_restaurant(lines: DataFrame) -> DataFrame:
    """Customers of each restaurant and how many of them placed two or more
    distinct orders there. Orders are counted per (restaurant, customer) first,
    so a busy restaurant is spread over tasks by customer."""
    per_customer = (
        lines.where(F.col("restaurant_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("restaurant_id", "customer_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return (
        per_customer.groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("orders") >= 2, F.lit(1))).alias("repeat_customers"),
        )
        .withColumn("repeat_share", F.col("repeat_customers").cast("double") / F.col("customers").cast("double"))
    )


def new_customers_by_day(lines: DataFrame) -> DataFrame:
    """Customers whose first order time falls on each UTC date."""
    firsts = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_timestamp").alias("first_at"))
    )
    return firsts.groupBy(utc_date(F.col("first_at")).alias("first_date")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def monthly_customer_retention(lines: DataFrame) -> DataFrame:
    """Customers active in each month after the month of their first order.

    Activity is reduced to distinct (customer, month) pairs first, so the
    per-customer window that finds the cohort month holds at most one row per
    month of activity. Every customer is active in their cohort month, so the
    cohort size is the month-0 count."""
    activity = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .select("customer_id", utc_month_start(F.col("order_timestamp")).alias("month"))
        .distinct()
    )
    cohorts = activity.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    active = cohorts.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers").cast("double") / size.cast("double")).alias("retention"),
    )


# Reference point for recency: the end of the order period.
SEGMENT_REFERENCE_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def segment_features(recency: DataFrame, reference_time: dt.datetime = SEGMENT_REFERENCE_TIME) -> DataFrame:
    """Raw behaviour features of customers with a known last order time:
    log order count, log spend (null or negative spend as 0), and days since
    the last order."""
    ref_micros = int(reference_time.timestamp() * 1_000_000)
    return recency.where(F.col("last_order_at").isNotNull()).select(
        "customer_id",
        F.log1p(F.col("total_orders").cast("double")).alias("f1"),
        F.log1p(F.greatest(F.coalesce(F.col("total_spend"), F.lit(0.0)), F.lit(0.0))).alias("f2"),
        ((F.lit(ref_micros) - F.unix_micros("last_order_at")) / F.lit(86_400_000_000.0)).alias("f3"),
    )


# Reference SQL (DuckDB), each the final SELECT after the silver CTE.
CUSTOMER_RECENCY_SQL = """
SELECT customer_id, min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT restaurant_id) AS restaurants,
       sum(subtotal) AS total_spend
FROM silver WHERE customer_id IS NOT NULL GROUP BY 1"""

REPEAT_CUSTOMERS_PER_RESTAURANT_SQL = """
, pc AS (
    SELECT restaurant_id, customer_id, count(DISTINCT order_id) AS n FROM silver
    WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT restaurant_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_share
FROM pc GROUP BY 1"""

NEW_CUSTOMERS_BY_DAY_SQL = """
, firsts AS (
    SELECT customer_id, min(order_timestamp) AS f FROM silver
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1
)
SELECT CAST(timezone('UTC', f) AS DATE) AS first_date, count(*) AS new_customers FROM firsts GROUP BY 1"""

MONTHLY_CUSTOMER_RETENTION_SQL = """
, act AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', order_timestamp)) AS DATE) AS m
    FROM silver WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), coh AS (SELECT customer_id, min(m) AS c FROM act GROUP BY 1),
cells AS (
    SELECT coh.c AS cohort_month, CAST(datediff('month', coh.c, act.m) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM act JOIN coh USING (customer_id) GROUP BY 1, 2
), sizes AS (SELECT c AS cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT cells.cohort_month, months_since, cohort_size, active_customers,
       active_customers / cohort_size AS retention
FROM cells JOIN sizes USING (cohort_month)"""
