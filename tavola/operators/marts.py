"""Gold marts over enriched order lines and labelled reviews.

Distinct order counts are exact. With one distinct column per aggregate Spark
first combines rows per (group, order_id) on the map side and shuffles on both
columns, so a restaurant holding a large share of all lines is still spread
over many tasks before the final per-group count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.time import utc_hour
from tavola.operators.ranking import global_rank, money_order

RESTAURANT_GROUP = ["restaurant_id", "restaurant_name", "restaurant_city", "country"]
CUSTOMER_GROUP = ["customer_id", "customer_name", "customer_city"]


def revenue_by_restaurant(enriched: DataFrame) -> DataFrame:
    """Distinct orders, revenue (sum of line subtotals as sent) and mean line
    revenue per restaurant attribute combination; nulls group together."""
    return enriched.groupBy(*RESTAURANT_GROUP).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("subtotal").alias("total_revenue"),
        F.avg("subtotal").alias("avg_item_revenue"),
    )


def orders_by_hour(enriched: DataFrame) -> DataFrame:
    """Distinct orders per UTC hour of day over all dates; a null order time
    forms its own row. Ordered by hour, null first.

    The mart has at most 25 rows, so it is sorted in one task rather than
    through a sampled range-partitioned sort."""
    return (
        enriched.groupBy(utc_hour(F.col("order_timestamp")).alias("order_hour"))
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .coalesce(1)
        .sortWithinPartitions(F.col("order_hour").asc_nulls_first())
    )


def customer_order_patterns(enriched: DataFrame) -> DataFrame:
    """Distinct orders and spend per customer attribute combination.

    The mart grows with the number of customers and readers sort it as they
    need (``by_orders``), so it is stored without a global sort."""
    return enriched.groupBy(*CUSTOMER_GROUP).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("subtotal").alias("total_spend"),
    )


def customer_order() -> list:
    """Most distinct orders first, ties broken by the customer columns
    ascending with nulls first."""
    return [F.col("total_orders").desc()] + [F.col(c).asc_nulls_first() for c in CUSTOMER_GROUP]


def by_orders(patterns: DataFrame) -> DataFrame:
    """Customers with the most distinct orders first: a distributed sort."""
    return patterns.orderBy(*customer_order())


def top_customers(patterns: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with most distinct orders, ties broken by the customer
    columns ascending (nulls first), numbered 1..k as customer_rank. Spark
    keeps the k best rows per task and merges them, never sorting the mart."""
    order = customer_order()
    top = by_orders(patterns).limit(k)
    # The window sees at most k rows, so one task is enough here.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("customer_rank"),
        *CUSTOMER_GROUP,
        "total_orders",
        "total_spend",
    )


def restaurant_revenue_ranking(revenue: DataFrame) -> DataFrame:
    """Every row of the restaurant revenue mart with its 1-based position by
    revenue descending (null last), ties broken by the group columns ascending
    with nulls first."""
    order = [money_order(F.col("total_revenue")).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in RESTAURANT_GROUP]
    ranked = global_rank(revenue, order, "revenue_rank")
    return ranked.select(
        "revenue_rank", *RESTAURANT_GROUP, "total_orders", "total_revenue", "avg_item_revenue"
    )


def sentiment_by_restaurant(labelled: DataFrame) -> DataFrame:
    """Review count (non-null review ids, duplicates included) and mean rating per
    restaurant and sentiment label; reviews are joined to nothing."""
    return (
        labelled.groupBy("restaurant_id", "sentiment")
        .agg(F.count("review_id").alias("review_count"), F.avg("rating").alias("avg_rating"))
        .orderBy(F.col("restaurant_id").asc_nulls_first(), F.col("sentiment").asc_nulls_first())
    )


# Reference SQL (DuckDB) for the marts; each is the final SELECT after the
# silver and enriched CTEs.
REVENUE_BY_RESTAURANT_SQL = """
SELECT restaurant_id, restaurant_name, restaurant_city, country,
       count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue,
       avg(subtotal) AS avg_item_revenue
FROM enriched GROUP BY ALL"""

ORDERS_BY_HOUR_SQL = """
SELECT CAST(extract(hour FROM timezone('UTC', order_timestamp)) AS INTEGER) AS order_hour,
       count(DISTINCT order_id) AS total_orders
FROM enriched GROUP BY 1"""

CUSTOMER_ORDER_PATTERNS_SQL = """
SELECT customer_id, customer_name, customer_city,
       count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_spend
FROM enriched GROUP BY ALL"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, customer_id ASC NULLS FIRST,
           customer_name ASC NULLS FIRST, customer_city ASC NULLS FIRST) AS INTEGER) AS customer_rank,
       customer_id, customer_name, customer_city, total_orders, total_spend
FROM ({CUSTOMER_ORDER_PATTERNS_SQL}) p
QUALIFY customer_rank <= 10"""

RESTAURANT_REVENUE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(total_revenue, 6) DESC NULLS LAST, restaurant_id ASC NULLS FIRST,
           restaurant_name ASC NULLS FIRST, restaurant_city ASC NULLS FIRST, country ASC NULLS FIRST)
           AS INTEGER) AS revenue_rank,
       restaurant_id, restaurant_name, restaurant_city, country, total_orders, total_revenue, avg_item_revenue
FROM ({REVENUE_BY_RESTAURANT_SQL}) r"""
