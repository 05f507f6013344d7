"""Left outer joins of silver order lines with the three dimensions.

A line matches a dimension row when the keys are equal exactly; a null key
matches nothing. Unmatched lines are kept once with null attributes and a line
matching k rows appears k times. No join hint is given: Spark broadcasts a
dimension only when its measured size is under the broadcast threshold
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by adaptive
execution) and otherwise shuffles both sides, where adaptive skew handling
splits a hot restaurant or customer across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators.silver import SILVER_LINES_SQL
from tavola.schemas import ENRICHED_COLUMNS

LINE_KEY_COLUMNS = ["order_id", "restaurant_id", "customer_id", "item_id", "subtotal", "offset"]


def customer_attributes(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("city").alias("customer_city"),
    )


def restaurant_attributes(restaurants: DataFrame) -> DataFrame:
    return restaurants.select(
        "restaurant_id",
        F.col("name").alias("restaurant_name"),
        F.col("city").alias("restaurant_city"),
        "country",
    )


def menu_attributes(menu_items: DataFrame) -> DataFrame:
    return menu_items.select("restaurant_id", "item_id", "is_vegetarian", "spice_level")


def add_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    return lines.join(customer_attributes(customers), "customer_id", "left")


def add_restaurants(lines: DataFrame, restaurants: DataFrame) -> DataFrame:
    return lines.join(restaurant_attributes(restaurants), "restaurant_id", "left")


def add_menu_items(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    return lines.join(menu_attributes(menu_items), ["restaurant_id", "item_id"], "left")


def enrich_lines(
    lines: DataFrame, customers: DataFrame, restaurants: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """The 23 enriched columns: join keys first, then the other silver columns,
    then customer, restaurant and menu attributes."""
    joined = add_menu_items(add_restaurants(add_customers(lines, customers), restaurants), menu_items)
    return joined.select(*ENRICHED_COLUMNS)


def enrich_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    return add_customers(lines, customers).select(
        *LINE_KEY_COLUMNS, "customer_name", "customer_city"
    )


def enrich_restaurants(lines: DataFrame, restaurants: DataFrame) -> DataFrame:
    return add_restaurants(lines, restaurants).select(
        *LINE_KEY_COLUMNS, "restaurant_name", "restaurant_city", "country"
    )


def enrich_menu_items(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    return add_menu_items(lines, menu_items).select(*LINE_KEY_COLUMNS, "is_vegetarian", "spice_level")


# Reference SQL (DuckDB) for the enriched lines, following the silver lines CTE.
ENRICHED_LINES_SQL = """,
enriched AS (
    SELECT s.restaurant_id, s.item_id, s.customer_id, s.order_id, s.order_timestamp, s.order_type,
           s.item_name, s.item_category, s.quantity, s.unit_price, s.subtotal, s.total_amount,
           s.payment_method, s.order_status, s.created_at, s."offset",
           c.name AS customer_name, c.city AS customer_city,
           r.name AS restaurant_name, r.city AS restaurant_city, r.country,
           m.is_vegetarian, m.spice_level
    FROM silver s
    LEFT JOIN dim_customers c ON s.customer_id = c.customer_id
    LEFT JOIN dim_restaurants r ON s.restaurant_id = r.restaurant_id
    LEFT JOIN dim_menu_items m ON s.restaurant_id = m.restaurant_id AND s.item_id = m.item_id
)"""

ENRICH_CUSTOMERS_SQL = """
SELECT s.order_id, s.restaurant_id, s.customer_id, s.item_id, s.subtotal, s."offset",
       c.name AS customer_name, c.city AS customer_city
FROM silver s LEFT JOIN dim_customers c ON s.customer_id = c.customer_id"""

ENRICH_RESTAURANTS_SQL = """
SELECT s.order_id, s.restaurant_id, s.customer_id, s.item_id, s.subtotal, s."offset",
       r.name AS restaurant_name, r.city AS restaurant_city, r.country
FROM silver s LEFT JOIN dim_restaurants r ON s.restaurant_id = r.restaurant_id"""

ENRICH_MENU_ITEMS_SQL = """
SELECT s.order_id, s.restaurant_id, s.customer_id, s.item_id, s.subtotal, s."offset", m.is_vegetarian, m.spice_level
FROM silver s LEFT JOIN dim_menu_items m ON s.restaurant_id = m.restaurant_id AND s.item_id = m.item_id"""


def reference_query(final_select: str) -> str:
    """A complete DuckDB reference query: the parsed-orders, silver and enriched
    CTEs over the input views, then ``final_select`` (which may begin with more
    CTEs, introduced by a comma)."""
    return "WITH " + SILVER_LINES_SQL + ENRICHED_LINES_SQL + final_select

ORDERS_ENRICHED_SQL = """
SELECT * FROM enriched"""
