"""Order analytics over silver or enriched lines: geography, time of day,
days, restaurants and order attributes.

Revenue is always the sum of line subtotals as sent (never total_amount, which
repeats on every line, nor price x quantity); null subtotals are skipped and a
group with only nulls has null revenue. Every order status counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.text import label_key
from tavola.functions.time import utc_date, utc_hour, utc_weekday
from tavola.operators.ranking import global_rank, money_order
from tavola.session import ensure_checkpoint_dir


def _orders_and_revenue():
    return [F.count_distinct("order_id").alias("total_orders"), F.sum("subtotal").alias("total_revenue")]


def _revenue_by_place(enriched: DataFrame, places: list[str], counted: str, name: str) -> DataFrame:
    """Orders, revenue and distinct values of ``counted`` per place, compared trimmed and
    case-insensitively. Two distinct counts multiply the rows, so the lines become one
    row for each order first."""
    per_order = enriched.groupBy(*[label_key(F.col(x)).alias(x) for x in places], counted, "order_id").agg(
        F.sum("subtotal").alias("subtotal")
    )
    return per_order.groupBy(*places).agg(F.count_distinct(counted).alias(name), *_orders_and_revenue())


def revenue_by_city(enriched: DataFrame) -> DataFrame:
    """Distinct orders, restaurants and revenue per (country, restaurant city)."""
    return _revenue_by_place(enriched, ["country", "restaurant_city"], "restaurant_id", "restaurants")


def revenue_by_country(enriched: DataFrame) -> DataFrame:
    return _revenue_by_place(enriched, ["country"], "customer_id", "customers")


def customer_city_revenue(enriched: DataFrame) -> DataFrame:
    """Distinct customers, orders and revenue by the city customers live in."""
    return _revenue_by_place(enriched, ["customer_city"], "customer_id", "customers")


def orders_by_hour_per_restaurant(lines: DataFrame) -> DataFrame:
    return lines.groupBy("restaurant_id", utc_hour(F.col("order_timestamp")).alias("order_hour")).agg(
        *_orders_and_revenue()
    )


def orders_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """The weekly demand grid: weekday 1 = Monday .. 7 = Sunday by UTC hour."""
    ts = F.col("order_timestamp")
    return lines.groupBy(utc_weekday(ts).alias("weekday"), utc_hour(ts).alias("order_hour")).agg(*_orders_and_revenue())


def daily_revenue_by_restaurant(lines: DataFrame) -> DataFrame:
    return lines.groupBy("restaurant_id", utc_date(F.col("order_timestamp")).alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), *_orders_and_revenue()
    )


def peak_hour_per_restaurant(lines: DataFrame) -> DataFrame:
    """Each restaurant's busiest UTC hour by distinct orders (smallest hour on
    ties), its order count, and the restaurant's distinct orders overall."""
    # Both results come from one set of distinct (restaurant, hour, order), so
    # the lines are read once and its shuffle is reused.
    visits = (
        lines.where(F.col("restaurant_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .select("restaurant_id", utc_hour(F.col("order_timestamp")).alias("order_hour"), "order_id")
        .distinct()
    )
    hourly = visits.groupBy("restaurant_id", "order_hour").agg(F.count(F.lit(1)).alias("orders"))
    peak = hourly.groupBy("restaurant_id").agg(
        F.max(F.struct(F.col("orders"), (-F.col("order_hour")).alias("neg_hour"))).alias("p")
    )
    totals = visits.groupBy("restaurant_id").agg(F.count_distinct("order_id").alias("total_orders"))
    return peak.join(totals, "restaurant_id").select(
        "restaurant_id",
        (-F.col("p.neg_hour")).cast("int").alias("peak_hour"),
        F.col("p.orders").alias("peak_orders"),
        "total_orders",
    )


def restaurant_revenue_share(lines: DataFrame) -> DataFrame:
    """Each restaurant's revenue, share of all revenue, rank by revenue
    (descending, then id) and cumulative share down that order."""
    ensure_checkpoint_dir(lines.sparkSession)
    revenue = (
        lines.where(F.col("restaurant_id").isNotNull() & F.col("subtotal").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.sum("subtotal").alias("revenue"))
        .checkpoint()
    )
    # One number: the revenue of all restaurants together.
    total = revenue.agg(F.sum("revenue")).first()[0]
    shared = revenue.select(
        "restaurant_id", "revenue", F.try_divide(F.col("revenue"), F.lit(total).cast("double")).alias("share")
    )
    ranked = global_rank(
        shared,
        [money_order(F.col("revenue")).desc(), F.col("restaurant_id").asc()],
        "revenue_rank",
        running_sum=("share", "cumulative_share"),
    )
    return ranked.select("restaurant_id", "revenue", "share", "revenue_rank", "cumulative_share")


ORDER_ATTRIBUTES = ["order_type", "payment_method", "order_status"]


def revenue_by_order_attributes(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and revenue per value of each order attribute.

    Each line is expanded into one row per attribute and everything is grouped
    once, so the lines are read and shuffled once rather than three times."""
    stacked = lines.select(
        "order_id",
        "subtotal",
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ORDER_ATTRIBUTES])
        ).alias("a"),
    )
    return stacked.groupBy(F.col("a.attribute").alias("attribute"), F.col("a.value").alias("value")).agg(
        F.count(F.lit(1)).alias("lines"), *_orders_and_revenue()
    )


def restaurant_scorecard(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders and revenue from the lines beside review count and mean rating,
    for every restaurant found on either side."""
    sales = (
        lines.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(*_orders_and_revenue())
    )
    rated = (
        reviews.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
    )
    return sales.join(rated, "restaurant_id", "full").select(
        "restaurant_id",
        F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")).alias("total_orders"),
        "total_revenue",
        F.coalesce(F.col("reviews"), F.lit(0).cast("bigint")).alias("reviews"),
        "avg_rating",
    )


# Reference SQL (DuckDB), each the final SELECT after the silver and enriched CTEs.
REVENUE_BY_CITY_SQL = """
SELECT lower(trim(country, ' \t\n\r')) AS country, lower(trim(restaurant_city, ' \t\n\r')) AS restaurant_city,
       count(DISTINCT restaurant_id) AS restaurants, count(DISTINCT order_id) AS total_orders,
       sum(subtotal) AS total_revenue
FROM enriched GROUP BY 1, 2"""

REVENUE_BY_COUNTRY_SQL = """
SELECT lower(trim(country, ' \t\n\r')) AS country, count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue
FROM enriched GROUP BY 1"""

CUSTOMER_CITY_REVENUE_SQL = """
SELECT lower(trim(customer_city, ' \t\n\r')) AS customer_city, count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue
FROM enriched GROUP BY 1"""

ORDERS_BY_HOUR_PER_RESTAURANT_SQL = """
SELECT restaurant_id, CAST(extract(hour FROM timezone('UTC', order_timestamp)) AS INTEGER) AS order_hour,
       count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue
FROM silver GROUP BY 1, 2"""

ORDERS_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(timezone('UTC', order_timestamp)) AS INTEGER) AS weekday,
       CAST(extract(hour FROM timezone('UTC', order_timestamp)) AS INTEGER) AS order_hour,
       count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue
FROM silver GROUP BY 1, 2"""

DAILY_REVENUE_BY_RESTAURANT_SQL = """
SELECT restaurant_id, CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date, count(*) AS lines,
       count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue
FROM silver GROUP BY 1, 2"""

PEAK_HOUR_PER_RESTAURANT_SQL = """
, hourly AS (
    SELECT restaurant_id, CAST(extract(hour FROM timezone('UTC', order_timestamp)) AS INTEGER) AS h,
           count(DISTINCT order_id) AS n
    FROM silver WHERE restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1, 2
), totals AS (
    SELECT restaurant_id, count(DISTINCT order_id) AS total_orders
    FROM silver WHERE restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1
)
SELECT h.restaurant_id, h.h AS peak_hour, h.n AS peak_orders, t.total_orders
FROM hourly h JOIN totals t USING (restaurant_id)
QUALIFY row_number() OVER (PARTITION BY h.restaurant_id ORDER BY h.n DESC, h.h) = 1"""

RESTAURANT_REVENUE_SHARE_SQL = """
, rev AS (
    SELECT restaurant_id, sum(subtotal) AS revenue FROM silver
    WHERE restaurant_id IS NOT NULL AND subtotal IS NOT NULL GROUP BY 1
), shares AS (
    SELECT restaurant_id, revenue, revenue / sum(revenue) OVER () AS share FROM rev
)
SELECT restaurant_id, revenue, share,
       CAST(row_number() OVER (ORDER BY round(revenue, 6) DESC, restaurant_id) AS INTEGER) AS revenue_rank,
       sum(share) OVER (ORDER BY round(revenue, 6) DESC, restaurant_id ROWS UNBOUNDED PRECEDING) AS cumulative_share
FROM shares"""

REVENUE_BY_ORDER_ATTRIBUTES_SQL = """
SELECT 'order_type' AS attribute, order_type AS value, count(*) AS lines,
       count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue FROM silver GROUP BY 1, 2
UNION ALL
SELECT 'payment_method', payment_method, count(*), count(DISTINCT order_id), sum(subtotal) FROM silver GROUP BY 1, 2
UNION ALL
SELECT 'order_status', order_status, count(*), count(DISTINCT order_id), sum(subtotal) FROM silver GROUP BY 1, 2"""

RESTAURANT_SCORECARD_SQL = """
, sales AS (
    SELECT restaurant_id, count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue
    FROM silver WHERE restaurant_id IS NOT NULL GROUP BY 1
), rated AS (
    SELECT restaurant_id, count(*) AS reviews, avg(rating) AS avg_rating
    FROM reviews WHERE restaurant_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.restaurant_id, r.restaurant_id) AS restaurant_id, coalesce(s.total_orders, 0) AS total_orders,
       s.total_revenue, coalesce(r.reviews, 0) AS reviews, r.avg_rating
FROM sales s FULL OUTER JOIN rated r ON s.restaurant_id = r.restaurant_id"""


def order_status_mix_by_restaurant(lines: DataFrame) -> DataFrame:
    """Distinct orders per restaurant and order status, with each status's share
    of the restaurant's distinct orders, to watch cancellations and refunds.

    Orders are reduced to distinct (restaurant, status, order) first; an order
    whose copies carry different statuses counts under each of them."""
    statuses = (
        lines.where(F.col("restaurant_id").isNotNull()).select("restaurant_id", "order_status", "order_id").distinct()
    )
    per_status = statuses.groupBy("restaurant_id", "order_status").agg(F.count(F.lit(1)).alias("orders"))
    totals = statuses.groupBy("restaurant_id").agg(F.count_distinct("order_id").alias("restaurant_orders"))
    return per_status.join(totals, "restaurant_id").select(
        "restaurant_id",
        "order_status",
        "orders",
        "restaurant_orders",
        (F.col("orders").cast("double") / F.col("restaurant_orders").cast("double")).alias("share"),
    )


ORDER_STATUS_MIX_BY_RESTAURANT_SQL = """
, per_status AS (
    SELECT restaurant_id, order_status, count(DISTINCT order_id) AS orders FROM silver
    WHERE restaurant_id IS NOT NULL GROUP BY 1, 2
), totals AS (
    SELECT restaurant_id, count(DISTINCT order_id) AS restaurant_orders FROM silver
    WHERE restaurant_id IS NOT NULL GROUP BY 1
)
SELECT p.restaurant_id, order_status, orders, restaurant_orders, orders / restaurant_orders AS share
FROM per_status p JOIN totals t USING (restaurant_id)"""
