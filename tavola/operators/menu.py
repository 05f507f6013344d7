"""Menu analytics: best sellers, categories, vegetarian share, spice levels,
unsold items, basket sizes and items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.payload import non_null_quantity_sum
from tavola.functions.text import label_key
from tavola.functions.time import utc_week_start
from tavola.operators.silver import gives_lines
from tavola.session import ensure_checkpoint_dir


def _units() -> F.Column:
    return F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("units")


def item_popularity(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling items of each restaurant by units (then lines
    descending, then item id), with lines and distinct orders.

    Lines are first combined per (restaurant, item), so each ranking window
    holds one row per menu item of a restaurant, however busy it is."""
    per_item = (
        lines.where(F.col("restaurant_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("restaurant_id", "item_id")
        .agg(_units(), F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("distinct_orders"))
    )
    w = Window.partitionBy("restaurant_id").orderBy(F.col("units").desc(), F.col("lines").desc(), F.col("item_id"))
    return (
        per_item.withColumn("item_rank", F.row_number().over(w))
        .where(F.col("item_rank") <= k)
        .select("restaurant_id", "item_rank", "item_id", "units", "lines", "distinct_orders")
    )


def category_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units, distinct orders and revenue per item category, compared
    trimmed and case-insensitively."""
    return lines.groupBy(label_key(F.col("item_category")).alias("item_category")).agg(
        F.count(F.lit(1)).alias("lines"),
        _units(),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("subtotal").alias("total_revenue"),
    )


def vegetarian_share_by_restaurant(enriched: DataFrame) -> DataFrame:
    """Share of a restaurant's enriched lines that are vegetarian, among the
    lines whose vegetarian flag is known."""
    veg = F.col("is_vegetarian")
    counts = enriched.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(veg, F.lit(1))).alias("vegetarian_lines"),
        F.count(F.when(veg.isNull(), F.lit(1))).alias("unknown_lines"),
    )
    known = F.col("lines") - F.col("unknown_lines")
    return counts.withColumn(
        "vegetarian_share",
        F.when(known > 0, F.col("vegetarian_lines").cast("double") / known.cast("double")),
    )


def spice_level_mix(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("spice_level").agg(
        F.count(F.lit(1)).alias("lines"),
        _units(),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("subtotal").alias("total_revenue"),
    )


def unsold_menu_items(menu_items: DataFrame, lines: DataFrame) -> DataFrame:
    """Menu keys that no order line names, with their menu row count and the
    restaurant's line count.

    Menu rows and lines are tagged, unioned and grouped once by (restaurant,
    item); a restaurant's line count is then a window sum over its keys, which
    number at most its menu items plus item ids seen on its lines."""
    keys = ["restaurant_id", "item_id"]
    tagged = menu_items.select(*keys, F.lit(1).alias("m"), F.lit(0).alias("l")).unionByName(
        lines.select(*keys, F.lit(0).alias("m"), F.lit(1).alias("l"))
    )
    per_key = tagged.groupBy(*keys).agg(
        F.sum("m").cast("bigint").alias("menu_rows"), F.sum("l").cast("bigint").alias("key_lines")
    )
    with_totals = per_key.withColumn(
        "restaurant_lines", F.sum("key_lines").over(Window.partitionBy("restaurant_id")).cast("bigint")
    )
    return with_totals.where((F.col("menu_rows") > 0) & (F.col("key_lines") == 0)).select(
        *keys, "menu_rows", "restaurant_lines"
    )


def basket_size_distribution(parsed: DataFrame) -> DataFrame:
    """Messages and units per number of lines a message gives (re-deliveries
    count once per delivery). Computed from the items arrays, with no explode."""
    return (
        parsed.where(gives_lines())
        .select(F.size("items").alias("basket_size"), non_null_quantity_sum(F.col("items")).alias("units"))
        .groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("units").alias("units"))
    )


def item_pairs_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of a restaurant's items (item_a < item_b) that appear together in
    at least ``min_orders`` distinct orders, with each item's order count.

    An order's item set is its distinct items over all deliveries. A pair can
    only reach ``min_orders`` if both items do, so items below it are pruned
    before the baskets are joined with themselves on (restaurant, order); the
    pairs formed are those inside single baskets only.
    """
    keys = ["restaurant_id", "order_id", "item_id"]
    ensure_checkpoint_dir(lines.sparkSession)
    # The baskets feed four branches below; checkpointing them once keeps the
    # lines (and the parse behind them) from being computed once per branch.
    baskets = (
        lines.where(F.col("order_id").isNotNull() & F.col("restaurant_id").isNotNull() & F.col("item_id").isNotNull())
        .select(*keys)
        .distinct()
        .checkpoint()
    )
    item_orders = baskets.groupBy("restaurant_id", "item_id").agg(F.count(F.lit(1)).alias("orders_with"))
    frequent = item_orders.where(F.col("orders_with") >= min_orders)
    kept = baskets.join(frequent.select("restaurant_id", "item_id"), ["restaurant_id", "item_id"], "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = (
        a.join(
            b,
            (F.col("a.restaurant_id") == F.col("b.restaurant_id"))
            & (F.col("a.order_id") == F.col("b.order_id"))
            & (F.col("a.item_id") < F.col("b.item_id")),
        )
        .groupBy(F.col("a.restaurant_id").alias("restaurant_id"), F.col("a.item_id").alias("item_a"), F.col("b.item_id").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    with_a = frequent.select("restaurant_id", F.col("item_id").alias("item_a"), F.col("orders_with").alias("orders_with_a"))
    with_b = frequent.select("restaurant_id", F.col("item_id").alias("item_b"), F.col("orders_with").alias("orders_with_b"))
    return (
        pairs.join(with_a, ["restaurant_id", "item_a"])
        .join(with_b, ["restaurant_id", "item_b"])
        .select("restaurant_id", "item_a", "item_b", "orders_together", "orders_with_a", "orders_with_b")
    )


# Reference SQL (DuckDB), each the final SELECT after the silver and enriched CTEs.
ITEM_POPULARITY_SQL = """
, per_item AS (
    SELECT restaurant_id, item_id, coalesce(sum(quantity), 0) AS units, count(*) AS lines,
           count(DISTINCT order_id) AS distinct_orders
    FROM silver WHERE restaurant_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2
)
SELECT restaurant_id, CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY units DESC, lines DESC, item_id)
       AS INTEGER) AS item_rank, item_id, units, lines, distinct_orders
FROM per_item QUALIFY item_rank <= 5"""

CATEGORY_REVENUE_SQL = """
SELECT lower(trim(item_category, ' \t\n\r')) AS item_category, count(*) AS lines,
       coalesce(sum(quantity), 0) AS units, count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue
FROM silver GROUP BY 1"""

VEGETARIAN_SHARE_BY_RESTAURANT_SQL = """
SELECT restaurant_id, count(*) AS lines, count(*) FILTER (WHERE is_vegetarian) AS vegetarian_lines,
       count(*) FILTER (WHERE is_vegetarian IS NULL) AS unknown_lines,
       CASE WHEN count(*) - count(*) FILTER (WHERE is_vegetarian IS NULL) > 0
            THEN count(*) FILTER (WHERE is_vegetarian) / (count(*) - count(*) FILTER (WHERE is_vegetarian IS NULL))
       END AS vegetarian_share
FROM enriched GROUP BY 1"""

SPICE_LEVEL_MIX_SQL = """
SELECT spice_level, count(*) AS lines, coalesce(sum(quantity), 0) AS units,
       count(DISTINCT order_id) AS total_orders, sum(subtotal) AS total_revenue
FROM enriched GROUP BY 1"""

UNSOLD_MENU_ITEMS_SQL = """
, menu_keys AS (SELECT restaurant_id, item_id, count(*) AS menu_rows FROM dim_menu_items GROUP BY 1, 2),
rl AS (SELECT restaurant_id, count(*) AS n FROM silver GROUP BY 1)
SELECT m.restaurant_id, m.item_id, m.menu_rows, coalesce(rl.n, 0) AS restaurant_lines
FROM menu_keys m LEFT JOIN rl ON m.restaurant_id = rl.restaurant_id
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.restaurant_id = m.restaurant_id AND s.item_id = m.item_id)"""

BASKET_SIZE_DISTRIBUTION_SQL = """
, per_message AS (
    SELECT "partition", "offset", count(*) AS basket_size, coalesce(sum(quantity), 0) AS units
    FROM silver GROUP BY 1, 2
)
SELECT CAST(basket_size AS INTEGER) AS basket_size, count(*) AS messages, sum(units) AS units
FROM per_message GROUP BY 1"""

ITEM_PAIRS_TOGETHER_SQL = """
, baskets AS (
    SELECT DISTINCT restaurant_id, order_id, item_id FROM silver
    WHERE order_id IS NOT NULL AND restaurant_id IS NOT NULL AND item_id IS NOT NULL
), item_orders AS (SELECT restaurant_id, item_id, count(*) AS n FROM baskets GROUP BY 1, 2)
SELECT a.restaurant_id, a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together,
       any_value(ia.n) AS orders_with_a, any_value(ib.n) AS orders_with_b
FROM baskets a JOIN baskets b ON a.restaurant_id = b.restaurant_id AND a.order_id = b.order_id AND a.item_id < b.item_id
JOIN item_orders ia ON ia.restaurant_id = a.restaurant_id AND ia.item_id = a.item_id
JOIN item_orders ib ON ib.restaurant_id = b.restaurant_id AND ib.item_id = b.item_id
GROUP BY 1, 2, 3 HAVING count(*) >= 3"""


def item_revenue_trend(lines: DataFrame) -> DataFrame:
    """Weekly lines, units, distinct orders and revenue per (restaurant, item),
    weeks starting on Monday (UTC), to spot rising and falling dishes."""
    timed = lines.where(
        F.col("restaurant_id").isNotNull() & F.col("item_id").isNotNull() & F.col("order_timestamp").isNotNull()
    )
    return timed.groupBy("restaurant_id", "item_id", utc_week_start(F.col("order_timestamp")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        _units(),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("subtotal").alias("total_revenue"),
    )


ITEM_REVENUE_TREND_SQL = """
SELECT restaurant_id, item_id, CAST(date_trunc('week', timezone('UTC', order_timestamp)) AS DATE) AS week_start,
       count(*) AS lines, coalesce(sum(quantity), 0) AS units, count(DISTINCT order_id) AS total_orders,
       sum(subtotal) AS total_revenue
FROM silver WHERE restaurant_id IS NOT NULL AND item_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY 1, 2, 3"""
