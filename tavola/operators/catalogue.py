"""The menu as orders show it, and sets of dishes that guests order together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.text import is_blank, trim_space
from tavola.session import ensure_checkpoint_dir

ITEM = ["restaurant_id", "item_id"]


def menu_catalogue(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Every item that was sold or stands in the menu dimension: its usual name and category,
    latest price and last sale, and what the dimension says without contradicting itself."""
    ensure_checkpoint_dir(lines.sparkSession)
    text = lambda name: F.when(~is_blank(F.col(name)), trim_space(F.col(name))).alias(name)
    priced = F.when(F.col("unit_price").isNotNull() & F.col("order_timestamp").isNotNull(), F.struct("order_timestamp", "unit_price"))
    sold = lines.where(F.col("restaurant_id").isNotNull() & F.col("item_id").isNotNull())
    # One row for each spelling of an item, from which all else is read.
    spelled = (
        sold.select(*ITEM, text("item_name"), text("item_category"), "order_timestamp", priced.alias("priced"))
        .groupBy(*ITEM, "item_name", "item_category")
        .agg(F.count(F.lit(1)).alias("n"), F.max("priced").alias("priced"), F.max("order_timestamp").alias("last_sold_at"))
        .checkpoint()
    )
    items = spelled.groupBy(*ITEM).agg(F.max("priced.order_timestamp").alias("priced_at"), F.max("priced").alias("priced"), F.max("last_sold_at").alias("last_sold_at"))
    for name in ("item_name", "item_category"):
        usual = spelled.where(F.col(name).isNotNull()).groupBy(*ITEM, name).agg(F.sum("n").alias("n")).groupBy(*ITEM).agg(F.max(F.struct("n", name)).alias("usual"))
        items = items.join(usual.select(*ITEM, F.col(f"usual.{name}").alias(name)), ITEM, "left")
    agreed = lambda name: F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
    menu = menu_items.groupBy(*ITEM).agg(F.lit(True).alias("in_menu"), agreed("is_vegetarian"), agreed("spice_level"))
    return items.join(menu, ITEM, "full").select(
        *ITEM, "item_name", "item_category", F.col("priced.unit_price").alias("unit_price"), "last_sold_at",
        F.coalesce("in_menu", F.lit(False)).alias("in_menu"), "is_vegetarian", "spice_level",
    )


def item_sets_together(lines: DataFrame, least_orders: int = 3, least_items: int = 3) -> DataFrame:
    """Sets of ``least_items`` or more dishes that ``least_orders`` orders of a restaurant hold,
    with their lift.

    Sets grow by one item at a time, and only those that enough orders hold grow on (Apriori;
    Agrawal and Srikant, 1994). Every step is a shuffle by restaurant and set, so neither the
    number of restaurants nor a busy one decides how much a task has to hold."""
    ensure_checkpoint_dir(lines.sparkSession)
    known = lines.where(F.col("restaurant_id").isNotNull() & F.col("item_id").isNotNull() & (F.col("order_id") != ""))
    baskets = known.groupBy("restaurant_id", "order_id").agg(F.array_sort(F.collect_set("item_id")).alias("later"))
    # Orders of the same items are one row with their number.
    baskets = baskets.groupBy("restaurant_id", "later").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    orders = baskets.groupBy("restaurant_id").agg(F.sum("n").alias("restaurant_orders"))
    single = baskets.select("restaurant_id", F.explode("later").alias("item"), "n").groupBy("restaurant_id", "item").agg(F.sum("n").alias("item_orders"))
    key = ["restaurant_id", "items"]
    # A set, and the items behind its last one in an order that holds it.
    held, found = baskets.select("restaurant_id", F.array().cast("array<string>").alias("items"), "later", "n"), []
    while True:
        grown = held.select("*", F.posexplode("later").alias("at", "item")).select(
            "restaurant_id", F.concat("items", F.array("item")).alias("items"), F.expr("slice(later, at + 2, size(later))").alias("later"), "n"
        )
        # What can't reach the least size any more counts for no set in the result.
        grown = grown.where(F.size("items") + F.size("later") >= least_items)
        sets = grown.groupBy(*key).agg(F.sum("n").alias("freq")).where(F.col("freq") >= least_orders).checkpoint()
        found.append(sets)
        if sets.isEmpty():
            break
        held = grown.where(F.size("later") > 0).join(sets.select(*key), key, "left_semi").checkpoint()
    sets = reduce(DataFrame.unionByName, found).where(F.size("items") >= least_items).join(orders, "restaurant_id")
    shares = sets.select("*", F.explode("items").alias("item")).join(single, ["restaurant_id", "item"])
    chance = F.product(F.col("item_orders") / F.col("restaurant_orders"))
    return shares.groupBy("restaurant_id", "items", "freq", "restaurant_orders").agg(chance.alias("chance")).select(
        "restaurant_id", F.array_join("items", ",").alias("items"), F.size("items").alias("item_count"), F.col("freq").alias("orders_together"),
        "restaurant_orders", (F.col("freq") / F.col("restaurant_orders") / F.col("chance")).alias("lift"),
    )
