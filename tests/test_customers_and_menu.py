"""Customer matching, changes between months, the menu catalogue and item sets, against
plain Python over the whole tables."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tavola.operators import catalogue, matching
from tavola.plans import jobs
from tavola.schemas import DIM_CUSTOMERS_SCHEMA
from tests.conftest import data_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_same_person_customers(spark):
    # Invented names.
    names = ["Ana Li", "ana  li ", "Ana Lé", "Anna Lie", "A", "b", "", None, "Jo", "Joana Marques", "oana Marquess", "Joana M.", "Maria Silva", "Marai Silva", "Silva Maria"]
    rows = [(f"c{k:02}", name, city) for k, name in enumerate(names) for city in ("Porto", " PORTO")] + [("c00", "Jo", "Faro"), ("x", "Jo", "Faro"), ("y", "Jo", None)]
    plain = lambda x: " ".join(x.lower().split())
    want = {}
    for a, name, city in rows:
        for b, other, place in rows:
            if a < b and name and other and city and place and plain(city) == plain(place):
                n = edits(plain(name), plain(other))
                if n <= 2:
                    want[a, b] = min(n, want.get((a, b), n))
    got = matching.same_person_customers(spark.createDataFrame(rows, DIM_CUSTOMERS_SCHEMA)).collect()
    assert {(r.customer_a, r.customer_b): r.name_edits for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("sample", [matching.SAMPLE, 300])
def test_customers_gained_and_lost(spark, sample):
    lines = jobs.orders_silver(spark, data_dir("sf0.1")).cache()
    months = defaultdict(set)
    for r in lines.where("customer_id is not null").select("customer_id", F.trunc("order_timestamp", "month").alias("m")).distinct().collect():
        if r.m:
            months[r.m].add(r.customer_id)
    got = matching.customers_gained_and_lost(matching.customers_by_day(lines, sample), F.trunc("day", "month")).collect()
    assert {(r.from_month, r.to_month) for r in got} == set(combinations(sorted(months), 2))
    for r in got:
        a, b = months[r.from_month], months[r.to_month]
        off = [abs(r.gained - len(b - a)), abs(r.lost - len(a - b)), abs(r.kept - len(a & b))]
        assert max(off) <= (0 if sample == matching.SAMPLE else 0.05 * len(a | b))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_menu_catalogue(spark, scale):
    lines = [r for r in jobs.orders_silver(spark, data_dir(scale)).collect() if r.restaurant_id is not None and r.item_id is not None]
    menu = spark.read.parquet(f"{data_dir(scale)}/dim_menu_items.parquet").collect()
    sold, listed = defaultdict(list), defaultdict(list)
    for r in lines:
        sold[r.restaurant_id, r.item_id].append(r)
    for r in menu:
        listed[r.restaurant_id, r.item_id].append(r)

    def usual(texts):
        counts = Counter(x.strip(" \t\r\n\f\v") for x in texts if x is not None)
        counts.pop("", None)
        return max(counts, key=lambda x: (counts[x], x.encode()), default=None)

    def agreed(values):
        found = {x for x in values if x is not None}
        return found.pop() if len(found) == 1 else None

    want = {}
    for key in sold.keys() | listed.keys():
        own, rows = sold[key], listed[key]
        priced = max(((r.order_timestamp, r.unit_price) for r in own if r.order_timestamp and r.unit_price is not None), default=(None, None))
        times = [r.order_timestamp for r in own if r.order_timestamp]
        want[key] = (
            usual(r.item_name for r in own), usual(r.item_category for r in own), priced[1], max(times, default=None),
            bool(rows), agreed(r.is_vegetarian for r in rows), agreed(r.spice_level for r in rows),
        )
    got = jobs.menu_catalogue(spark, data_dir(scale)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_item_sets_together(spark):
    lines = jobs.orders_silver(spark, data_dir("sf0.01")).cache()
    baskets = defaultdict(set)
    for r in lines.where("restaurant_id is not null and item_id is not null and order_id != ''").select("restaurant_id", "order_id", "item_id").collect():
        baskets[r.restaurant_id, r.order_id].add(r.item_id)
    orders, single, sets = Counter(), Counter(), Counter()
    for (restaurant, _), items in baskets.items():
        orders[restaurant] += 1
        single.update((restaurant, x) for x in items)
        sets.update((restaurant, found) for n in range(3, len(items) + 1) for found in combinations(sorted(items), n))
    want = {key: n for key, n in sets.items() if n >= 3}
    got = {(r.restaurant_id, tuple(r["items"].split(","))): r for r in catalogue.item_sets_together(lines).collect()}
    assert want and {key: r.orders_together for key, r in got.items()} == want
    for (restaurant, items), r in got.items():
        chance = 1.0
        for x in items:
            chance *= single[restaurant, x] / orders[restaurant]
        assert r.item_count == len(items) and r.restaurant_orders == orders[restaurant]
        assert r.lift == pytest.approx(r.orders_together / orders[restaurant] / chance)
    assert catalogue.item_sets_together(lines.limit(0)).count() == 0


def test_item_sets_of_many_restaurants_stay_off_the_driver(spark):
    # Made-up orders: each restaurant sold the same three dishes together three times.
    lines = spark.range(90_000).select(
        F.format_string("R%05d", F.col("id") % 10_000).alias("restaurant_id"),
        F.format_string("O%05d", F.col("id") % 30_000).alias("order_id"),
        F.format_string("M%d", F.floor(F.col("id") / 30_000)).alias("item_id"),
    )
    conf, threshold = spark.sparkContext._jsc.sc().conf(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf.set("spark.driver.maxResultSize", "1m")
    try:
        sets = catalogue.item_sets_together(lines)
        got = sets.groupBy("items", "item_count", "orders_together", "restaurant_orders", "lift").count().collect()
    finally:
        conf.remove("spark.driver.maxResultSize")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [tuple(r) for r in got] == [("M0,M1,M2", 3, 3, 3, 1.0, 10_000)]
