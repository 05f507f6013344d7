"""Marts kept up to date from new lines equal a full recompute after every run."""

import pytest
from pyspark.sql import functions as F

from tavola.operators import marts
from tavola.operators.enrich import enrich_lines
from tavola.operators.silver import silver_lines
from tavola.plans import jobs
from tavola.sources.inputs import Inputs
from tavola.sources.store import TableStore
from tavola.streaming import incremental_marts
from tests.compare import diff
from tests.conftest import data_dir


def check(store, topic, dims):
    enriched = enrich_lines(silver_lines(topic), *dims).cache()
    for mart in (marts.revenue_by_restaurant, marts.orders_by_hour, marts.customer_order_patterns):
        want = mart(enriched)
        got = store.read(mart.__name__)
        assert got.columns == want.columns
        problem = diff(got.collect(), want.collect())
        assert not problem, problem


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_to_a_full_recompute_after_every_delivery(spark, scratch, scale):
    inputs, store = Inputs(spark, data_dir(scale)), TableStore(spark, f"{scratch}/store")
    topic, arrived = inputs.order_topic(), Inputs(spark, f"{scratch}/in")
    dims = [inputs.customers(), inputs.restaurants(), inputs.menu_items()]
    for k in range(2):
        # The second delivery repeats some of the first, and meets more dimension rows.
        part = topic.where(F.pmod("offset", F.lit(3)) >= k)
        part.write.mode("append").parquet(arrived.path("order_topic"))
        incremental_marts.count_new_lines(arrived.stream("order_topic"), store)
        incremental_marts.refresh_marts(store, *dims)
        check(store, arrived.order_topic(), dims)
        dims = [x.unionByName(x.limit(40)) for x in dims]


def test_a_run_without_news_and_a_repeated_batch_change_nothing(spark, scratch):
    store, source = TableStore(spark, scratch), data_dir("sf0.001")
    first = jobs.order_marts_incremental(spark, source, store).collect()
    again = jobs.order_marts_incremental(spark, source, store).collect()
    assert not diff(first, again)
    money = store.read_parts(incremental_marts.MONEY, "restaurant_id string, customer_id string, item_id string, revenue double, priced_lines long")
    store.put_part(money, incremental_marts.MONEY, 0)
    inputs = Inputs(spark, source)
    incremental_marts.refresh_marts(store, inputs.customers(), inputs.restaurants(), inputs.menu_items())
    assert not diff(incremental_marts.mart_rows(store).collect(), first)


def test_no_messages_yet(spark, scratch):
    inputs, store = Inputs(spark, data_dir("sf0.001")), TableStore(spark, scratch)
    incremental_marts.refresh_marts(store, inputs.customers(), inputs.restaurants(), inputs.menu_items())
    assert incremental_marts.mart_rows(store).count() == 0
