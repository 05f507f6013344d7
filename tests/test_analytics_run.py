"""The end-to-end run: table sizes, reruns and failures."""

import os

import pytest

from tavola.plans.analytics_run import OrderAnalytics, RunStepError
from tavola.sources.inputs import Inputs
from tavola.sources.store import TableStore
from tavola.sources.topic import KafkaTopic
from tests.fixtures import write_tables


def test_run_twice_changes_nothing(spark, scratch):
    src = write_tables(spark, os.path.join(scratch, "in"))
    run = OrderAnalytics(spark, Inputs(spark, src), TableStore(spark, os.path.join(scratch, "store")))
    first = {r.table_name: r.total_rows for r in run.run().collect()}
    assert first == {
        "orders_raw": 8,
        "orders_silver": 7,
        "orders_enriched": 7,
        "revenue_by_restaurant": 2,
        "orders_by_hour": 3,
        "customer_order_patterns": 3,
        "reviews_with_sentiment": 0,
    }
    assert {r.table_name: r.total_rows for r in run.run().collect()} == first


def test_missing_secret_fails_before_any_step(spark, scratch):
    # A made-up broker address; no connection is ever attempted.
    topic = KafkaTopic("broker.example:9093", "orders", secret=None)
    run = OrderAnalytics(spark, Inputs(spark, scratch), TableStore(spark, os.path.join(scratch, "store")), topic=topic)
    with pytest.raises(ValueError):
        run.run()
    assert not os.path.exists(os.path.join(scratch, "store"))


def test_failed_step_stops_the_run(spark, scratch):
    # An input folder without dimension tables: ingestion finds no records, and
    # enrichment fails for want of the customer table.
    store = TableStore(spark, os.path.join(scratch, "store"))
    run = OrderAnalytics(spark, Inputs(spark, os.path.join(scratch, "missing")), store)
    with pytest.raises(RunStepError) as err:
        run.run()
    assert err.value.step == "orders_enriched"
    assert not os.path.exists(store.location("revenue_by_restaurant"))
