"""Queries whose rows are partly left open, checked against brute force."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tavola.functions.payload import line_revenue
from tavola.functions.time import iso_timestamp
from tavola.operators.silver import gives_lines, parse_records
from tavola.plans import jobs
from tavola.sources.inputs import Inputs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_orders_are_one_delivery_each(spark, scale):
    src = data_dir(scale)
    parsed = parse_records(Inputs(spark, src).order_topic())
    candidates = parsed.where(gives_lines() & (F.col("order_id") != "")).select(
        "order_id",
        iso_timestamp(F.col("timestamp")).alias("order_timestamp"),
        "restaurant_id",
        "customer_id",
        F.size("items").alias("lines"),
        line_revenue(F.col("items")).alias("order_revenue"),
    )
    allowed = {}
    for r in candidates.collect():
        allowed.setdefault(r.order_id, set()).add(tuple(r))
    got = jobs.distinct_orders_stream(spark, src).collect()
    assert sorted(r.order_id for r in got) == sorted(allowed)
    assert all(tuple(r) in allowed[r.order_id] for r in got)


def test_preview_rows_are_silver_lines(spark):
    src = data_dir("sf0.01")
    lines = Counter(tuple(r) for r in jobs.orders_silver(spark, src).collect())
    preview = Counter(tuple(r) for r in jobs.silver_preview(spark, src).collect())
    assert sum(preview.values()) == 10
    assert all(n <= lines[row] for row, n in preview.items())
