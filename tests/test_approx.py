"""Approximate aggregates stay within their error budgets of exact answers."""

import math

from pyspark.sql import functions as F

from tavola.functions.time import iso_timestamp, seconds_between, utc_date, utc_hour
from tavola.operators.silver import gives_lines, parse_records
from tavola.plans import jobs
from tavola.sources.inputs import Inputs
from tests.conftest import data_dir

SRC = data_dir("sf0.01")


def within(est, exact, rel, small_limit, small_abs):
    if exact < small_limit:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


def test_approx_distinct_by_restaurant(spark):
    lines = jobs.orders_silver(spark, SRC)
    exact = {
        r.restaurant_id: r
        for r in lines.groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c"))
        .collect()
    }
    got = jobs.approx_distinct_orders_by_restaurant(spark, SRC).collect()
    assert {r.restaurant_id for r in got} == set(exact)
    for r in got:
        e = exact[r.restaurant_id]
        assert r.lines == e.n
        assert within(r.approx_orders, e.o, 0.05, 100, 5)
        assert within(r.approx_customers, e.c, 0.05, 100, 5)


def test_approx_orders_by_hour(spark):
    exact = {r.order_hour: r.total_orders for r in jobs.orders_by_hour(spark, SRC).collect()}
    got = {r.order_hour: r.approx_orders for r in jobs.approx_orders_by_hour(spark, SRC).collect()}
    assert set(got) == set(exact)
    for h, est in got.items():
        assert within(est, exact[h], 0.02, 250, 5)


def rank_ok(values, q, est):
    values = sorted(values)
    n = len(values)
    return any(v == est and abs((i + 1) / n - q) <= 0.01 + 1 / n for i, v in enumerate(values))


def test_order_value_quantiles(spark):
    parsed = parse_records(Inputs(spark, SRC).order_topic())
    values = {}
    for r in parsed.where(gives_lines() & F.col("restaurant_id").isNotNull() & F.col("total_amount").isNotNull()).select(
        "restaurant_id", "total_amount"
    ).collect():
        values.setdefault(r.restaurant_id, []).append(r.total_amount)
    got = jobs.approx_order_value_quantiles(spark, SRC).collect()
    assert {r.restaurant_id for r in got} == set(values)
    for r in got:
        v = values[r.restaurant_id]
        assert r.orders == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(v, q, est), (r.restaurant_id, q)


def test_ingest_lag_percentiles(spark):
    parsed = parse_records(Inputs(spark, SRC).order_topic())
    timed = parsed.where(F.col("order_id").isNotNull()).withColumn("ts", iso_timestamp(F.col("timestamp")))
    rows = timed.where(F.col("ts").isNotNull()).select(
        utc_date(F.col("kafka_timestamp")).alias("d"), seconds_between(F.col("kafka_timestamp"), F.col("ts")).alias("lag")
    ).collect()
    lags = {}
    for r in rows:
        lags.setdefault(r.d, []).append(r.lag)
    got = jobs.ingest_lag_percentiles(spark, SRC).collect()
    assert {r.broker_date for r in got} == set(lags)
    for r in got:
        v = lags[r.broker_date]
        assert r.messages == len(v)
        for q, est in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            assert rank_ok(v, q, est) or any(math.isclose(est, x, abs_tol=1e-6) for x in v)


def test_hour_helper_matches_exact_mart(spark):
    lines = jobs.orders_silver(spark, SRC)
    assert lines.select(utc_hour(F.col("order_timestamp")).alias("h")).distinct().count() == jobs.orders_by_hour(spark, SRC).count()
