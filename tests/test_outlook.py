"""Delivery times, review words, forecasts and recommendations against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from tavola.operators.outlook import daily_order_forecast, restaurant_recommendations
from tavola.plans import jobs
from tests.conftest import data_dir

FIRST_DAY = dt.datetime(2026, 6, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def lines(spark, source):
    return jobs.orders_silver(spark, source).where("restaurant_id IS NOT NULL").collect()


def test_delivery_times(spark, source, lines):
    placed, delivered, minutes = {}, {}, defaultdict(list)
    for r in lines:
        if r.order_id and r.order_timestamp:
            key = (r.restaurant_id, r.order_id)
            placed[key] = min(r.order_timestamp, placed.get(key, r.order_timestamp))
    for r in spark.read.parquet(f"{source}/order_status_changes.parquet").collect():
        if r.changed_at and (r.new_status or "").strip().lower() == "delivered":
            delivered[r.order_id] = min(r.changed_at, delivered.get(r.order_id, r.changed_at))
    for (restaurant, order), start in placed.items():
        if order in delivered and delivered[order] >= start:
            minutes[restaurant].append((delivered[order] - start).total_seconds() / 60)
    got = {r.restaurant_id: r for r in jobs.delivery_time_by_restaurant(spark, source).collect()}
    assert got.keys() == minutes.keys()
    for restaurant, taken in minutes.items():
        taken.sort()
        n, row = len(taken), got[restaurant]
        assert row.delivered_orders == n
        assert row.avg_minutes == pytest.approx(sum(taken) / n)
        assert row.median_minutes == pytest.approx(taken[-(-n * 50 // 100) - 1])
        assert row.p90_minutes == pytest.approx(taken[-(-n * 90 // 100) - 1])


def test_review_words(spark, source):
    expected = defaultdict(list)
    for r in spark.read.parquet(f"{source}/reviews.parquet").collect():
        for word in set(regex.findall(r"\p{L}[\p{L}\p{M}]*", (r.review_text or "").lower())):
            expected[r.restaurant_id, word].append(r.rating)
    got = {(r.restaurant_id, r.word): r for r in jobs.review_words_by_restaurant(spark, source).collect()}
    assert got.keys() == expected.keys()
    for key, ratings in expected.items():
        stars, row = [x for x in ratings if x is not None], got[key]
        assert (row.reviews, row.low_reviews, row.high_reviews) == (len(ratings), sum(x in (1, 2) for x in stars), sum(x in (4, 5) for x in stars))
        assert row.avg_rating == (pytest.approx(sum(stars) / len(stars)) if stars else None)


def test_forecast(spark, source, lines):
    orders = defaultdict(set)
    for r in lines:
        if r.order_timestamp:
            orders[r.restaurant_id, r.order_timestamp.date()].add(r.order_id)
    training = Counter()
    for (restaurant, day), found in orders.items():
        if dt.date(2026, 1, 1) <= day < FIRST_DAY.date():
            training[restaurant] += len(found)
    got = jobs.daily_order_forecast(spark, source).collect()
    assert len({(r.restaurant_id, r.order_date) for r in got}) == len(got) == 30 * len(training)
    assert all(r.actual_orders == len(orders[r.restaurant_id, r.order_date]) and r.forecast_orders >= 0 for r in got)
    error = sum(abs(r.forecast_orders - r.actual_orders) for r in got)
    assert error <= 1.1 * sum(abs(training[r.restaurant_id] / 151 - r.actual_orders) for r in got)


def test_recommendations(spark, source, lines):
    seen, later, customers = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in lines:
        if r.customer_id is not None and r.order_timestamp:
            (seen if r.order_timestamp < FIRST_DAY else later)[r.customer_id].add(r.restaurant_id)
    for customer, restaurants in seen.items():
        for restaurant in restaurants:
            customers[restaurant].add(customer)
    popular = sorted(customers, key=lambda x: (-len(customers[x]), x))
    got = defaultdict(list)
    for r in sorted(jobs.restaurant_recommendations(spark, source).collect(), key=lambda r: r.recommendation_rank):
        got[r.customer_id].append(r)
    hits = usual = 0
    for customer, own in seen.items():
        rows, best = got.pop(customer, []), [x for x in popular if x not in own][:5]
        assert [r.recommendation_rank for r in rows] == list(range(1, len(best) + 1))
        assert len({r.restaurant_id for r in rows} - own) == len(best)
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        hits += sum(r.restaurant_id in later[customer] for r in rows)
        usual += sum(x in later[customer] for x in best)
    assert not got
    assert hits >= 0.8 * usual


def test_without_orders(spark, source):
    none = jobs.orders_silver(spark, source).where(F.lit(False))
    assert daily_order_forecast(none, dt.date(2026, 1, 1), dt.date(2026, 6, 1)).count() == 0
    assert restaurant_recommendations(none, FIRST_DAY).count() == 0
