"""Status paths, basket lift and early customer spend against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tavola.plans import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def lines(spark, source):
    return jobs.orders_silver(spark, source).collect()


def test_order_funnel(spark, source, lines):
    steps = defaultdict(dict)
    for r in spark.read.parquet(f"{source}/order_status_changes.parquet").collect():
        if r.changed_at and r.new_status and (status := r.new_status.strip().lower()):
            key = (r.changed_at, status)
            steps[r.order_id][key] = min(r.change_id, steps[r.order_id].get(key, r.change_id))
    expected = Counter()
    for order in {r.order_id for r in lines if r.order_id}:
        path = ["placed"]
        for _, _, status in sorted((at, n, status) for (at, status), n in steps[order].items()):
            if status != path[-1]:
                path.append(status)
        expected[" > ".join(path)] += 1
    assert {r.status_path: r.orders for r in jobs.order_funnel_by_status(spark, source).collect()} == expected


def test_basket_affinity(spark, source, lines):
    baskets, orders, single, pairs = defaultdict(set), defaultdict(set), Counter(), Counter()
    for r in lines:
        if r.restaurant_id is not None and r.item_id is not None:
            baskets[r.restaurant_id, r.order_id].add(r.item_id)
            orders[r.restaurant_id].add(r.order_id)
    for (restaurant, _), items in baskets.items():
        single.update((restaurant, x) for x in items)
        pairs.update((restaurant, *x) for x in combinations(sorted(items), 2))
    expected = {k: n * len(orders[k[0]]) / (single[k[0], k[1]] * single[k[0], k[2]]) for k, n in pairs.items() if n >= 3}
    got = {(r.restaurant_id, r.item_a, r.item_b): r.lift for r in jobs.basket_affinity_lift(spark, source).collect()}
    assert got == pytest.approx(expected)


def test_customer_lifetime_value(spark, source, lines):
    own = defaultdict(list)
    for r in lines:
        if r.customer_id is not None and r.order_timestamp:
            own[r.customer_id].append((r.order_timestamp, r.subtotal))
    newest = max(t for x in own.values() for t, _ in x)
    size, total, count = Counter(), Counter(), Counter()
    for x in own.values():
        start = min(t for t, _ in x)
        size[start.date().replace(day=1)] += 1
        for days in (30, 60, 90):
            end, key = start + dt.timedelta(days=days), (start.date().replace(day=1), days)
            if end <= newest:
                count[key] += 1
                total[key] += sum(s for t, s in x if t < end and s is not None)
    got = jobs.customer_lifetime_value(spark, source).collect()
    assert {(r.cohort_month, r.horizon_days): (r.cohort_size, r.customers) for r in got} == {k: (size[k[0]], n) for k, n in count.items()}
    assert {(r.cohort_month, r.horizon_days): r.total_spend for r in got} == pytest.approx({k: total[k] for k in count})
