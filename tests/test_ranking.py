"""Global ranking and running sums against a brute-force sort."""

import random

from pyspark.sql import functions as F

from tavola.operators.marts import restaurant_revenue_ranking
from tavola.operators.ranking import global_rank


def test_rank_and_running_sum_match_sorting(spark):
    rnd = random.Random(5)
    rows = [(f"k{i:04d}", rnd.choice([None, 1.0, 2.5, 2.5, 7.0, rnd.random()])) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(13)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    ranked = global_rank(df, order, "r", running_sum=("v", "cum"), num_partitions=7).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    got = sorted(ranked, key=lambda r: r.r)
    assert [r.r for r in got] == list(range(1, 701))
    assert [r.k for r in got] == [k for k, _ in expected]
    running = 0.0
    for row, (_, v) in zip(got, expected):
        running += v or 0.0
        assert abs(row.cum - running) < 1e-9


def test_equal_revenue_ties_whatever_the_order_of_summing(spark):
    rows = [("R1", "B", 0.1 + 0.2 + 0.3), ("R1", "A", 0.3 + 0.2 + 0.1)]
    assert rows[0][2] != rows[1][2]
    columns = "restaurant_id string, restaurant_name string, total_revenue double"
    marts_rows = spark.createDataFrame(rows, columns).selectExpr(
        "*", "'X' AS restaurant_city", "'Y' AS country", "1L AS total_orders", "0.2D AS avg_item_revenue"
    )
    ranked = restaurant_revenue_ranking(marts_rows).collect()
    assert {r.restaurant_name: r.revenue_rank for r in ranked} == {"A": 1, "B": 2}
