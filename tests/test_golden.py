"""The eight-message golden fixture through enrichment and the order marts."""

from pyspark.sql import functions as F

from tavola.operators import marts
from tavola.operators import menu as menu_ops
from tavola.plans import jobs
from tests.fixtures import write_tables


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_enriched_lines_and_marts(spark, scratch):
    src = write_tables(spark, scratch)
    enriched = jobs.orders_enriched(spark, src)
    assert enriched.count() == 7
    revenue = rows(jobs.revenue_by_restaurant(spark, src), "restaurant_id")
    assert revenue == [("R1", "Fig", "X", "Z", 3, 50.0, 10.0), ("R9", None, None, None, 1, 8.0, 8.0)]
    hours = rows(jobs.orders_by_hour(spark, src), F.col("order_hour").asc_nulls_first())
    assert hours == [(None, 1), (12, 2), (19, 1)]
    customers = rows(jobs.customer_order_patterns(spark, src), "customer_id")
    assert customers == [("C1", "Ana", "X", 2, 33.0), ("C2", "Bo", "Y", 1, 20.0), ("C9", None, None, 1, 5.0)]


def test_marts_are_stored_in_order(spark, scratch):
    src = write_tables(spark, scratch)
    stored = [r.order_hour for r in jobs.orders_by_hour(spark, src).collect()]
    assert stored == [None, 12, 19]


def test_top_customers_breaks_ties_by_id(spark, scratch):
    src = write_tables(spark, scratch)
    top = jobs.top_customers(spark, src).collect()
    assert [(r.customer_rank, r.customer_id) for r in top] == [(1, "C1"), (2, "C2"), (3, "C9")]


def test_revenue_ranking_puts_null_revenue_last(spark, scratch):
    src = write_tables(spark, scratch)
    ranked = jobs.restaurant_revenue_ranking(spark, src).orderBy("revenue_rank").collect()
    assert [(r.revenue_rank, r.restaurant_id) for r in ranked] == [(1, "R1"), (2, "R9")]


def test_customers_by_orders_sorts_descending_with_id_ties(spark, scratch):
    src = write_tables(spark, scratch)
    ordered = marts.by_orders(jobs.customer_order_patterns(spark, src)).collect()
    assert [r.customer_id for r in ordered] == ["C1", "C2", "C9"]


def test_unsold_menu_items(spark):
    from tavola.schemas import DIM_MENU_ITEMS_SCHEMA

    # Made-up menu: I1 is sold at R1; I7 (twice on the menu) and R5's I1 are not.
    menu = spark.createDataFrame(
        [("R1", "I1", True, 1), ("R1", "I7", None, None), ("R1", "I7", None, None), ("R5", "I1", False, 0)],
        DIM_MENU_ITEMS_SCHEMA,
    )
    lines = spark.createDataFrame(
        [("R1", "I1"), ("R1", "I1"), ("R1", None), (None, "I7")], "restaurant_id string, item_id string"
    )
    got = sorted(tuple(r) for r in menu_ops.unsold_menu_items(menu, lines).collect())
    assert got == [("R1", "I7", 2, 3), ("R5", "I1", 1, 0)]


def test_longer_top_customer_report(spark):
    from tests.conftest import data_dir

    src = data_dir("sf0.01")
    ten = jobs.top_customers(spark, src).collect()
    fifteen = jobs.top_customers(spark, src, k=15).collect()
    assert [r.customer_rank for r in fifteen] == list(range(1, 16))
    assert [tuple(r) for r in fifteen[:10]] == [tuple(r) for r in sorted(ten, key=lambda r: r.customer_rank)]
