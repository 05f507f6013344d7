"""Approximate aggregates for very large inputs: HyperLogLog distinct counts
(Apache DataSketches) and Greenwald-Khanna style percentiles. Both keep a
bounded sketch per group, merge partial sketches map-side and never gather a
group's rows. Small groups stay in the sketch's sparse mode and are counted
almost exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.time import utc_hour
from tavola.operators.silver import gives_lines

# Sketch sizes (log2 of buckets). The relative standard error is about
# 1.04 / sqrt(2 ** lg_k): 0.8% at 14 and 0.4% at 16, so five standard errors
# stay inside a 5% (per restaurant) and a 2% (per hour) error budget.
RESTAURANT_LG_K = 14
HOUR_LG_K = 16
# Relative rank error of the percentile sketches is about 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int) -> F.Column:
    """Estimated number of distinct non-null values of a column."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_orders_by_restaurant(lines: DataFrame, lg_k: int = RESTAURANT_LG_K) -> DataFrame:
    return lines.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct("order_id", lg_k).alias("approx_orders"),
        approx_distinct("customer_id", lg_k).alias("approx_customers"),
    )


def approx_orders_by_hour(lines: DataFrame, lg_k: int = HOUR_LG_K) -> DataFrame:
    return lines.groupBy(utc_hour(F.col("order_timestamp")).alias("order_hour")).agg(
        approx_distinct("order_id", lg_k).alias("approx_orders")
    )


def approx_order_value_quantiles(parsed: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the stated order total
    per restaurant, over records that give lines (re-deliveries count again)."""
    values = parsed.where(gives_lines() & F.col("restaurant_id").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return values.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "restaurant_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
