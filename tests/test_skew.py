"""A restaurant holding a third of all lines: joins and aggregates stay correct
and the hot key is split across tasks."""

import contextlib
import io

from pyspark.sql import functions as F

from tavola.operators import enrich, marts

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def skewed_lines(spark, n=30_000):
    # Made-up lines: one in three belongs to restaurant R0, the rest spread over 200.
    rid = F.when(F.col("id") % 3 == 0, F.lit("R0")).otherwise(F.concat(F.lit("R"), (F.col("id") % 200 + 1).cast("string")))
    return spark.range(n).select(
        F.concat(F.lit("O"), (F.col("id") % 9000).cast("string")).alias("order_id"),
        F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") * 60).alias("order_timestamp"),
        rid.alias("restaurant_id"),
        F.concat(F.lit("C"), (F.col("id") % 500).cast("string")).alias("customer_id"),
        F.lit("delivery").alias("order_type"),
        F.concat(F.lit("M"), (F.col("id") % 40).cast("string")).alias("item_id"),
        F.lit("Dish").alias("item_name"),
        F.lit("mains").alias("item_category"),
        F.lit(1).alias("quantity"),
        F.lit(2.5).alias("unit_price"),
        F.lit(2.5).alias("subtotal"),
        F.lit(9.0).alias("total_amount"),
        F.lit("card").alias("payment_method"),
        F.lit("delivered").alias("order_status"),
        F.timestamp_seconds(F.lit(1_767_225_600)).alias("created_at"),
        F.col("id").alias("offset"),
    )


def test_hot_restaurant_join_is_split_and_exact(spark):
    old = {k: spark.conf.get(k) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        lines = skewed_lines(spark)
        restaurants = spark.range(201).select(
            F.concat(F.lit("R"), F.col("id").cast("string")).alias("restaurant_id"),
            F.lit("Name").alias("name"),
            F.lit("City").alias("city"),
            F.lit("Country").alias("country"),
        )
        customers = spark.range(500).select(
            F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"),
            F.lit("N").alias("name"),
            F.lit("X").alias("city"),
        )
        menu = spark.range(201 * 40).select(
            F.concat(F.lit("R"), (F.col("id") % 201).cast("string")).alias("restaurant_id"),
            F.concat(F.lit("M"), (F.col("id") / 201).cast("int").cast("string")).alias("item_id"),
            F.lit(True).alias("is_vegetarian"),
            F.lit(1).alias("spice_level"),
        )
        enriched = enrich.enrich_lines(lines, customers, restaurants, menu)
        revenue = marts.revenue_by_restaurant(enriched)
        rows = {r.restaurant_id: r for r in revenue.collect()}
        assert rows["R0"].total_revenue == 10_000 * 2.5
        assert sum(r.total_revenue for r in rows.values()) == 30_000 * 2.5
        assert len(enriched.collect()) == 30_000
        assert "SortMergeJoin(skew=true)" in _final_plan(enriched)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _final_plan(df) -> str:
    """The adaptive plan of an executed DataFrame, as re-planned at run time."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
