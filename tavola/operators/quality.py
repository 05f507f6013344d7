"""Data-quality reports: rejected messages, duplicate deliveries, bad order
times, totals that disagree with their lines, dimension match rates and
duplicate keys, and review issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.payload import line_revenue, payload_text
from tavola.functions.text import is_blank
from tavola.functions.time import iso_timestamp
from tavola.operators.silver import gives_lines, parse_records
from tavola.schemas import REVIEW_COLUMNS

# Money differences up to half a cent are rounding, not mismatches.
MONEY_TOLERANCE = 0.005


def rejection_reason(value: Column, is_object: Column, order_id: Column, items: Column) -> Column:
    """Why a parsed record yields no silver line (the first reason that
    applies), or null when it yields lines."""
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty_payload"))
        .when(~is_object, F.lit("not_an_object"))
        .when(order_id.isNull(), F.lit("missing_order_id"))
        .when(~F.coalesce(F.size(items) > 0, F.lit(False)), F.lit("no_items"))
    )


def rejected_messages(records: DataFrame) -> DataFrame:
    """Every record that yields no silver line, with its reason and bytes."""
    parsed = parse_records(records, keep=("partition", "offset", "value"))
    reason = rejection_reason(F.col("value"), F.col("is_object"), F.col("order_id"), F.col("items"))
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", "value", F.col("kafka_timestamp").alias("broker_timestamp"))
    )


def duplicate_deliveries(parsed: DataFrame) -> DataFrame:
    """Order ids found in two or more records (with or without items): how
    many deliveries, how many distinct payloads, and the broker time range.
    ``parsed`` must keep the record value."""
    return (
        parsed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.sha2("value", 256)).alias("distinct_payloads"),
            F.min("kafka_timestamp").alias("first_broker_time"),
            F.max("kafka_timestamp").alias("last_broker_time"),
        )
        .where(F.col("deliveries") >= 2)
    )


def invalid_order_timestamps(records: DataFrame) -> DataFrame:
    """Records that reach silver with a missing or unparseable order time, with
    the raw field text when the field is JSON text.

    Only these few records are parsed a second time, into a variant, to tell a
    text field from a number or other JSON value."""
    parsed = parse_records(records, keep=("partition", "offset", "value"))
    bad = parsed.where(gives_lines() & iso_timestamp(F.col("timestamp")).isNull())
    field = F.try_variant_get(F.try_parse_json(payload_text(F.col("value"))), "$.timestamp", "variant")
    return bad.select(
        "partition",
        "offset",
        "order_id",
        # A payload with a repeated key has no variant; its text is taken as parsed.
        F.when(F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(True)), F.col("timestamp")).alias("timestamp_text"),
    )


def order_total_mismatch(parsed: DataFrame) -> DataFrame:
    """Records whose stated total differs from the sum of their non-null line
    subtotals by more than half a cent."""
    sums = parsed.where(gives_lines() & F.col("total_amount").isNotNull()).select(
        "partition",
        "offset",
        "order_id",
        F.size("items").cast("bigint").alias("lines"),
        "total_amount",
        line_revenue(F.col("items")).alias("line_sum"),
    )
    return (
        sums.where(F.col("line_sum").isNotNull())
        .withColumn("difference", F.col("total_amount") - F.col("line_sum"))
        .where(F.abs(F.col("difference")) > MONEY_TOLERANCE)
    )


def line_subtotal_mismatch(lines: DataFrame) -> DataFrame:
    """Lines whose subtotal differs from quantity x unit price by more than
    half a cent (discounts, rounding or bad data)."""
    expected = F.col("quantity") * F.col("unit_price")
    return (
        lines.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("subtotal").isNotNull())
        .withColumn("expected", expected)
        .where(F.abs(F.col("expected") - F.col("subtotal")) > MONEY_TOLERANCE)
        .select("order_id", "offset", "item_id", "quantity", "unit_price", "subtotal", "expected")
    )


def dimension_match_report(
    lines: DataFrame, customers: DataFrame, restaurants: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """Per dimension: lines, lines with no matching row, lines matching two or
    more rows, and the extra rows such duplicates add to an enrichment.

    Each dimension is reduced to one match count per key before it meets the
    lines, and all three counts are attached in one pass over the lines."""
    counts = {
        "customers": (customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c_n")), ["customer_id"]),
        "restaurants": (restaurants.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("r_n")), ["restaurant_id"]),
        "menu_items": (
            menu_items.groupBy("restaurant_id", "item_id").agg(F.count(F.lit(1)).alias("m_n")),
            ["restaurant_id", "item_id"],
        ),
    }
    joined = lines.select("customer_id", "restaurant_id", "item_id")
    for dim_counts, keys in counts.values():
        joined = joined.join(dim_counts, keys, "left")
    # One row of totals first, so that there are three rows even without lines.
    totals = joined.agg(
        *[
            F.struct(
                F.lit(name).alias("dimension"),
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.coalesce(F.col(n), F.lit(0)) == 0, F.lit(1))).alias("unmatched_lines"),
                F.count(F.when(F.col(n) >= 2, F.lit(1))).alias("multi_match_lines"),
                F.coalesce(F.sum(F.when(F.col(n) >= 2, F.col(n) - 1)), F.lit(0)).cast("bigint").alias("extra_rows"),
            ).alias(name)
            for name, n in (("customers", "c_n"), ("restaurants", "r_n"), ("menu_items", "m_n"))
        ]
    )
    return totals.select(F.inline(F.array(*counts)))


def _duplicate_keys(df: DataFrame, dimension: str, key_1: str, key_2: str | None) -> DataFrame:
    keys = [key_1] + ([key_2] if key_2 else [])
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(
            F.lit(dimension).alias("dimension"),
            F.col(key_1).alias("key_1"),
            (F.col(key_2) if key_2 else F.lit(None).cast("string")).alias("key_2"),
            "rows",
            "distinct_rows",
        )
    )


def dim_duplicate_keys(customers: DataFrame, restaurants: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Every dimension key on more than one row, with its row count and its
    number of distinct whole rows (nulls equal to nulls)."""
    return (
        _duplicate_keys(customers, "customers", "customer_id", None)
        .unionByName(_duplicate_keys(restaurants, "restaurants", "restaurant_id", None))
        .unionByName(_duplicate_keys(menu_items, "menu_items", "restaurant_id", "item_id"))
    )


REVIEW_ISSUES = [
    "null_review_id",
    "duplicate_row",
    "conflicting_review_id",
    "missing_rating",
    "rating_out_of_range",
    "blank_text",
    "unknown_order",
    "before_order",
]


def _issue_rows(counts: DataFrame) -> DataFrame:
    """One (issue, reviews) row per column of a one-row count table."""
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("issue"), F.col(c).cast("bigint").alias("reviews")) for c in counts.columns])
        ).alias("x")
    ).select("x.*")


def review_quality_issues(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Review rows per data-quality issue; always one row per issue."""
    reviews = reviews.select(*REVIEW_COLUMNS)
    rating = F.col("rating")
    first_order_time = lines.groupBy("order_id").agg(F.min("order_timestamp").alias("first_order_time"))
    # Row-level issues and the two order checks are counted in one pass over
    # the reviews joined to their order's first time.
    per_row = reviews.join(first_order_time.withColumn("known", F.lit(True)), "order_id", "left").agg(
        F.count(F.when(F.col("review_id").isNull(), F.lit(1))).alias("null_review_id"),
        F.count(F.when(rating.isNull(), F.lit(1))).alias("missing_rating"),
        F.count(F.when(rating.isNotNull() & ~rating.between(1, 5), F.lit(1))).alias("rating_out_of_range"),
        F.count(F.when(is_blank(F.col("review_text")), F.lit(1))).alias("blank_text"),
        F.count(F.when(F.col("known").isNull(), F.lit(1))).alias("unknown_order"),
        F.count(F.when(F.col("review_timestamp") < F.col("first_order_time"), F.lit(1))).alias("before_order"),
    )
    copies = (
        reviews.groupBy(*REVIEW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_row"))
    )
    conflicting = (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*REVIEW_COLUMNS)).alias("versions"))
        .agg(F.coalesce(F.sum(F.when(F.col("versions") > 1, F.col("n"))), F.lit(0)).alias("conflicting_review_id"))
    )
    return _issue_rows(per_row).unionByName(_issue_rows(copies)).unionByName(_issue_rows(conflicting))


# Reference SQL (DuckDB) after the parsed-orders, silver and enriched CTEs.
REJECTED_MESSAGES_SQL = """
, reasons AS (
    SELECT "partition", "offset", value, kafka_timestamp AS broker_timestamp,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty_payload'
                WHEN j IS NULL THEN 'not_an_object'
                WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN NOT coalesce(json_array_length(items_json) > 0, false) THEN 'no_items' END AS reason
    FROM parsed_orders
)
SELECT "partition", "offset", reason, value, broker_timestamp FROM reasons WHERE reason IS NOT NULL"""

DUPLICATE_DELIVERIES_SQL = """
SELECT order_id, count(*) AS deliveries, count(DISTINCT value) AS distinct_payloads,
       min(kafka_timestamp) AS first_broker_time, max(kafka_timestamp) AS last_broker_time
FROM parsed_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

INVALID_ORDER_TIMESTAMPS_SQL = """
SELECT "partition", "offset", order_id,
       CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN timestamp_text END AS timestamp_text
FROM parsed_orders
WHERE order_id IS NOT NULL AND coalesce(json_array_length(items_json) > 0, false) AND order_timestamp IS NULL"""

ORDER_TOTAL_MISMATCH_SQL = """
, per_record AS (
    SELECT "partition", "offset", any_value(order_id) AS order_id, count(*) AS lines,
           any_value(total_amount) AS total_amount, sum(subtotal) AS line_sum
    FROM silver GROUP BY 1, 2
)
SELECT "partition", "offset", order_id, lines, total_amount, line_sum, total_amount - line_sum AS difference
FROM per_record
WHERE total_amount IS NOT NULL AND line_sum IS NOT NULL AND abs(total_amount - line_sum) > 0.005"""

LINE_SUBTOTAL_MISMATCH_SQL = """
SELECT order_id, "offset", item_id, quantity, unit_price, subtotal, quantity * unit_price AS expected
FROM silver
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND subtotal IS NOT NULL
  AND abs(quantity * unit_price - subtotal) > 0.005"""

DIMENSION_MATCH_REPORT_SQL = """
, c AS (SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY 1),
r AS (SELECT restaurant_id, count(*) AS n FROM dim_restaurants GROUP BY 1),
m AS (SELECT restaurant_id, item_id, count(*) AS n FROM dim_menu_items GROUP BY 1, 2),
matches AS (
    SELECT 'customers' AS dimension, coalesce(c.n, 0) AS k FROM silver s LEFT JOIN c ON s.customer_id = c.customer_id
    UNION ALL
    SELECT 'restaurants', coalesce(r.n, 0) FROM silver s LEFT JOIN r ON s.restaurant_id = r.restaurant_id
    UNION ALL
    SELECT 'menu_items', coalesce(m.n, 0) FROM silver s
        LEFT JOIN m ON s.restaurant_id = m.restaurant_id AND s.item_id = m.item_id
)
SELECT dimension, count(*) AS lines, count(*) FILTER (WHERE k = 0) AS unmatched_lines,
       count(*) FILTER (WHERE k >= 2) AS multi_match_lines, coalesce(sum(k - 1) FILTER (WHERE k >= 2), 0) AS extra_rows
FROM matches GROUP BY 1"""

DIM_DUPLICATE_KEYS_SQL = """
SELECT 'customers' AS dimension, customer_id AS key_1, CAST(NULL AS VARCHAR) AS key_2, count(*) AS rows,
       count(DISTINCT (customer_id, name, city)) AS distinct_rows
FROM dim_customers GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'restaurants', restaurant_id, NULL, count(*), count(DISTINCT (restaurant_id, name, city, country))
FROM dim_restaurants GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'menu_items', restaurant_id, item_id, count(*),
       count(DISTINCT (restaurant_id, item_id, is_vegetarian, spice_level))
FROM dim_menu_items GROUP BY 2, 3 HAVING count(*) >= 2"""

REVIEW_QUALITY_ISSUES_SQL = """
, copies AS (
    SELECT count(*) AS n FROM reviews
    GROUP BY review_id, order_id, customer_id, restaurant_id, review_text, rating, review_timestamp
), ids AS (
    SELECT review_id, count(*) AS n,
           count(DISTINCT (review_id, order_id, customer_id, restaurant_id, review_text, rating, review_timestamp))
               AS versions
    FROM reviews WHERE review_id IS NOT NULL GROUP BY 1
), first_time AS (SELECT order_id, min(order_timestamp) AS t FROM silver GROUP BY 1)
SELECT 'null_review_id' AS issue, count(*) FILTER (WHERE review_id IS NULL) AS reviews FROM reviews
UNION ALL SELECT 'duplicate_row', coalesce(sum(n - 1), 0) FROM copies
UNION ALL SELECT 'conflicting_review_id', coalesce(sum(n) FILTER (WHERE versions > 1), 0) FROM ids
UNION ALL SELECT 'missing_rating', count(*) FILTER (WHERE rating IS NULL) FROM reviews
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) FROM reviews
UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE review_text IS NULL OR trim(review_text, ' \t\n\r') = '')
    FROM reviews
UNION ALL SELECT 'unknown_order', count(*) FILTER (WHERE f.order_id IS NULL)
    FROM reviews v LEFT JOIN first_time f ON v.order_id = f.order_id
UNION ALL SELECT 'before_order', count(*) FILTER (WHERE v.review_timestamp < f.t)
    FROM reviews v LEFT JOIN first_time f ON v.order_id = f.order_id"""


def fee_gap_by_order_type(parsed: DataFrame) -> DataFrame:
    """Per order type: records that give lines with a stated total and at least
    one subtotal, and the mean, smallest and largest gap between the stated
    total and the sum of line subtotals (delivery fees add, discounts remove)."""
    gaps = parsed.where(gives_lines() & F.col("total_amount").isNotNull()).select(
        "order_type", (F.col("total_amount") - line_revenue(F.col("items"))).alias("gap")
    )
    return (
        gaps.where(F.col("gap").isNotNull())
        .groupBy("order_type")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg("gap").alias("avg_gap"),
            F.min("gap").alias("min_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


FEE_GAP_BY_ORDER_TYPE_SQL = """
, per_record AS (
    SELECT "partition", "offset", any_value(order_type) AS order_type, any_value(total_amount) AS total_amount,
           sum(subtotal) AS line_sum
    FROM silver GROUP BY 1, 2
)
SELECT order_type, count(*) AS messages, avg(total_amount - line_sum) AS avg_gap,
       min(total_amount - line_sum) AS min_gap, max(total_amount - line_sum) AS max_gap
FROM per_record WHERE total_amount IS NOT NULL AND line_sum IS NOT NULL GROUP BY 1"""
