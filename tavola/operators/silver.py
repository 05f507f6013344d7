"""Parse broker records and flatten order messages into silver order lines.

The same transforms serve batch reads of the topic and streaming reads of the
topic or of the bronze table: they only project, filter and generate rows, so
each runs as one narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.payload import item_count, parse_order
from tavola.functions.time import iso_timestamp
from tavola.schemas import SILVER_COLUMNS


def parse_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per broker record: the chosen record columns, its broker time as
    kafka_timestamp, the ten order fields parsed from the payload, and
    ``is_object`` (whether the payload is one complete JSON object).

    The payload is parsed once; expanding the struct with ``inline`` keeps later
    filters above the parse instead of copying the parse into them.
    """
    timed = records.withColumn("kafka_timestamp", F.col("timestamp"))
    orders = parse_order(timed, [*keep, "kafka_timestamp"])
    expanded = orders.select(*keep, "kafka_timestamp", F.inline(F.array(F.col("o"))))
    return expanded.withColumn("is_object", F.coalesce(F.col("is_object"), F.lit(False)))


def lines_from_parsed(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flatten parsed orders into silver lines: drop messages without an order id,
    emit one row per element of items (none for absent, null or empty items; a
    null element gives a row of null item fields), and type the two times."""
    # The two times are typed once per message, before the explode repeats them.
    orders = parsed.where(F.col("order_id").isNotNull()).select(
        "*",
        iso_timestamp(F.col("timestamp")).alias("_order_timestamp"),
        iso_timestamp(F.col("created_at")).alias("_created_at"),
    )
    return (
        orders.select("*", F.explode("items").alias("item"))
        .select(
            "order_id",
            F.col("_order_timestamp").alias("order_timestamp"),
            "restaurant_id",
            "customer_id",
            "order_type",
            F.col("item.item_id").alias("item_id"),
            F.col("item.name").alias("item_name"),
            F.col("item.category").alias("item_category"),
            F.col("item.quantity").alias("quantity"),
            F.col("item.unit_price").alias("unit_price"),
            F.col("item.subtotal").alias("subtotal"),
            "total_amount",
            "payment_method",
            "order_status",
            F.col("_created_at").alias("created_at"),
            "offset",
            *extra,
        )
    )


def silver_lines(records: DataFrame) -> DataFrame:
    """Broker records to the 16 silver columns."""
    return lines_from_parsed(parse_records(records, keep=("offset",))).select(*SILVER_COLUMNS)


def orders_parsed(records: DataFrame) -> DataFrame:
    """One row per broker record, broken ones included, with the order fields as
    sent: raw time texts and the item count in place of the items array."""
    parsed = parse_records(records)
    return parsed.select(
        "partition",
        "offset",
        "kafka_timestamp",
        "order_id",
        F.col("timestamp").alias("order_timestamp_text"),
        "restaurant_id",
        "customer_id",
        "order_type",
        item_count(F.col("items")).alias("item_count"),
        "total_amount",
        "payment_method",
        "order_status",
        F.col("created_at").alias("created_at_text"),
    )


def gives_lines() -> Column:
    """True when a parsed record yields at least one silver line."""
    return F.col("order_id").isNotNull() & F.coalesce(F.size("items") > 0, F.lit(False))


# Reference SQL (DuckDB) for the silver lines, as common table expressions over
# a view ``order_topic``; used to check the Spark parse independently. Invalid
# UTF-8 bytes decode to '?' here instead of U+FFFD, so only results that do not
# show item text are compared with it.
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _sql_ts(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{_ISO}') THEN try_cast(CASE WHEN regexp_matches({text}, '{_ZONE}') "
        f"THEN {text} ELSE {text} || 'Z' END AS TIMESTAMPTZ) END"
    )


def _sql_num(doc: str, path: str, integral: bool) -> str:
    kinds = "('UBIGINT', 'BIGINT')" if integral else "('UBIGINT', 'BIGINT', 'DOUBLE')"
    target = "INTEGER" if integral else "DOUBLE"
    return f"CASE WHEN json_type({doc}, '{path}') IN {kinds} THEN try_cast({doc}->>'{path}' AS {target}) END"


PARSED_ORDERS_SQL = f"""
topic_records AS (
    SELECT "partition", "offset", "timestamp" AS kafka_timestamp, "key", value,
           decode(value, 'replace') AS payload
    FROM order_topic
),
topic_objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
    FROM topic_records
),
parsed_orders AS (
    SELECT "partition", "offset", kafka_timestamp, "key", value, j,
           j->>'$.order_id' AS order_id,
           j->>'$.timestamp' AS timestamp_text,
           j->>'$.restaurant_id' AS restaurant_id,
           j->>'$.customer_id' AS customer_id,
           j->>'$.order_type' AS order_type,
           CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_extract(j, '$.items') END AS items_json,
           {_sql_num('j', '$.total_amount', False)} AS total_amount,
           j->>'$.payment_method' AS payment_method,
           j->>'$.order_status' AS order_status,
           j->>'$.created_at' AS created_at_text,
           {_sql_ts("j->>'$.timestamp'")} AS order_timestamp
    FROM topic_objects
)"""

SILVER_LINES_SQL = (
    PARSED_ORDERS_SQL
    + f""",
order_items AS (
    SELECT *, unnest(json_extract(items_json, '$[*]')) AS e
    FROM parsed_orders
    WHERE order_id IS NOT NULL
),
silver AS (
    SELECT order_id, order_timestamp, restaurant_id, customer_id, order_type,
           e->>'$.item_id' AS item_id, e->>'$.name' AS item_name, e->>'$.category' AS item_category,
           {_sql_num('e', '$.quantity', True)} AS quantity,
           {_sql_num('e', '$.unit_price', False)} AS unit_price,
           {_sql_num('e', '$.subtotal', False)} AS subtotal,
           total_amount, payment_method, order_status,
           {_sql_ts('created_at_text')} AS created_at,
           "offset", "partition", kafka_timestamp
    FROM order_items
)"""
)

ORDERS_PARSED_SQL = """
SELECT "partition", "offset", kafka_timestamp, order_id, timestamp_text AS order_timestamp_text, restaurant_id,
       customer_id, order_type, CAST(json_array_length(items_json) AS INTEGER) AS item_count, total_amount,
       payment_method, order_status, created_at_text
FROM parsed_orders"""

ORDERS_SILVER_SQL = """
SELECT order_id, order_timestamp, restaurant_id, customer_id, order_type, item_id, item_name, item_category,
       quantity, unit_price, subtotal, total_amount, payment_method, order_status, created_at, "offset"
FROM silver"""
