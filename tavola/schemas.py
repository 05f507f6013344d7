"""Schemas and column orders of the tables the library reads and writes."""

from pyspark.sql import types as T

# Broker record layout of a Kafka-protocol topic, as Spark's source hands it over.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

STATUS_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("subtotal", T.DoubleType()),
    ]
)

# The order message carried as UTF-8 JSON in the record value. Every field is
# nullable; a field whose JSON type does not fit parses to null on its own.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

# Top-level keys of the order message, in schema order.
ORDER_KEYS = [f.name for f in ORDER_SCHEMA.fields]

SILVER_COLUMNS = [
    "order_id",
    "order_timestamp",
    "restaurant_id",
    "customer_id",
    "order_type",
    "item_id",
    "item_name",
    "item_category",
    "quantity",
    "unit_price",
    "subtotal",
    "total_amount",
    "payment_method",
    "order_status",
    "created_at",
    "offset",
]

# Join keys first, then the remaining silver columns, then dimension attributes.
ENRICHED_COLUMNS = [
    "restaurant_id",
    "item_id",
    "customer_id",
    "order_id",
    "order_timestamp",
    "order_type",
    "item_name",
    "item_category",
    "quantity",
    "unit_price",
    "subtotal",
    "total_amount",
    "payment_method",
    "order_status",
    "created_at",
    "offset",
    "customer_name",
    "customer_city",
    "restaurant_name",
    "restaurant_city",
    "country",
    "is_vegetarian",
    "spice_level",
]

REVIEW_COLUMNS = [
    "review_id",
    "order_id",
    "customer_id",
    "restaurant_id",
    "review_text",
    "rating",
    "review_timestamp",
]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_timestamp", T.TimestampType()),
    ]
)

DIM_CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

DIM_RESTAURANTS_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

DIM_MENU_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("is_vegetarian", T.BooleanType()),
        T.StructField("spice_level", T.IntegerType()),
    ]
)
