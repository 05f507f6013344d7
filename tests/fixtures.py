"""Small input tables built by the tests. All ids, names and payloads here are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from tavola.schemas import (
    DIM_CUSTOMERS_SCHEMA,
    DIM_MENU_ITEMS_SCHEMA,
    DIM_RESTAURANTS_SCHEMA,
    RECORD_SCHEMA,
    REVIEW_SCHEMA,
)

UTC = dt.timezone.utc
BROKER_TIME = dt.datetime(2024, 3, 3, 0, 0, tzinfo=UTC)


def order(order_id, ts, restaurant, customer, items, **extra):
    doc = {
        "order_id": order_id,
        "timestamp": ts,
        "restaurant_id": restaurant,
        "customer_id": customer,
        "order_type": "delivery",
        "items": [
            {"item_id": i, "name": f"Item {i}", "category": "mains", "quantity": 1, "unit_price": s, "subtotal": s}
            for i, s in items
        ],
        "total_amount": 99.0,
        "payment_method": "card",
        "order_status": "delivered",
        "created_at": ts,
    }
    if order_id is None:
        del doc["order_id"]
    doc.update(extra)
    return json.dumps(doc).encode()


def golden_payloads() -> list[bytes | None]:
    """Eight messages: several lines, a zone offset, an unknown restaurant with
    null money, a second delivery, no items, a missing id, a truncated payload
    and a bad time with an unknown customer."""
    b = order("B", "2024-03-01T23:30:00+04:00", "R1", "C2", [("I1", 10.0)])
    return [
        order("A", "2024-03-01T12:15:00", "R1", "C1", [("I1", 20.0), ("I2", 5.0)]),
        b,
        order("C", "2024-03-02T12:45:00", "R9", "C1", [("I1", 8.0), ("I3", None)]),
        b,
        order("D", "2024-03-02T09:00:00", "R1", "C1", []),
        order(None, "2024-03-02T10:00:00", "R1", "C1", [("I1", 99.0)]),
        b'{"order_id":"E","ite',
        order("F", "not-a-time", "R1", "C9", [("I2", 5.0)]),
    ]


def records_rows(payloads, partition=0, start_offset=0):
    return [
        (None, p, "orders", partition, start_offset + i, BROKER_TIME + dt.timedelta(minutes=i), 0)
        for i, p in enumerate(payloads)
    ]


def write_tables(spark: SparkSession, folder: str, payloads=None, reviews=None) -> str:
    """Write the golden input tables as <name>.parquet files under folder."""
    payloads = golden_payloads() if payloads is None else payloads
    tables = {
        "order_topic": (records_rows(payloads), RECORD_SCHEMA),
        "dim_customers": ([("C1", "Ana", "X"), ("C2", "Bo", "Y")], DIM_CUSTOMERS_SCHEMA),
        "dim_restaurants": ([("R1", "Fig", "X", "Z"), ("R2", "Oak", "Y", "Z")], DIM_RESTAURANTS_SCHEMA),
        "dim_menu_items": ([("R1", "I1", True, 1), ("R1", "I2", False, 3)], DIM_MENU_ITEMS_SCHEMA),
        "reviews": (reviews or [], REVIEW_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
