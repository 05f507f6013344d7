"""Lines from misshapen messages, which are made up for the test."""

import json
from collections import Counter

from tavola.operators.recovery import recovered_order_lines
from tavola.plans import jobs
from tavola.schemas import ORDER_KEYS, RECORD_SCHEMA
from tests.conftest import data_dir
from tests.fixtures import order, records_rows


def recovered(spark, payloads):
    rows = recovered_order_lines(spark.createDataFrame(records_rows(payloads), RECORD_SCHEMA)).collect()
    return sorted((r.offset, r.order_id, r.item_id, r.repairs) for r in rows)


def renamed(payload, **names):
    return json.dumps({names.get(k, k): v for k, v in json.loads(payload).items()}).encode()


def test_each_repair(spark):
    plain = lambda name: order(name, "2024-03-01T12:15:00", "R1", "C1", [("I1", 2.5), ("I2", None)])
    single = json.dumps({**json.loads(plain("S")), "items": {"item_id": "I3", "subtotal": 4}}).encode()
    payloads = [
        plain("A"),
        renamed(plain("B"), order_id="Order_ID"),
        single,
        b"[" + plain("C") + b", 7, [" + plain("X") + b"], " + renamed(single, order_id="ORDER_ID", restaurant_id="Restaurant_ID") + b"]",
        b"[" + renamed(plain("D"), restaurant_id="Restaurant_Id") + b"]",
        renamed(plain("A"), order_id="Order_ID"),
        b"[" + plain("E") + b"] trailing",
        b"[" + plain("F")[:-5],
        renamed(plain("G"), order_id="id"),
        b"text",
        b"",
        None,
        b"[]",
        b'"{}"',
    ]
    assert recovered(spark, payloads) == [
        (1, "B", "I1", "key_case"),
        (1, "B", "I2", "key_case"),
        (2, "S", "I3", "single_item"),
        (3, "C", "I1", "array_payload"),
        (3, "C", "I2", "array_payload"),
        (3, "S", "I3", "array_payload,key_case,single_item"),
        (4, "D", "I1", "array_payload"),
        (4, "D", "I2", "array_payload"),
    ]


def test_whole_topic(spark):
    """Against a reading of each rejected payload by Python's own parser."""
    source, expected = data_dir("sf0.01"), Counter()
    known = {r.order_id for r in jobs.orders_silver(spark, source).select("order_id").distinct().collect()}
    for r in jobs.rejected_messages(spark, source).collect():
        try:
            payload = json.loads(r.value or b"")
        except ValueError:
            continue
        for found in payload if isinstance(payload, list) else [payload]:
            if isinstance(found, dict):
                lower = {k.lower(): v for k, v in found.items() if v is not None and k.lower() in ORDER_KEYS}
                lower |= {k: v for k, v in found.items() if v is not None}
                items, order_id = lower.get("items") or [], lower.get("order_id")
                if order_id is not None and order_id not in known:
                    items = [items] if isinstance(items, dict) else items
                    expected.update((r.partition, r.offset, order_id, (x or {}).get("item_id")) for x in items)
    got = jobs.recovered_order_lines(spark, source).collect()
    assert Counter((r.partition, r.offset, r.order_id, r.item_id) for r in got) == expected
    assert all(r.repairs for r in got)
