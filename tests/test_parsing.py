"""Payload edge cases of parsing and flattening, on messages built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tavola.functions.time import iso_timestamp, utc_date, utc_hour, utc_weekday
from tavola.operators import quality, silver
from tavola.schemas import RECORD_SCHEMA, SILVER_COLUMNS
from tests.fixtures import records_rows
from tests.plans import plan_text

ITEM = '{"item_id":"I1","name":"N","category":"c","quantity":2,"unit_price":1.5,"subtotal":3.0}'


def lines_of(spark, payloads):
    records = spark.createDataFrame(records_rows(payloads), RECORD_SCHEMA)
    return silver.silver_lines(records)


@pytest.mark.parametrize(
    "payload",
    [
        None,
        b"",
        b"not json at all",
        b'{"order_id":"A","items":[' + ITEM.encode(),
        b'[{"order_id":"A","items":[' + ITEM.encode() + b"]}]",
        b'{"Order_ID":"A","items":[' + ITEM.encode() + b"]}",
        b'{"order_id":"A","items":[]}',
        b'{"order_id":"A","items":' + ITEM.encode() + b"}",
        b'{"order_id":"A"}',
        b'{"order_id":null,"items":[' + ITEM.encode() + b"]}",
        b'"just a string"',
    ],
)
def test_messages_that_give_no_lines(spark, payload):
    assert lines_of(spark, [payload]).count() == 0


def test_field_type_mismatch_nulls_only_that_field(spark):
    payload = b'{"order_id":"A","items":[{"item_id":"I1","quantity":"2","unit_price":"1.5","subtotal":3}]}'
    (row,) = lines_of(spark, [payload]).collect()
    assert (row.item_id, row.quantity, row.unit_price, row.subtotal) == ("I1", None, None, 3.0)


@pytest.mark.parametrize(
    ("fields", "expected"),
    [
        ('"order_id":"A","items":[{"item_id":"I1","quantity":"2"},5]', [("A", "I1", None), ("A", None, None)]),
        ('"order_id":"A","order_id":"A","items":[{"item_id":"I1","quantity":2},"x",null]', [("A", "I1", 2), ("A", None, None), ("A", None, None)]),
        ('"order_id":"[x]1","meta":{"order_id":7},"items":[{"item_id":"I1"}]', [("[x]1", "I1", None)]),
        ('"order_id" : 12.50,"items":[{"item_id":1.0e1},{"item_id":"12.50"}]', [("12.50", "1.0e1", None), ("12.50", "12.50", None)]),
        ('"order_id":"12.50","meta":{"order_id":12.5},"items":[{"item_id":true},{"item_id":"true"}]', [("12.50", None, None), ("12.50", "true", None)]),
        ('"order_id":[1],"items":[{"item_id":"I1"}]', []),
        ('"order_id":"A","items":[{"item_id":{"a":1},"quantity":3},"{\\"item_id\\":\\"I1\\"}",[{}]]', [("A", None, 3), ("A", None, None), ("A", None, None)]),
    ],
)
def test_rare_payloads_keep_their_lines_and_text(spark, fields, expected):
    lines = lines_of(spark, [b"{" + fields.encode() + b"}"]).collect()
    assert [(r.order_id, r.item_id, r.quantity) for r in lines] == expected


def test_null_item_gives_a_line_of_nulls(spark):
    (row,) = lines_of(spark, [b'{"order_id":"A","items":[null]}']).collect()
    assert row.order_id == "A" and row.item_id is None and row.subtotal is None


def test_numbers_in_text_fields_keep_their_text_and_empty_id_is_kept(spark):
    rows = lines_of(spark, [b'{"order_id":17,"customer_id":42,"items":[' + ITEM.encode() + b"]}",
                            b'{"order_id":"","items":[' + ITEM.encode() + b"]}"]).collect()
    assert sorted((r.order_id, r.customer_id) for r in rows) == [("", None), ("17", "42")]


def test_unknown_keys_ignored_and_invalid_utf8_replaced(spark):
    # Deliberately corrupted payload: one byte that is not valid UTF-8.
    payload = b'{"order_id":"A","promo_code":"X","items":[{"item_id":"I1","name":"Pho b\xff"}]}'
    (row,) = lines_of(spark, [payload]).collect()
    assert row.item_name == "Pho b�"


def test_text_kept_exactly_as_sent(spark):
    payload = '{"order_id":"A","items":[{"item_id":"I1","name":"  Crème Brûlée 🍮 ","category":"DESSERTS "}]}'
    (row,) = lines_of(spark, [payload.encode()]).collect()
    assert (row.item_name, row.item_category) == ("  Crème Brûlée 🍮 ", "DESSERTS ")


def test_silver_columns_and_redelivery(spark):
    payload = b'{"order_id":"A","items":[' + ITEM.encode() + b"," + ITEM.encode() + b"]}"
    df = lines_of(spark, [payload, payload])
    assert df.columns == SILVER_COLUMNS
    assert df.count() == 4


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-01-01T10:00:00", dt.datetime(2026, 1, 1, 10, 0)),
        ("2026-01-01T10:00:00Z", dt.datetime(2026, 1, 1, 10, 0)),
        ("2026-01-01T10:00:00+04:00", dt.datetime(2026, 1, 1, 6, 0)),
        ("2026-01-01T10:00:00-05:30", dt.datetime(2026, 1, 1, 15, 30)),
        ("2026-01-01T10:00:00.123456", dt.datetime(2026, 1, 1, 10, 0, 0, 123456)),
        ("2026-01-01T10:00:00.5Z", dt.datetime(2026, 1, 1, 10, 0, 0, 500000)),
        ("2026-01-01 10:00:00", None),
        ("2026-01-01", None),
        ("2026-13-01T10:00:00", None),
        ("01/02/2026 10:00", None),
        ("yesterday 9pm", None),
        ("not-a-time", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_timestamps(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(iso_timestamp(F.col("t")).alias("ts")).first().ts
    assert got == expected


def test_calendar_parts_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026-01-04T23:30:00Z",)], "t string").select(iso_timestamp(F.col("t")).alias("ts"))
        row = df.select(utc_hour(F.col("ts")), utc_date(F.col("ts")), utc_weekday(F.col("ts"))).first()
        assert tuple(row) == (23, dt.date(2026, 1, 4), 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rejection_reasons_partition_the_topic(spark):
    payloads = [
        None,
        b"",
        b"plain text",
        b'[{"order_id":"A"}]',
        b'{"order_id":"A","items":[' + ITEM.encode(),
        b'{"Order_ID":"A","items":[' + ITEM.encode() + b"]}",
        b'{"order_id":"A","items":[]}',
        b'{"order_id":"A","items":[' + ITEM.encode() + b"]}",
    ]
    records = spark.createDataFrame(records_rows(payloads), RECORD_SCHEMA)
    reasons = [r.reason for r in quality.rejected_messages(records).orderBy("offset").collect()]
    assert reasons == [
        "empty_payload",
        "empty_payload",
        "not_an_object",
        "not_an_object",
        "not_an_object",
        "missing_order_id",
        "no_items",
    ]


def test_single_json_parse_in_the_silver_plan(spark):
    records = spark.createDataFrame(records_rows([b'{"order_id":"A"}']), RECORD_SCHEMA)
    # Ordinary payloads take this parse only; the others in the plan are for rare ones.
    assert plan_text(silver.silver_lines(records)).count("from_json(StructField(order,") == 1
