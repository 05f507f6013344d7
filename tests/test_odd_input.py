"""Odd payloads, late lines over many files, and reports without lines. All
messages, texts and points here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tavola.functions.sentiment import sentiment_label
from tavola.functions.time import iso_timestamp
from tavola.operators import quality, segments, silver
from tavola.schemas import RECORD_SCHEMA
from tavola.sources.inputs import Inputs
from tavola.sources.store import TableStore
from tavola.streaming import layers, stateful
from tests.conftest import data_dir
from tests.fixtures import records_rows

ITEM = b'{"item_id":"I1","quantity":2,"unit_price":1.5,"subtotal":3.0}'
ORDER = b'{"order_id":"A","items":[' + ITEM + b"]}"


def records(spark, payloads):
    return spark.createDataFrame(records_rows(payloads), RECORD_SCHEMA)


@pytest.mark.parametrize("payload", [ORDER + b" trailing", ORDER + ORDER, ORDER + b"}", ORDER.replace(b'"', b"'"), ORDER[: ORDER.index(b"3.0") + 2]])
def test_payloads_that_are_not_exactly_one_object(spark, payload):
    topic = records(spark, [payload])
    assert silver.silver_lines(topic).count() == 0
    assert quality.rejected_messages(topic).first().reason == "not_an_object"


def test_mistyped_fields_are_null_on_their_own(spark):
    payload = b'{"order_id":"A","customer_id":true,"restaurant_id":{"a":1},"order_type":["x"],"payment_method":"true",'
    payload += b'"total_amount":"Infinity","items":[{"item_id":"I0","subtotal":"NaN"},' + ITEM + b"]}"
    rows = sorted(silver.silver_lines(records(spark, [payload])).collect(), key=lambda r: r.item_id)
    assert [(r.item_id, r.subtotal) for r in rows] == [("I0", None), ("I1", 3.0)]
    assert (rows[0].customer_id, rows[0].restaurant_id, rows[0].order_type, rows[0].total_amount) == (None,) * 4
    assert rows[0].payment_method == "true"


def test_one_bad_element_keeps_the_other_items(spark):
    rows = silver.silver_lines(records(spark, [b'{"order_id":"A","items":[5,' + ITEM + b"]}"])).collect()
    assert sorted((r.item_id or "", r.subtotal or 0) for r in rows) == [("", 0), ("I1", 3.0)]


def test_times_and_apostrophes(spark):
    row = spark.range(1).select(
        iso_timestamp(F.lit("2026-01-01T10:00:00\n")).alias("t"), sentiment_label(F.lit("The soup wasn’t good.")).alias("s")
    ).first()
    assert row.t is None and row.s == "negative"


def test_time_text_survives_a_repeated_key(spark):
    topic = records(spark, [ORDER[:-1] + b',"notes":1,"notes":2,"timestamp":"soon"}'])
    assert quality.invalid_order_timestamps(topic).first().timestamp_text == "soon"


def test_match_report_without_lines(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    report = quality.dimension_match_report(silver.silver_lines(records(spark, [None])), inputs.customers(), inputs.restaurants(), inputs.menu_items())
    assert {r.dimension: r.lines for r in report.collect()} == {"customers": 0, "restaurants": 0, "menu_items": 0}


def test_hours_count_every_line_of_many_files(spark, scratch):
    topic = spark.read.parquet(f"{data_dir('sf0.001')}/order_topic.parquet")
    topic.repartition(16).write.parquet(f"{scratch}/in/order_topic.parquet")
    store = TableStore(spark, f"{scratch}/store")
    for _ in range(2):
        # The second run finds nothing new and must not count anything twice.
        stream = Inputs(spark, f"{scratch}/in").stream("order_topic", 20_000)
        windows = stateful.hourly_windows(silver.silver_lines(stream), store)
    expected = silver.silver_lines(topic).where("order_timestamp is not null").groupBy(F.date_trunc("hour", "order_timestamp")).count()
    assert {(r[0], r["lines"]) for r in windows.collect()} == {tuple(r) for r in expected.collect()}


def test_bronze_batches_hold_at_most_the_cap(spark, scratch):
    source, store = data_dir("sf0.1"), TableStore(spark, scratch)
    batches = []
    for _ in range(2):
        query = layers.ingest_bronze_files(Inputs(spark, source).stream("order_topic"), store)
        batches.append([p["numInputRows"] for p in query.recentProgress if p["numInputRows"]])
    assert len(batches[0]) == 2 and max(batches[0]) <= layers.MAX_RECORDS and batches[1] == []
    bronze = store.read_appended(layers.BRONZE)
    assert bronze.count() == sum(batches[0]) == Inputs(spark, source).order_topic().count()
    # Each task writes a file: the full batch ran in as many tasks as there are cores.
    files = bronze.groupBy(F.input_file_name()).count()
    assert files.count() > min(8, spark.sparkContext.defaultParallelism)


def test_bronze_resumes_after_a_second_delivery(spark, scratch):
    topic = spark.read.parquet(f"{data_dir('sf0.01')}/order_topic.parquet")
    source, store = Inputs(spark, f"{scratch}/in"), TableStore(spark, f"{scratch}/store")
    halves = [topic.where("offset % 2 = 0"), topic.where("offset % 2 = 1")]
    for half in [*halves, topic.limit(0)]:
        half.write.mode("append").parquet(source.path("order_topic"))
        layers.ingest_bronze_files(source.stream("order_topic"), store)
    bronze = store.read_appended(layers.BRONZE)
    assert bronze.exceptAll(topic).count() == 0 and topic.exceptAll(bronze).count() == 0


def test_segments_that_never_settle_raise(spark):
    points = spark.createDataFrame([(float(k % 7), float(k % 5), float(k)) for k in range(50)], segments.FEATURES)
    with pytest.raises(RuntimeError, match="still move"):
        segments.kmeans_fixed_point(points, k=4, max_steps=0)
    assert segments.kmeans_fixed_point(points, k=4).count() == 50


def test_bronze_batches_are_listed_without_a_job(spark, scratch):
    store = TableStore(spark, scratch)
    query = layers.ingest_bronze_files(Inputs(spark, data_dir("sf0.1")).stream("order_topic"), store)
    full = next(p for p in query.recentProgress if p["numInputRows"])
    files = spark.read.parquet(store.location(f"{layers.BRONZE}_landing")).groupBy(F.input_file_name()).count()
    most = int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold"))
    assert full["numInputRows"] <= most * files.agg(F.max("count")).first()[0]
