"""Streaming layers: equal to batch, exactly once across reruns, and new input
processed by the next run."""

import os

from pyspark.sql import functions as F

from tavola.operators.silver import silver_lines
from tavola.schemas import RECORD_SCHEMA
from tavola.sources.inputs import Inputs
from tavola.sources.store import TableStore
from tavola.streaming import layers, stateful
from tests.compare import diff
from tests.fixtures import golden_payloads, order, records_rows, write_tables


def landing(spark, folder, payloads, batch, start_offset):
    """Write one more file of broker records into a landing folder."""
    rows = records_rows(payloads, partition=0, start_offset=start_offset)
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch={batch}"))


def topic_stream(spark, folder):
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder + "/*")


def test_bronze_keeps_bytes_and_silver_equals_batch(spark, scratch):
    src = write_tables(spark, os.path.join(scratch, "in"))
    inputs, store = Inputs(spark, src), TableStore(spark, os.path.join(scratch, "store"))
    layers.ingest_bronze(inputs.stream("order_topic"), store)
    bronze = store.read_appended("orders_raw")
    assert not diff(bronze.collect(), inputs.order_topic().collect())
    layers.silver_from_bronze(spark, store)
    assert not diff(store.read_appended("orders_silver").collect(), silver_lines(inputs.order_topic()).collect())


def test_reruns_add_nothing_and_new_files_are_appended(spark, scratch):
    land, store = os.path.join(scratch, "landing"), TableStore(spark, os.path.join(scratch, "store"))
    first = golden_payloads()
    landing(spark, land, first, 0, 0)
    layers.ingest_bronze(topic_stream(spark, land), store)
    layers.silver_from_bronze(spark, store)
    counts = (store.read_appended("orders_raw").count(), store.read_appended("orders_silver").count())
    assert counts == (8, 7)
    layers.ingest_bronze(topic_stream(spark, land), store)
    layers.silver_from_bronze(spark, store)
    assert (store.read_appended("orders_raw").count(), store.read_appended("orders_silver").count()) == counts
    landing(spark, land, [order("G", "2024-03-03T08:00:00Z", "R2", "C2", [("I9", 4.0)])], 1, 100)
    layers.ingest_bronze(topic_stream(spark, land), store)
    layers.silver_from_bronze(spark, store)
    assert (store.read_appended("orders_raw").count(), store.read_appended("orders_silver").count()) == (9, 8)


def test_direct_consumer_equals_bronze_path(spark, scratch):
    src = write_tables(spark, os.path.join(scratch, "in"))
    inputs, store = Inputs(spark, src), TableStore(spark, os.path.join(scratch, "store"))
    layers.ingest_bronze(inputs.stream("order_topic"), store)
    layers.silver_from_bronze(spark, store)
    layers.silver_from_topic(inputs.stream("order_topic"), store)
    assert not diff(store.read_appended("orders_silver").collect(), store.read_appended("orders_silver_direct").collect())


def test_stateful_streams_equal_batch_and_resume(spark, scratch):
    land, store = os.path.join(scratch, "landing"), TableStore(spark, os.path.join(scratch, "store"))
    payloads = golden_payloads()
    landing(spark, land, payloads[:4], 0, 0)
    stateful.running_revenue_by_restaurant(silver_lines(topic_stream(spark, land)), store)
    stateful.distinct_orders(topic_stream(spark, land), store)
    landing(spark, land, payloads[4:], 1, 4)
    totals = stateful.running_revenue_by_restaurant(silver_lines(topic_stream(spark, land)), store)
    firsts = stateful.distinct_orders(topic_stream(spark, land), store)
    batch = silver_lines(spark.read.parquet(land + "/*"))
    expected = batch.groupBy("restaurant_id").agg(F.count(F.lit(1)), F.sum("subtotal")).collect()
    assert not diff(totals.collect(), expected)
    assert sorted(r.order_id for r in firsts.collect()) == ["A", "B", "C", "F"]
    assert {r.order_id: r.lines for r in firsts.collect()}["A"] == 2


def test_hourly_windows_count_late_lines(spark, scratch):
    land, store = os.path.join(scratch, "landing"), TableStore(spark, os.path.join(scratch, "store"))
    landing(spark, land, [order("A", "2024-03-05T10:10:00Z", "R1", "C1", [("I1", 1.0)])], 0, 0)
    landing(spark, land, [order("B", "2024-03-08T09:00:00Z", "R1", "C1", [("I1", 2.0)])], 1, 1)
    # Arrives after later orders, about three days after its order time.
    landing(spark, land, [order("C", "2024-03-05T10:40:00Z", "R1", "C1", [("I1", 4.0)])], 2, 2)
    windows = stateful.hourly_windows(silver_lines(topic_stream(spark, land)), store)
    got = {r.window_start.hour: (r.lines, r.total_revenue) for r in windows.collect()}
    assert got == {10: (2, 5.0), 9: (1, 2.0)}


def test_compacted_view_equals_full_change_log(spark, scratch):
    from tavola.streaming.runner import COMPACTED, current_values, latest_per_key

    land, store = os.path.join(scratch, "landing"), TableStore(spark, os.path.join(scratch, "store"))
    payloads = golden_payloads()
    for batch, (lo, hi) in enumerate(((0, 3), (3, 6), (6, 8))):
        landing(spark, land, payloads[lo:hi], batch, lo)
        stateful.running_revenue_by_restaurant(silver_lines(topic_stream(spark, land)), store)
    assert store.current_snapshot(stateful.RUNNING_REVENUE + COMPACTED) is not None
    full = latest_per_key(store.read_appended(stateful.RUNNING_REVENUE), ["restaurant_id"])
    assert not diff(current_values(store, stateful.RUNNING_REVENUE, ["restaurant_id"]).collect(), full.collect())


def test_a_small_change_writes_no_new_snapshot(spark, scratch):
    from tavola.streaming.runner import COMPACTED

    land, store = os.path.join(scratch, "landing"), TableStore(spark, os.path.join(scratch, "store"))
    orders = [order(f"O{k}", "2024-03-05T10:10:00Z", f"R{k}", "C1", [("I1", 1.0)]) for k in range(8)]
    seen = []
    for batch, payloads in enumerate((orders, orders[:1], orders)):
        landing(spark, land, payloads, batch, 10 * batch)
        totals = stateful.running_revenue_by_restaurant(silver_lines(topic_stream(spark, land)), store)
        seen.append((store.current_snapshot(stateful.RUNNING_REVENUE + COMPACTED), {r.restaurant_id: r.lines for r in totals.collect()}))
    assert seen[0][0] == seen[1][0] != seen[2][0]
    assert [x["R0"] for _, x in seen] == [1, 2, 3] and [x["R7"] for _, x in seen] == [1, 1, 2]
