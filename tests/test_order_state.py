"""The live order table: equal to plain Python, whatever arrives first, also over
restarts."""

import os

import pytest

from tavola.functions.payload import line_revenue
from tavola.operators.silver import gives_lines, parse_records
from tavola.plans import jobs
from tavola.schemas import RECORD_SCHEMA, STATUS_CHANGE_SCHEMA
from tavola.sources.store import TableStore
from tavola.streaming.order_state import order_current_state
from tests.conftest import data_dir


def expected_orders(spark, source):
    orders, changes = {}, {}
    parsed = parse_records(spark.read.parquet(f"{source}/order_topic.parquet")).where(gives_lines())
    for r in parsed.withColumn("revenue", line_revenue(parsed["items"])).collect():
        version = (r.kafka_timestamp, r.partition, r.offset)
        if r.order_id and version >= orders.get(r.order_id, (version,))[0]:
            orders[r.order_id] = (version, r)
    for r in spark.read.parquet(f"{source}/order_status_changes.parquet").collect():
        version = (r.changed_at, r.change_id)
        if r.order_id is not None and r.changed_at and (r.new_status or "").strip():
            if version >= changes.get(r.order_id, (version,))[0]:
                changes[r.order_id] = (version, r.new_status)
    out = {}
    for order_id, (_, r) in orders.items():
        (since, _), status = changes.get(order_id, ((None, None), r.order_status))
        status = status.strip().lower() if status is not None else None
        out[order_id] = (r.restaurant_id, r.customer_id, len(r["items"]), pytest.approx(r.revenue), status, since)
    return out


def shown(df):
    rows = df.collect()
    found = {r.order_id: (r.restaurant_id, r.customer_id, r.lines, r.order_revenue, r.current_status, r.status_since) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_plain_python(spark, scale):
    source = data_dir(scale)
    assert shown(jobs.order_current_state_stream(spark, source)) == expected_orders(spark, source)


def test_restarts_in_any_order_of_arrival(spark, scratch):
    source, store = data_dir("sf0.001"), TableStore(spark, os.path.join(scratch, "store"))
    tables = {"order_topic": RECORD_SCHEMA, "order_status_changes": STATUS_CHANGE_SCHEMA}
    stream = lambda name: spark.readStream.schema(tables[name]).parquet(f"{scratch}/{name}/*")
    for step in range(2):
        for name, key in (("order_topic", "offset"), ("order_status_changes", "change_id")):
            # Later rows arrive first.
            half = spark.read.parquet(f"{source}/{name}.parquet").where(f"{key} % 2 = {1 - step}")
            half.coalesce(1).write.parquet(f"{scratch}/{name}/part={step}")
        order_current_state(stream("order_topic"), stream("order_status_changes"), store)
    again = order_current_state(stream("order_topic"), stream("order_status_changes"), store)
    assert shown(again) == expected_orders(spark, source)
