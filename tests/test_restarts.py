"""Streaming jobs on a lasting store: a later run takes only what is new, and the
result equals that of one run over everything."""

import os

import pytest

from tavola.plans import jobs
from tavola.sources.store import TableStore
from tests.compare import diff
from tests.conftest import data_dir

JOBS = {
    jobs.bronze_ingest: "order_topic",
    jobs.orders_silver_stream: "order_topic",
    jobs.orders_silver_direct: "order_topic",
    jobs.orders_enriched_stream: "order_topic",
    jobs.hourly_windows_stream: "order_topic",
    jobs.review_labels_stream: "reviews",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_later_runs_add_what_is_new(spark, scratch, job):
    source, store, table = data_dir("sf0.001"), TableStore(spark, os.path.join(scratch, "store")), JOBS[job]
    for name in ("dim_customers", "dim_restaurants", "dim_menu_items"):
        os.symlink(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    for part in rows.randomSplit([0.5, 0.5], seed=3):
        part.repartition(4).write.mode("append").parquet(f"{scratch}/{table}.parquet")
        job(spark, scratch, store)
    again = job(spark, scratch, store)
    assert not diff(again.collect(), job(spark, source).collect())
