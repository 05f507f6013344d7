"""Snapshot tables are replaced whole, found by name, and cleaned up."""

import os

import pytest
from pyspark.sql import functions as F

from tavola.operators.profile import profile_columns
from tavola.plans import jobs
from tavola.sources.store import TableStore
from tests.conftest import data_dir
from tests.fixtures import write_tables


def test_replace_keeps_old_snapshot_on_failure(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace(spark.range(5), "t")
    assert store.read("t").count() == 5
    failing = spark.range(10).select(F.assert_true(F.col("id") < 3).alias("x"))
    with pytest.raises(Exception):
        store.replace(failing, "t")
    assert store.read("t").count() == 5
    store.replace(spark.range(3), "t")
    assert store.read("t").count() == 3


def test_keeps_the_chosen_number_of_snapshots(spark, scratch):
    root = os.path.join(scratch, "store")
    TableStore(spark, root).replace(spark.range(1), "t")
    store = TableStore(spark, root, keep=2)
    for n in range(2, 6):
        store.replace(spark.range(n), "t")
    folders = sorted(x for x in os.listdir(f"{root}/t") if x.startswith("v-"))
    # That of the earlier store stays and is listed.
    assert len(folders) == 3
    assert store.old_snapshots("t", keep=4) == [f"{root}/t/{folders[0]}"]
    assert store.read("t").count() == 5
    with pytest.raises(ValueError):
        TableStore(spark, root, keep=0)


def test_mart_job_replaces_its_named_table(spark, scratch):
    source, store = write_tables(spark, os.path.join(scratch, "in")), TableStore(spark, os.path.join(scratch, "store"), keep=1)
    for _ in range(2):
        jobs.orders_by_hour(spark, source, store)
        store.publish("orders_by_hour", appended=False)
    assert spark.sql("SELECT sum(total_orders) FROM orders_by_hour").first()[0] == 4


def test_profile_of_published_tables(spark, scratch):
    source, store = data_dir("sf0.001"), TableStore(spark, os.path.join(scratch, "store"), keep=1)
    first = sorted(jobs.published_tables_profile(spark, source, store).collect())
    assert sorted(jobs.published_tables_profile(spark, source, store).collect()) == first
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in first}
    for table in {r.table_name for r in first}:
        rows = spark.table(table).collect()
        for name, kind in spark.table(table).dtypes:
            known = {r[name] if not isinstance(r[name], bytearray) else bytes(r[name]) for r in rows} - {None}
            distinct = None if kind == "double" or name == "sentiment" else len(known)
            assert profile.pop((table, name)) == (len(rows), sum(r[name] is None for r in rows), distinct)
    assert not profile


def test_profile_of_an_empty_table(spark):
    assert profile_columns(spark.range(0)).collect() == [("id", 0, 0, 0)]


def test_profile_tells_long_values_from_their_hashes(spark):
    long = ["x" * 32, "x" * 33, "é" * 40]
    rows = [(x.encode(), x, k % 2 == 0) for k, x in enumerate(["", "a", "a", "x" * 31, *long, *long])] + [(None, None, None)]
    got = {tuple(r) for r in profile_columns(spark.createDataFrame(rows, "raw binary, text string, even boolean")).collect()}
    assert got == {("raw", 11, 1, 6), ("text", 11, 1, 6), ("even", 11, 1, 2)}
