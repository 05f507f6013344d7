"""Customers who are likely the same person, and customers gained and lost over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.text import is_blank, label_key
from tavola.functions.time import utc_date

MAX_EDITS = 2
SAMPLE = 16_384
_HASHES = 2.0**63


def _plain(text: Column) -> Column:
    return F.regexp_replace(label_key(text), r"\s+", " ")


def same_person_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customer ids whose rows have equal cities and names at most two edits apart.

    Two edits leave one of three parts of a name unchanged and move it by two places at
    most. So only names that share such a part are compared, and no pair is missed."""
    known = customers.where(~is_blank(F.col("name")) & ~is_blank(F.col("city")))
    rows = known.select("customer_id", _plain(F.col("city")).alias("city"), _plain(F.col("name")).alias("name")).distinct()
    names = rows.select("city", "name").distinct().withColumn("n", F.length("name"))
    parts = f"transform(sequence(0, {MAX_EDITS}), i -> struct(i AS part, {{0}} * i div {MAX_EDITS + 1} AS first, {{0}} * (i + 1) div {MAX_EDITS + 1} AS last))"
    held = names.select("city", "name", "n", F.expr(f"inline({parts.format('n')})"))
    held = held.select("city", F.col("name").alias("other"), F.col("n").alias("length"), "part", F.expr("substr(name, first + 1, last - first)").alias("text"))
    # The shorter name of a pair is looked up by the longer one.
    asked = names.select("city", "name", F.explode(F.expr(f"sequence(greatest(n - {MAX_EDITS}, 1), n)")).alias("length"))
    asked = asked.select("city", "name", "length", F.expr(f"inline({parts.format('length')})"))
    asked = asked.withColumn("start", F.explode(F.expr(f"sequence(greatest(first - {MAX_EDITS}, 0), first + {MAX_EDITS})")))
    asked = asked.select("city", "name", "length", "part", F.expr("substr(name, start + 1, last - first)").alias("text")).distinct()
    near = asked.join(held, ["city", "length", "part", "text"]).select("city", "name", "other").distinct()
    near = near.withColumn("edits", F.levenshtein("name", "other", MAX_EDITS)).where("edits >= 0")
    pairs = near.join(rows, ["city", "name"]).join(rows.select("city", F.col("name").alias("other"), F.col("customer_id").alias("other_id")), ["city", "other"])
    pairs = pairs.where(F.col("customer_id") != F.col("other_id"))
    ids = [F.least("customer_id", "other_id").alias("customer_a"), F.greatest("customer_id", "other_id").alias("customer_b")]
    return pairs.groupBy(*ids).agg(F.min("edits").alias("name_edits"))


def customers_by_day(lines: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """A summary of the customers of each UTC date: the ``sample`` smallest hashes of their ids.

    ``below`` is the hash up to which a day's list is complete. Lists of several days add up,
    so the summary answers questions about any periods, with an error of about 1%."""
    known = lines.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    ids = known.select(utc_date(F.col("order_timestamp")).alias("day"), F.shiftrightunsigned(F.xxhash64("customer_id"), 1).alias("hash")).distinct()
    ranked = ids.withColumn("place", F.row_number().over(Window.partitionBy("day").orderBy("hash"))).where(F.col("place") <= sample + 1)
    below = F.max(F.when(F.col("place") > sample, F.col("hash"))).over(Window.partitionBy("day"))
    return ranked.withColumn("below", F.coalesce(below, F.lit(2**63 - 1))).where(F.col("place") <= sample).drop("place")


def customers_gained_and_lost(by_day: DataFrame, period: Column) -> DataFrame:
    """Customers gained, lost and kept between any two periods, from ``customers_by_day``.

    ``period`` gives the first day of the period that a ``day`` belongs to, or null. The work
    depends on the number of days and periods, not on that of orders."""
    members = by_day.select(period.alias("period"), "hash", "below").where("period is not null")
    limits = members.groupBy("period").agg(F.min("below").alias("below"))
    a, b = (limits.select(F.col("period").alias(x), F.col("below").alias(f"{x}_below")) for x in ("from_month", "to_month"))
    pairs = a.join(b, F.col("from_month") < F.col("to_month")).select("from_month", "to_month", F.least("from_month_below", "to_month_below").alias("limit"))
    active = members.select("period", "hash").distinct().join(F.broadcast(pairs), F.col("period").isin(F.col("from_month"), F.col("to_month")) & (F.col("hash") < F.col("limit")))
    each = active.groupBy("from_month", "to_month", "limit", "hash").agg(
        F.bool_or(F.col("period") == F.col("from_month")).alias("before"), F.bool_or(F.col("period") == F.col("to_month")).alias("after")
    )
    whole = lambda condition: F.round(F.count_if(condition) * (_HASHES / F.col("limit"))).cast("long")
    return each.groupBy("from_month", "to_month", "limit").agg(
        whole(~F.col("before")).alias("gained"), whole(~F.col("after")).alias("lost"), whole(F.col("before") & F.col("after")).alias("kept")
    ).drop("limit")
