"""Packing of texts into padded batches with little padding.

A histogram of all text lengths goes to the driver, where dynamic programming
picks the bucket boundaries that leave the fewest padding tokens. Each text joins
the shortest bucket that holds it, and batches of a fixed token budget form inside
each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS_PER_DOUBLING = 64
GROUP_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def rounded_length(n: Column) -> Column:
    """``n`` rounded up to one of 64 steps for each doubling, and at least to 1.
    The histogram then has at most 64 rows for each doubling of the length."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(n, F.lit(1)))) - np.log2(STEPS_PER_DOUBLING).item()))
    return (F.ceil(F.greatest(n, F.lit(1)) / step) * step).cast("long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``lengths`` rises strictly. A bucket pads its texts to its longest length, so
    the cost of a bucket over lengths i to j is (texts in it) x length j minus
    their own lengths; the last part is the same for every choice and left out.
    """
    size, before = np.asarray(lengths, float), np.concatenate(([0.0], np.cumsum(np.asarray(counts, float))))
    n = len(lengths)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        # Entry j, i: the last bucket takes lengths i to j.
        total = cost[None, :n] + (before[1:, None] - before[None, :n]) * size[:, None]
        total[np.triu_indices(n, 1)] = np.inf
        cuts.append(np.argmin(total, 1))
        cost = np.concatenate(([np.inf], total.min(1)))
    bounds, j = [], n
    for cut in reversed(cuts):
        if j == 0:
            break
        bounds.append(lengths[j - 1])
        j = int(cut[j - 1])
    return bounds[::-1]


def packed(lengths: DataFrame, buckets: int = 16, token_budget: int = 65_536, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Assign rows with ``doc_id`` and ``n_tokens`` to padded batches.

    Returns ``doc_id``, ``n_tokens``, ``bucket`` (from 0), ``padded_length``,
    ``batch_id`` and ``batch_slot``. A batch holds rows of one bucket, and rows times
    padded length stay within ``token_budget``; a text longer than the budget is a
    batch of its own. Inside a bucket, rows are dealt by a hash to groups of about
    ``group_rows``, and each group forms its own batches, so that no task sorts a
    whole bucket. An empty table gives an empty table; repeated rows each get a
    place.
    """
    histogram = lengths.groupBy(rounded_length(F.col("n_tokens")).alias("length")).count().orderBy("length").collect()
    bounds = best_boundaries([r[0] for r in histogram], [r[1] for r in histogram], buckets) or [1]
    totals, at = [0] * len(bounds), 0
    for length, count in histogram:
        at += length > bounds[at]
        totals[at] += count
    bucket = F.lit(0)
    for bound in bounds[:-1]:
        bucket = bucket + (F.col("padded") > bound).cast("int")
    of_bucket = lambda values: F.get(F.lit(values).cast("array<bigint>"), F.col("bucket"))
    groups = [-(-total // group_rows) or 1 for total in totals]
    first = [sum(groups[:k]) for k in range(len(groups))]
    place = F.row_number().over(Window.partitionBy("group").orderBy("n_tokens", "doc_id")) - 1
    rows_in_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("padded_length")))
    return (
        lengths.select("doc_id", F.col("n_tokens").cast("long"), rounded_length(F.col("n_tokens")).alias("padded"))
        .withColumn("bucket", bucket)
        .withColumn("padded_length", of_bucket(bounds))
        .withColumn("group", of_bucket(first) + F.pmod(F.xxhash64("doc_id", "n_tokens"), of_bucket(groups)))
        .withColumn("place", place)
        .select(
            "doc_id",
            "n_tokens",
            "bucket",
            "padded_length",
            F.concat_ws("-", "bucket", "group", F.floor(F.col("place") / rows_in_batch)).alias("batch_id"),
            (F.col("place") % rows_in_batch).cast("int").alias("batch_slot"),
        )
    )


def pack_documents(docs: DataFrame, buckets: int = 16, token_budget: int = 65_536) -> DataFrame:
    """``packed`` for documents with ``doc_id`` and ``text``, counting words as
    tokens. Null and empty texts have length 0 and go to the shortest bucket."""
    return packed(docs.select("doc_id", word_count(F.col("text")).alias("n_tokens")), buckets, token_budget)
