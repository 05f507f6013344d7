"""Exact top-k inner product search with a table of pivot distances.

Inner products become distances by one more component that gives all candidates the
same length. The distance of every candidate to each pivot is computed once. For a
query, the largest difference between its own and a candidate's pivot distances is a
lower bound of their distance. Candidates with the lowest bounds are evaluated first, and
then only those whose bound isn't beyond the k-th best distance, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
PIVOT_SAMPLE = 2048
QUERY_ROWS = 1024
CANDIDATE_ROWS = 16_384
SLACK = 1e-3
# Candidates evaluated first, for each one wanted; queries that share a matrix product.
FIRST = 4
TOGETHER = 64


def quantised(vector: Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x), or null for a vector that is null or
    holds a null, NaN or infinite component."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


def chosen_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Rows of the sample that lie far from each other, each the farthest from those
    before it."""
    if not len(sample):
        return sample
    chosen, nearest = [0], ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(pivots, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that gives each the squared length ``longest``."""
    rest = np.sqrt(np.maximum(0.0, longest - (vectors**2).sum(1)))
    return np.hstack([vectors, rest[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T))


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in order, ties to the smaller id."""
    may = np.arange(len(scores))
    if len(scores) > k:
        may = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return may[np.lexsort((ids[may], -scores[may]))[:k]]


def best_in_block(
    queries: np.ndarray, own: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and scores of the ``k`` best candidates of each query, ties to the smaller id.

    The candidates with the lowest bounds show how near the k-th best is at least; those
    with bounds beyond that are done with. All others are scored in one product."""
    may = np.ones(bounds.shape, bool)
    if bounds.shape[1] > FIRST * k:
        for query, own_id, bound, open_ in zip(queries, own, bounds, may, strict=True):
            near = np.argpartition(bound, FIRST * k)[: FIRST * k]
            near = near[ids[near] != own_id]
            if len(near) >= k:
                least = np.partition(vectors[near] @ query, len(near) - k)[len(near) - k]
                reach = np.sqrt(max(0.0, query @ query + longest - 2 * least)) * (1 + 1e-6) + SLACK
                np.less_equal(bound, reach, out=open_)
    held = np.flatnonzero(may.any(0))
    scores = queries @ vectors[held].T
    for own_id, open_, score in zip(own, may, scores, strict=True):
        rows = np.flatnonzero(open_[held] & (ids[held] != own_id))
        best = rows[highest(score[rows], ids[held[rows]], k)]
        yield held[best], score[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query.

    ``vectors`` has ``vec_id`` (unique integers) and ``embedding``; ``is_query`` tells
    which rows ask. All rows but the query's own are candidates. Components count as
    ``quantised``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and a query gets all candidates if there are fewer than ``k``.
    Vectors that are null or hold a null or non-finite component, and rows with a null
    id, take no part. Where lengths differ, missing components count as 0.

    Queries and candidates meet in blocks, each a task of its own with bounded memory.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), quantised(F.col("embedding"), scale).alias("v"), is_query.alias("asks")).where("vec_id is not null and v is not null")
    square = F.aggregate("v", F.lit(0.0), lambda n, x: n + x * x)
    longest, width, n, asked = rows.agg(F.max(square), F.max(F.size("v")), F.count("*"), F.count_if("asks")).first()
    result = "query_id long, vec_id long, score long"
    if not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.withColumn("v", F.expr(f"concat(v, array_repeat(0D, {width} - size(v)))"))
    # PIVOT_SAMPLE bounds what the driver takes to choose pivots from.
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).select("v").collect()
    pivots = chosen_pivots(lengthened(np.array([r.v for r in sample], float).reshape(len(sample), width), longest), PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
            far = distances(lengthened(own, longest), pivots).astype(np.float32)
            data = [pa.array([x.tobytes() for x in y], pa.binary()) for y in (own, far)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *data], ["vec_id", "asks", "v", "far"])

    table = rows.mapInArrow(measure, "vec_id long, asks boolean, v binary, far binary")
    query_blocks, blocks = -(-asked // QUERY_ROWS), -(-n // CANDIDATE_ROWS)
    key = F.xxhash64("vec_id")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = table.select("vec_id", "v", "far", F.lit(False).alias("asks"), F.pmod(key, F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("query_block"))
    queries = table.where("asks").select("vec_id", "v", "far", "asks", every(blocks).alias("block"), F.pmod(key, F.lit(query_blocks)).cast("int").alias("query_block"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks, ids = rows["asks"].to_numpy(bool), rows["vec_id"].to_numpy()
        v = np.frombuffer(b"".join(rows["v"]), float).reshape(len(rows), width)
        far = np.ascontiguousarray(np.frombuffer(b"".join(rows["far"]), np.float32).reshape(len(rows), -1)[~asks].T)
        held, held_ids, out = v[~asks], ids[~asks], []
        own_far = distances(np.hstack([v[asks], np.zeros((asks.sum(), 1))]), pivots).astype(np.float32)
        own, asked = ids[asks], v[asks]
        for first in range(0, len(own), TOGETHER):
            part = slice(first, first + TOGETHER)
            bounds = np.zeros((len(own[part]), len(held)), np.float32)
            for bound, near in zip(bounds, own_far[part], strict=True):
                for column, x in zip(far, near, strict=True):
                    np.maximum(bound, np.abs(column - x), out=bound)
            best = best_in_block(asked[part], own[part], bounds, held_ids, held, longest, k)
            for query_id, (places, scores) in zip(own[part], best, strict=True):
                out.append((np.full(len(places), query_id), held_ids[places], scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = candidates.unionByName(queries).groupBy("query_block", "block").applyInPandas(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
