"""Hard negatives for training an embedding model: rows of another label that score nearly
as high with an anchor as its best matches of its own label do.

Vectors are rotated at random and kept as one bit for each component, with the vector's
length along that code (RaBitQ; Gao and Long, 2024). What the code leaves of the vector is
rotated and coded again, ``LEVELS`` times in all. Counting the bits that the codes share with
an anchor estimates the inner product, and by the Cauchy-Schwarz inequality the part left
over can't add more than the product of its length and the anchor's. So every estimate comes
with an interval that surely holds the true score. Only rows whose interval may matter are
scored, in whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.shared import stored
from tavola.llm.vector_search import quantised

LEVELS = 5
QUERY_BITS = 6
ANCHOR_ROWS = 1024
BLOCK_ROWS = 16_384
BLOCK_VALUES = 1 << 21
SLACK = 1e-9


@lru_cache(maxsize=LEVELS)
def rotation(width: int, level: int) -> np.ndarray:
    """A random rotation of ``width`` components, the same in every task."""
    return np.linalg.qr(np.random.default_rng((width, level)).standard_normal((width, width)))[0]


def padded(vectors: np.ndarray) -> np.ndarray:
    """Vectors with zeros behind them, up to whole words of bits."""
    out = np.zeros((len(vectors), max(64, -(-vectors.shape[1] // 64) * 64)))
    out[:, : vectors.shape[1]] = vectors
    return out


def encoded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector its codes (``LEVELS`` runs of 64-bit words), its length along each of
    them, and the length of what they leave."""
    rest, codes, along = padded(vectors), [], []
    root = np.sqrt(rest.shape[1])
    for level in range(LEVELS):
        rest = rest @ rotation(rest.shape[1], level)
        codes.append(np.packbits(rest > 0, axis=1, bitorder="little").view(np.uint64))
        along.append(np.abs(rest).sum(1) / root)
        rest -= np.where(rest > 0, 1, -1) * (along[-1] / root)[:, None]
    return np.hstack(codes), np.stack(along, 1), np.linalg.norm(rest, axis=1)


class Asked:
    """An anchor's vector, rotated as the codes are and rounded to ``QUERY_BITS`` bits."""

    def __init__(self, vector: np.ndarray):
        self.vector, self.length = vector, np.linalg.norm(vector.astype(float))
        turned, self.levels = padded(vector[None].astype(float))[0], []
        for level in range(LEVELS):
            turned = turned @ rotation(len(turned), level)
            least = turned.min()
            step = (turned.max() - least) / (2**QUERY_BITS - 1) or 1.0
            steps = np.rint((turned - least) / step).astype(np.uint8)
            near = least + step * steps
            planes = [np.packbits(steps >> bit & 1, bitorder="little").view(np.uint64) for bit in range(QUERY_BITS)]
            self.levels.append((least, step, planes, near.sum(), np.linalg.norm(turned - near)))


class Coded:
    """Vectors of a block with their codes, to bound their scores with an anchor."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, along: np.ndarray, rest: np.ndarray):
        self.ids, self.vectors, self.along, self.rest = ids, vectors, along.T, rest
        self.words = np.ascontiguousarray(codes.T).reshape(LEVELS, -1, len(ids))
        self.ones = np.bitwise_count(self.words).sum(1, dtype=np.int64)

    def intervals(self, asked: Asked) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each row with an anchor."""
        root = np.sqrt(64 * self.words.shape[1])
        middle, reach = np.zeros(len(self.ids)), (self.rest + SLACK * self.along[0]) * asked.length + SLACK
        for words, ones, along, (least, step, planes, total, off) in zip(self.words, self.ones, self.along, asked.levels, strict=True):
            shared = np.zeros(len(self.ids), np.int32)
            for bit, plane in enumerate(planes):
                for held, own in zip(words, plane, strict=True):
                    shared += np.bitwise_count(held & own) * np.int32(1 << bit)
            middle += along * ((2 * (least * ones + step * shared) - total) / root)
            reach += along * off
        return middle - reach, middle + reach

    def scores(self, places: np.ndarray, asked: Asked) -> np.ndarray:
        return self.vectors[places] @ asked.vector


def kth_highest(values: np.ndarray, k: int) -> float:
    """The ``k``-th highest value, or minus infinity if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def first_by_score(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def best_matches(rows: Coded, own: int, asked: Asked, k: int) -> list[tuple[int, int]]:
    """Id and score of the ``k`` rows with the highest scores, the anchor itself left out."""
    low, high = rows.intervals(asked)
    others = rows.ids != own
    may = np.flatnonzero(others & (high >= kth_highest(low[others], k)))
    scores = rows.scores(may, asked)
    return [(int(rows.ids[may[x]]), int(scores[x])) for x in first_by_score(scores, rows.ids[may], k)]


def best_below(rows: Coded, asked: Asked, ceilings: list[int], k: int, percent: tuple[int, int]) -> list[list[tuple[int, int]]]:
    """For each ceiling, the ``k`` best rows with scores between the two shares of it."""
    low, high = rows.intervals(asked)
    spans = [(percent[0] * int(c), percent[1] * int(c)) for c in ceilings]
    needed = np.zeros(len(rows.ids), bool)
    for least, most in spans:
        inside = (low * 100 >= least) & (high * 100 <= most)
        needed |= (low * 100 <= most) & (high * 100 >= least) & (high >= kth_highest(low[inside], k))
    may = np.flatnonzero(needed)
    scores, ids, out = rows.scores(may, asked), rows.ids[may], []
    for least, most in spans:
        fits = np.flatnonzero((scores * 100 >= least) & (scores * 100 <= most))
        out.append([(int(ids[fits[x]]), int(scores[fits[x]])) for x in first_by_score(scores[fits], ids[fits], k)])
    return out


def _met(table: DataFrame, anchors: DataFrame, width: int, search: Callable, result: str) -> DataFrame:
    """Let each anchor meet all rows of ``table``, in blocks of bounded size.

    ``search`` gets an anchor's row and vector, and the ``Coded`` rows of the block with its
    label and with others; it returns result rows.
    """
    n, asked = table.count(), anchors.count()
    blocks = -(-n // max(256, min(BLOCK_ROWS, BLOCK_VALUES // width)))
    anchor_blocks = -(-asked // ANCHOR_ROWS)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(max(0, count - 1))))
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count))).cast("int")
    none = F.lit(None).cast(anchors.schema["positives"].dataType)
    held = table.select("*", none.alias("positives"), F.lit(False).alias("asks"), part(blocks).alias("block"), every(anchor_blocks).alias("anchor_block"))
    asking = anchors.select("*", F.lit(True).alias("asks"), every(blocks).alias("block"), part(anchor_blocks).alias("anchor_block"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        held = rows[~rows["asks"]]
        vectors = np.frombuffer(b"".join(held["v"]), np.int64).reshape(len(held), width)
        codes = np.frombuffer(b"".join(held["code"]), np.uint64).reshape(len(held), -1)
        along = np.frombuffer(b"".join(held["along"]), float).reshape(len(held), LEVELS)
        columns = (held["vec_id"].to_numpy(), vectors, codes, along, held["rest"].to_numpy())
        labels = held["label"].to_numpy()
        groups = lambda same: Coded(*(x[same] for x in columns))
        found = []
        for label, own in rows[rows["asks"]].groupby("label"):
            like, unlike = groups(labels == label), groups(labels != label)
            own_vectors = np.frombuffer(b"".join(own["v"]), np.int64).reshape(len(own), width)
            for row, vector in zip(own.itertuples(), own_vectors, strict=True):
                found += search(row, Asked(vector), like, unlike)
        return pd.DataFrame(found, columns=[x.split()[0] for x in result.split(", ")])

    return held.unionByName(asking).groupBy("anchor_block", "block").applyInPandas(compare, result)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``vectors`` has ``vec_id`` (unique integers), ``embedding`` and ``label``; components count as
    floor(``scale`` * x), and a score is the inner product with the anchor. An anchor's
    positives are its ``positives`` best rows of the same label. For each, the ``negatives`` best
    rows of other labels are returned whose scores lie between the two ``percent`` of the
    positive's score: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Ties go to the smaller id, and there may be fewer rows.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.
    Where lengths differ, missing components count as 0. Rows with equal ids count one by
    one, but never as their own positives. Other columns are ignored.
    """
    ints = quantised(F.col("embedding"), scale).alias("v")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), ints, is_anchor.alias("asks"))
    rows = rows.where("vec_id is not null and label is not null and v is not null")
    width = max(1, rows.agg(F.max(F.size("v"))).first()[0] or 0)
    rows = rows.withColumn("v", F.expr(f"concat(v, array_repeat(0D, {width} - size(v)))"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
            codes, along, rest = encoded(v)
            packed = [pa.array([x.tobytes() for x in y], pa.binary()) for y in (v.astype(np.int64), codes, along)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in (0, 1, 3)), *packed, pa.array(rest)], names)

    names = ["vec_id", "label", "asks", "v", "code", "along", "rest"]
    coded = stored(rows.mapInArrow(encode, "vec_id long, label long, asks boolean, v binary, code binary, along binary, rest double"), "vector-codes")
    table, anchors = coded.drop("asks"), coded.where("asks").drop("asks")

    def find_positives(row, asked, like, unlike):
        return [(row.vec_id, *x) for x in best_matches(like, row.vec_id, asked, positives)]

    def find_negatives(row, asked, like, unlike):
        ceilings = [x["score"] for x in row.positives]
        below = best_below(unlike, asked, ceilings, negatives, percent)
        return [(row.vec_id, p["vec_id"], n, p["score"], s) for p, own in zip(row.positives, below, strict=True) for n, s in own]

    nobody = F.array().cast("array<struct<vec_id:long,score:long>>").alias("positives")
    near = _met(table, anchors.select("*", nobody), width, find_positives, "anchor_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = near.withColumn("rank", rank).where(F.col("rank") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asking = stored(anchors.join(best, "vec_id"), "anchors")
    found = _met(table, asking, width, find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.select("anchor_id", "positive_id", rank.alias("rank"), "negative_id", "positive_score", "negative_score").where(F.col("rank") <= negatives)
