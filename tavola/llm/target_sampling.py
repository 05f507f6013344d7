"""Draws the documents of a corpus that look most like a target text collection.

Words and word pairs are hashed into buckets. A bucket's gain tells how much more
common it is in the target than in the corpus, and a document weighs the mean gain of
its features. Random noise on the weights turns the highest scores into a sample
without replacement, in which a document's chance grows with its weight (importance
resampling; Xie et al., 2023).

The best scores are found by a distributed quickselect: a few random keys cut the rows
that are still in question, an exact count of the rows before and at each key tells
where the last winner lies, and only those between two keys stay in question. No task
sorts the corpus; only the winners are sorted, to be ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.shared import stored
from tavola.operators.ranking import global_rank

# Digits, a-z (A-Z in lower case) and all non-ASCII bytes make words, others part them.
_SPACED = bytes(x + 32 if 0x41 <= x <= 0x5A else x if 0x30 <= x <= 0x39 or 0x61 <= x <= 0x7A or x >= 0x80 else 32 for x in range(256))
PIECE_BYTES = 1 << 20
PIVOTS = 32


def feature_buckets(text: bytes | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and the bucket of every word and pair of neighbouring words, of
    about ``PIECE_BYTES`` of a text at a time."""
    plain, at, last = (text or b"").translate(_SPACED), 0, None
    while at < len(plain):
        end = plain.find(b" ", at + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        words = plain[at:end].split()
        at = end
        if words:
            single = [crc32(x) for x in words]
            before = [crc32(b" ", x) for x in ([] if last is None else [last]) + single[:-1]]
            pairs = map(crc32, words[len(words) - len(before) :], before)
            last = single[-1]
            yield len(words), np.array([*single, *pairs], np.int64) % buckets


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counts.collect():  # one row for each bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded
    down; every bucket counts one feature more than it has."""
    buckets, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    gain = lambda s, t: math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
    return np.array([gain(s, t) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def before(rows_score: Column, rows_id: Column, score: int, doc_id: int) -> Column:
    """Whether a row comes before the key: higher scores do, then smaller ids."""
    return (rows_score > score) | ((rows_score == score) & (rows_id < doc_id))


def kth_key(rows: DataFrame, k: int) -> tuple[int, int]:
    """Score and id of the ``k``-th row (from 1) by falling score, then rising id.

    ``rows`` (``doc_id``, ``score``, no nulls) must have at least ``k`` rows and be read
    from a table. Each round reads the rows still in question and leaves about one in
    ``PIVOTS`` of them. Repeated rows share a key.
    """
    score, doc_id = F.col("score"), F.col("doc_id")
    rest, turn = rows, 0
    while True:
        turn += 1
        drawn = rest.select("score", "doc_id").orderBy(F.xxhash64("doc_id", F.lit(turn)), "doc_id").limit(PIVOTS).collect()
        pivots = sorted({(r.score, r.doc_id) for r in drawn}, key=lambda x: (-x[0], x[1]))
        sides = [(F.count_if(before(score, doc_id, *p)), F.count_if((score == p[0]) & (doc_id == p[1]))) for p in pivots]
        counts = rest.agg(*[x for side in sides for x in side]).first()
        ahead, done = None, 0
        for pivot, less, equal in zip(pivots, counts[::2], counts[1::2], strict=True):
            if less >= k:
                rest = rest.where(before(score, doc_id, *pivot))
                break
            if less + equal >= k:
                return pivot
            ahead, done = pivot, less + equal
        if ahead:
            rest, k = rest.where(~before(score, doc_id, *ahead) & ~((score == ahead[0]) & (doc_id == ahead[1]))), k - done


def resampling_scores(docs: DataFrame, target: DataFrame, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document.

    Both tables need ``text``, ``docs`` also an integer ``doc_id``. Texts that are null,
    empty or without words have no features and weigh 0. The noise depends on ``seed`` and
    the id only. A null id gives a null score. Repeated rows are scored alike.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, len(batch)), np.int64)
            for k, text in enumerate(batch.column(1)):
                total = 0
                for n_words, found in feature_buckets(text.as_py(), buckets):
                    out[:2, k] += n_words, len(found)
                    total += int(gains[found].sum())
                out[2, k] = total // max(1, int(out[1, k]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    weights = rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2**32)))
    return weights.withColumn("score", F.col("weight") + noise)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """``resampling_scores`` with the ``rank`` (from 1) of the documents drawn.

    Of the documents with an id and at least ``min_words`` words, ``percent`` in a hundred are
    drawn (rounded down): those with the highest scores, ties to the smaller id. Other
    documents have a null rank. Repeated rows count one by one, and any of them may be the
    last one drawn.
    """
    scored = stored(resampling_scores(docs, target, buckets, seed), "resampling-scores")
    takes_part = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    k = scored.where(takes_part).count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select("*", unranked)
    last = kth_key(scored.where(takes_part), k)
    wins = takes_part & (before(F.col("score"), F.col("doc_id"), *last) | ((F.col("score") == last[0]) & (F.col("doc_id") == last[1])))
    ranked = global_rank(scored.where(wins), [F.desc("score"), F.asc("doc_id")], "rank", rank_type="long")
    # Copies of the last winner may go beyond the number to draw.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.unionByName(scored.where(~F.coalesce(wins, F.lit(False))).select("*", unranked))


def drawn_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns; ids must be unique."""
    drawn = resample(docs, target, **settings).where(F.col("rank").isNotNull())
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
