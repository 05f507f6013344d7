"""Exact removal of passages that occurred earlier in the corpus.

The corpus is parsed into phrases: the least rolling hash among the short strings of
each window names the window, and neighbouring windows of one name form a phrase.
Equal windows have equal names wherever they stand, so the parse doesn't depend on
document borders or on what was removed elsewhere. Most names occur once and need no
further look. A phrase whose whole text occurred earlier goes at once. Only phrases
that share a name but not their text make up the dictionary. Its suffix array, built by
prefix doubling up to the length of a window, brings equal windows together; the parse
gives these back their order in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.shared import stored
from tavola.llm.text_bytes import Rolling, Texts, mixed, slices

NAMES = 64
PACK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
NARROW = 6
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


@dataclass
class Phrases:
    """Phrases in corpus order: first and last window start (positions in the pack),
    name, hash of the whole text, and whether a window may recur inside the phrase."""

    first: np.ndarray
    last: np.ndarray
    name: np.ndarray
    text: np.ndarray
    inner: np.ndarray


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours; ``width`` is a power of two."""
    step = 1
    while step < width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return x


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Rank of each key, equal for equal ones."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.zeros(len(keys), np.uint32)
    new[1:] = keys[1:] != keys[:-1]
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(new, dtype=np.uint32)
    return ranks


def suffix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Where the suffix from each byte stands in the order of all suffixes, compared by
    their first ``width`` bytes; equal ones share a rank. Each step joins the ranks of two
    shorter prefixes, which overlap in the last one."""
    known = min(8, width)
    keys = np.zeros(len(data), np.uint64)
    for k in range(min(known, len(data))):
        keys[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    ranks = _ranks(keys)
    while known < width:
        step = min(known, width - known)
        keys = ranks.astype(np.uint64) << np.uint64(32)
        keys[:-step] |= ranks[step:]
        ranks, known = _ranks(keys), known + step
    return ranks


def phrases_of(texts: Texts, width: int) -> Phrases:
    rolling = Rolling(texts.data)
    short = rolling.windows(width - NAMES + 1)
    if len(texts.data) < width:
        return Phrases(*(np.zeros(0, x) for x in (np.int64, np.int64, np.uint64, np.uint64, bool)))
    name = _least(short, NAMES)
    inside = np.ones(len(name) + 1, bool)
    for bound in texts.bounds[1:]:
        inside[max(0, bound - width + 1) : bound] = False
    inside[-1] = False
    same = np.zeros(len(name) + 1, bool)
    same[1:-1] = (name[1:] == name[:-1]) & inside[1:-1] & inside[:-2]
    first = np.flatnonzero(inside & ~same)
    last = np.flatnonzero(inside[:-1] & ~same[1:])
    # A window can only recur in its phrase if the name goes on after the string that
    # gave it has left.
    goes_on = np.flatnonzero(same[1:-1] & (short[: len(name) - 1] == name[:-1]))
    inner = np.zeros(len(first), bool)
    inner[np.searchsorted(first, goes_on, "right") - 1] = True
    # Minima crowd near zero; mixed again, they spread evenly over the buckets.
    return Phrases(first, last, mixed(name[first]), rolling.spans(first, last + width), inner)


def _unpacked(row: pd.Series | dict) -> pa.Array:
    """The texts of a pack."""
    bounds = np.asarray(row["bounds"], np.int64)
    data = pa.Codec("zstd").decompress(row["data"], int(bounds[-1])) if bounds[-1] else pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.tobytes()), data])


def _phrases(row: pd.Series | dict, width: int) -> tuple[np.ndarray, Phrases]:
    """Bytes and phrases of a pack."""
    texts, parts, at = _unpacked(row), [], 0
    for part in slices(texts):
        own = phrases_of(part, width)
        own.first, own.last, at = own.first + at, own.last + at, at + len(part.data)
        parts.append(own)
    joined = Phrases(*(np.concatenate([getattr(p, x) for p in parts]) for x in Phrases.__dataclass_fields__))
    return np.frombuffer(texts.buffers()[2], np.uint8)[: int(row["bounds"][-1])], joined


def _narrow(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8)[:, :NARROW].tobytes()


def _wide(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // NARROW, 8), np.uint8)
    out[:, :NARROW] = np.frombuffer(data, np.uint8).reshape(-1, NARROW)
    return out.view(np.uint64).ravel()


def packs(docs: DataFrame) -> DataFrame:
    """Documents in packs of a few MB of text, in order of their ids in each pack."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch = batch.sort_by("doc_id")
            for texts in slices(batch.column(1), PACK_BYTES):
                ids = batch.column(0)[texts.first : texts.first + len(texts)].to_pylist()
                data = pa.Codec("zstd", 3).compress(texts.data.tobytes(), asbytes=True)
                yield pa.RecordBatch.from_pylist([{"pack": number, "ids": ids, "bounds": texts.bounds.tolist(), "data": data}], pa.schema([("pack", pa.int64()), ("ids", pa.list_(pa.int64())), ("bounds", pa.list_(pa.int64())), ("data", pa.binary())]))
                number += 1

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return stored(rows.mapInArrow(pack, "pack long, ids array<long>, bounds array<long>, data binary"), "packs")


def _by_bucket(name: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (name >> np.uint64(40)).astype(np.int64) * buckets >> 24
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return ((k, order[edges[k] : edges[k + 1]]) for k in range(buckets) if edges[k] < edges[k + 1])


def _ids_of(row: pd.Series | dict, at: np.ndarray) -> np.ndarray:
    return np.asarray(row["ids"], np.int64)[np.searchsorted(np.asarray(row["bounds"]), at, "right") - 1]


def judged_phrases(packed: DataFrame, width: int, buckets: int) -> DataFrame:
    """For each pack, the phrases whose whole text occurred earlier (``gone``) and those
    that share a name with another text (``open``), as numbers within the pack."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                _, own = _phrases(row, width)
                ids = _ids_of(row, own.first)
                out = [
                    {"bucket": k, "pack": row["pack"], "number": at.astype(np.uint32).tobytes(), "name": _narrow(own.name[at]), "text": _narrow(own.text[at]), "ids": ids[at].tobytes()}
                    for k, at in ((k, _first_texts(own, at)) for k, at in _by_bucket(own.name, buckets))
                ]
                yield pa.RecordBatch.from_pylist(out, pa.schema([("bucket", pa.int32()), ("pack", pa.int64()), *((x, pa.binary()) for x in ("number", "name", "text", "ids"))]))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        name, text = (np.concatenate([_wide(x) for x in rows[c]]) for c in ("name", "text"))
        ids = np.concatenate([np.frombuffer(x, np.int64) for x in rows["ids"]])
        counts = rows["number"].map(len).to_numpy() // 4
        pack = np.repeat(rows["pack"].to_numpy(), counts)
        order = np.lexsort((pack, ids, text, name))
        new_name, new_text = np.ones((2, len(order)), bool)
        new_name[1:] = name[order][1:] != name[order][:-1]
        new_text[1:] = new_name[1:] | (text[order][1:] != text[order][:-1])
        group = np.cumsum(new_name) - 1
        verdict = np.zeros(len(order), np.uint8)
        verdict[order] = np.where(new_text, np.bincount(group, new_text)[group] > 1, 2)
        ends = np.cumsum(counts)
        out = []
        for k, end in enumerate(ends):
            own, number = verdict[end - counts[k] : end], np.frombuffer(rows["number"].iat[k], np.uint32)
            if own.any():
                out.append((rows["pack"].iat[k], number[own == 2].tobytes(), number[own == 1].tobytes()))
        return pd.DataFrame(out, columns=["pack", "gone", "open"])

    sent = packed.mapInArrow(send, "bucket int, pack long, number binary, name binary, text binary, ids binary")
    return sent.groupBy("bucket").applyInPandas(judge, "pack long, gone binary, open binary")


def _first_texts(own: Phrases, at: np.ndarray) -> np.ndarray:
    """Of phrases with equal name and text, the first in the pack."""
    _, first = np.unique(own.name[at] ^ (own.text[at] * np.uint64(3)), return_index=True)
    return at[np.sort(first)]


def _numbers(rows: pd.DataFrame, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in rows[column] if x is not None), np.uint32).astype(np.int64)


def _verdicts(own: Phrases, judged: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Which phrases are gone, and which are open. The later of equal phrases in one
    pack are gone; one that may repeat itself is open even if its name occurs once."""
    _, first = np.unique(own.name ^ (own.text * np.uint64(3)), return_index=True)
    gone = np.ones(len(own.first), bool)
    gone[first] = False
    gone[_numbers(judged, "gone")] = True
    is_open = own.inner.copy()
    is_open[_numbers(judged, "open")] = True
    return gone, is_open & ~gone


def repeated_windows(packed: DataFrame, judged: DataFrame, width: int, buckets: int) -> DataFrame:
    """For each pack, the windows of open phrases that occurred earlier."""

    def send(packs: pd.DataFrame, judged: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in packs.to_dict("records"):
            data, own = _phrases(row, width)
            chosen = np.flatnonzero(_verdicts(own, judged)[1])
            ids = _ids_of(row, own.first[chosen])
            for k, at in _by_bucket(own.name[chosen], buckets):
                which = chosen[at]
                texts = b"".join(data[a : b + width].tobytes() for a, b in zip(own.first[which], own.last[which], strict=True))
                out.append((k, row["pack"], own.first[which].astype(np.uint32).tobytes(), (own.last - own.first)[which].astype(np.uint32).tobytes(), ids[at].tobytes(), texts))
        return pd.DataFrame(out, columns=["bucket", "pack", "start", "more", "ids", "texts"])

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        start, more = (np.concatenate([np.frombuffer(x, np.uint32).astype(np.int64) for x in rows[c]]) for c in ("start", "more"))
        ids = np.concatenate([np.frombuffer(x, np.int64) for x in rows["ids"]])
        pack = np.repeat(rows["pack"].to_numpy(), rows["start"].map(len).to_numpy() // 4)
        phrase = np.repeat(np.arange(len(start)), more + 1)
        inside = np.arange(len(phrase)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
        place = start[phrase] + inside
        begin = np.cumsum(more + width) - more - width
        window = suffix_ranks(np.frombuffer(b"".join(rows["texts"]), np.uint8), width)[begin[phrase] + inside]
        # Dictionary order of the windows, and for equal ones the order of the parse.
        order = np.lexsort((place, pack[phrase], ids[phrase], window))
        later = np.flatnonzero(window[order][1:] == window[order][:-1]) + 1
        again = order[later]
        again = again[np.argsort(pack[phrase[again]], kind="stable")]
        owner = pack[phrase[again]]
        edges = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else []
        return pd.DataFrame({"pack": owner[edges] if len(owner) else [], "places": [x.astype(np.uint32).tobytes() for x in np.split(place[again], edges[1:])] if len(owner) else []})

    sent = packed.groupBy("pack").cogroup(judged.groupBy("pack")).applyInPandas(send, "bucket int, pack long, start binary, more binary, ids binary, texts binary")
    return sent.groupBy("bucket").applyInPandas(sort, "pack long, places binary")


def without_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every byte that lies in a ``width``-byte string that also starts earlier,
    in a document with a smaller id or further ahead in the same one.

    ``docs`` has ``doc_id`` (unique integers) and ``text``, taken as UTF-8 bytes. Strings
    are judged on the input and never cross documents. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes; a
    cut may fall inside a character). Null and empty texts have no bytes; rows with a
    null id are left out; of repeated rows, one counts as the earliest; other columns are
    ignored.
    """
    packed = packs(docs)
    total = packed.agg(F.sum(F.element_at("bounds", -1))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    judged = stored(judged_phrases(packed, width, buckets), "phrases")
    found = judged.withColumn("places", F.lit(None).cast("binary")).unionByName(repeated_windows(packed, judged, width, buckets), allowMissingColumns=True)

    def cut(packs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in packs.to_dict("records"):
            data, own = _phrases(row, width)
            gone = np.flatnonzero(_verdicts(own, found)[0])
            places = _numbers(found, "places")
            edge = np.zeros(len(data) + 1, np.int32)
            np.add.at(edge, np.concatenate((own.first[gone], places)), 1)
            np.add.at(edge, np.concatenate((own.last[gone], places)) + width, -1)
            removed = np.cumsum(edge[:-1], dtype=np.int32) > 0
            for doc_id, a, b in zip(row["ids"], row["bounds"][:-1], row["bounds"][1:], strict=True):
                off = removed[a:b]
                n = int(off.sum())
                spans = int(np.count_nonzero(off[1:] & ~off[:-1]) + off[0]) if n else 0
                out.append((doc_id, b - a, n, spans, data[a:b][~off].tobytes() if n else data[a:b].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return packed.groupBy("pack").cogroup(found.groupBy("pack")).applyInPandas(cut, RESULT)

