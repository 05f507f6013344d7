"""Exact n-gram Jaccard join through groups of similar documents.

Two documents link when their sets of word n-grams are similar enough. Most
documents share too few n-grams with the rest of the corpus to link with anything,
which one pass over all n-grams shows. The others are partitioned into groups of
similar documents. A group's token union bounds how much any member can share with a
document, so a document is compared only with groups whose union holds enough of it.
Inside an opened group, overlaps are products of a token matrix, and a task returns
how documents hang together there, never their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.components import components
from tavola.llm.shared import stored
from tavola.llm.text_bytes import Texts, mixed, slices, words

# Words end at these bytes: space, tab, newline, vertical tab, form feed, return.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

PACK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
TOKEN_BYTES = 6
MARKS = 16
ROUNDS = 4
BLOCK_ROWS = 1000


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct n-gram of each text, by text and hash.
    A text of fewer than ``width`` words has its whole word sequence as one."""
    found = words(texts, IS_WORD)
    count = np.diff(found.word_bounds)
    owners, hashes = [], []
    for n in range(1, width + 1):
        if n < width and not (count == n).any():
            continue
        first, own = found.grams(n)
        text = np.searchsorted(found.word_bounds, first, "right") - 1
        whole = count[text] == n if n < width else slice(None)
        owners.append(text[whole])
        hashes.append(own[whole])
    owner, token = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((token, owner))
    owner, token = owner[order], token[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], token[new]


def packed_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows and ``shingle_sets`` of about ``PACK_BYTES`` of text
    at a time. Texts are hashed in smaller slices, whose arrays need little memory."""
    first, rows, size, parts = 0, 0, 0, []
    for texts in slices(column):
        owner, token = shingle_sets(texts, width)
        parts.append((owner + rows, token))
        rows, size = rows + len(texts), size + len(texts.data)
        if size >= PACK_BYTES or first + rows == len(column):
            yield first, rows, *(np.concatenate(x) for x in zip(*parts, strict=True))
            first, rows, size, parts = first + rows, 0, 0, []


def _narrow(tokens: np.ndarray) -> bytes:
    """The low bytes of each token; its bucket tells the rest of what matters."""
    return np.ascontiguousarray(tokens).view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def _wide(data: bytes, bucket: int) -> np.ndarray:
    out = np.zeros((len(data) // TOKEN_BYTES, 8), np.uint8)
    out[:, :TOKEN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    return out.view(np.uint64).ravel() | np.uint64((bucket & 0xFFFF) << 8 * TOKEN_BYTES)


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of its ``size`` tokens a set must share with any set it links with."""
    return -(-size * percent // 100)


def shared_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id`` and ``n_shingles`` of every document. Those that may link also get
    ``tokens``, their n-grams that occur in other documents too, rarest first, and
    ``marks``, min-hashes of these.

    Tasks send n-grams as packed arrays, by ranges of the hash, to be counted, and get
    back those that occur twice. ``docs`` has to be read from a table, so that a lost
    task finds the same rows again.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, n, owner, token in packed_sets(batch.column(1), width):
                bucket = (token >> np.uint64(40)).astype(np.int64) * buckets >> 24
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = [(-1 - pack, pack, batch.column(0)[first : first + n].cast(pa.int64()), np.bincount(owner, minlength=n), b"")]
                for k in range(buckets):
                    own = order[edges[k] : edges[k + 1]]
                    if len(own):
                        rows.append((k, pack, None, np.bincount(owner[own], minlength=n), _narrow(token[own])))
                pack += 1
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
                columns = [pa.array([x.to_pylist() if isinstance(x, pa.Array) else x for x in column], kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "pack", "ids", "sizes", "tokens"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["bucket"].iat[0])
        if bucket < 0:
            return rows.assign(owners=b"", often=b"")
        tokens = np.concatenate([_wide(x, bucket) for x in rows["tokens"]])
        _, at, times = np.unique(tokens, return_inverse=True, return_counts=True)
        times, begin, out = times[at], 0, []
        for pack, sizes in zip(rows["pack"], rows["sizes"], strict=True):
            owner = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            own = slice(begin, begin + len(owner))
            begin += len(owner)
            twice = times[own] > 1
            if twice.any():
                out.append((bucket, pack, None, None, tokens[own][twice].tobytes(), owner[twice].tobytes(), times[own][twice].astype(np.uint32).tobytes()))
        return pd.DataFrame(out, columns=["bucket", "pack", "ids", "sizes", "tokens", "owners", "often"])

    def collect(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["bucket"] < 0].iloc[0]
        token, owner, often = (np.frombuffer(b"".join(rows[x]), kind) for x, kind in (("tokens", np.uint64), ("owners", np.uint32), ("often", np.uint32)))
        order = np.lexsort((token, often, owner))
        token, owner = token[order], owner[order]
        sizes = np.asarray(head["sizes"], np.int64)
        edges = np.searchsorted(owner, np.arange(len(sizes) + 1))
        may = (np.diff(edges) >= least_overlap(sizes, percent)) & (sizes > 0)
        own = [token[edges[k] : edges[k + 1]] if may[k] else None for k in range(len(sizes))]
        seeds = mixed(np.arange(1, MARKS + 1, dtype=np.uint64))
        marks = [None if x is None else np.array([mixed(x ^ seed).min() for seed in seeds]).view(np.int64) for x in own]
        return pd.DataFrame({"doc_id": head["ids"], "n_shingles": sizes, "tokens": [None if x is None else x.view(np.int64) for x in own], "marks": marks})

    packs = "bucket long, pack long, ids array<long>, sizes array<int>, tokens binary"
    sent = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(send, packs)
    counted = sent.groupBy("bucket").applyInPandas(count, f"{packs}, owners binary, often binary")
    return counted.groupBy("pack").applyInPandas(collect, "doc_id long, n_shingles long, tokens array<long>, marks array<long>")


def grouped(sets: DataFrame) -> DataFrame:
    """Partition sets into groups of similar ones: ``doc_id``, ``group``.

    In each round, sets with an equal min-hash meet; those that agree with the first
    of them in half of all marks join its group. The rest go on to the next round, and
    in the end each of them is a group of its own.
    """
    rest, groups = stored(sets.select("doc_id", "marks"), "marks"), None
    for k in range(ROUNDS):
        key = F.col("marks")[k].alias("key")
        first = rest.groupBy(key).agg(F.min(F.struct("doc_id", "marks")).alias("first"))
        agree = F.aggregate(F.zip_with("marks", "first.marks", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
        met = rest.withColumn("key", key).join(first, "key").select("doc_id", "marks", F.col("first.doc_id").alias("group"), (2 * agree >= MARKS).alias("near"))
        # A first set stays free unless others join it, so that it may join others later.
        met = stored(met, "met")
        joined = met.where("near and doc_id != group").select("doc_id", "group")
        heads = joined.select(F.col("group").alias("doc_id")).distinct()
        joined = joined.union(heads.select("doc_id", F.col("doc_id").alias("group")))
        groups = joined if groups is None else groups.union(joined)
        rest = stored(rest.join(joined, "doc_id", "left_anti"), "marks")
    return stored(groups.union(rest.select("doc_id", F.col("doc_id").alias("group"))), "groups")


def opened(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links inside one block of a group and between it and its visitors.

    Members are compared with each other and with the visitors. Of all links, only
    those from each document to the smallest one it hangs together with are returned.
    """
    ids, n, member = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy(), rows["member"].to_numpy()
    lengths = rows["tokens"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), lengths)
    _, token = np.unique(np.concatenate(rows["tokens"].to_numpy()), return_inverse=True)
    union = np.zeros(token.max() + 1, bool)
    union[token[member[owner]]] = True
    fits = member | (np.bincount(owner, union[token], len(rows)) >= least_overlap(n, percent))
    # Only tokens of at least two documents can add to an overlap.
    often = np.bincount(token[fits[owner]], minlength=len(union)) > 1
    kept = fits[owner] & often[token]
    owner, token = owner[kept], (np.cumsum(often) - 1)[token[kept]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    rows_of = np.flatnonzero(fits)
    place = np.cumsum(fits) - 1
    members = np.flatnonzero(member[rows_of])
    overlap = np.zeros((len(rows_of), len(members)), np.float32)
    step = 2048
    for low in range(0, int(often.sum()), step):
        a, b = np.searchsorted(token, (low, low + step))
        part = np.zeros((len(rows_of), step), np.float32)
        part[place[owner[a:b]], token[a:b] - low] = 1
        overlap += part @ part[members].T
    size = n[rows_of]
    linked = 100 * overlap.astype(np.int64) >= percent * (size[:, None] + size[None, members] - overlap.astype(np.int64))
    linked[members, np.arange(len(members))] = True
    label, before = ids[rows_of].copy(), None
    far = np.iinfo(np.int64).max
    while before is None or (label != before).any():
        before = label.copy()
        least = np.where(linked, label[:, None], far).min(0)
        label[members] = np.minimum(label[members], least)
        label = np.minimum(label, np.where(linked, label[members][None, :], far).min(1))
    return pd.DataFrame({"a": ids[rows_of], "b": label})[ids[rows_of] != label]


def dealt(groups: DataFrame, visits: DataFrame, block_rows: int) -> DataFrame:
    """Where documents are compared: ``doc_id``, ``host``, ``block``, ``guests``, ``member``.

    ``groups`` has ``doc_id`` and ``group``; ``visits`` has ``group`` and the ``host``
    group it visits. Members and visitors of a host are dealt into blocks of about
    ``block_rows``. Each ``host``, ``block`` and ``guests`` holds one block of members
    and at most one of visitors, however large a group is or however many visit it.
    """
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    count = lambda n: F.ceil(n / block_rows).cast("int")
    visitors = visits.join(sizes, "group").groupBy("host").agg(count(F.sum("n")).alias("guest_blocks"))
    blocks = sizes.select(F.col("group").alias("host"), count(F.col("n")).alias("blocks")).join(visitors, "host", "left")
    blocks = blocks.withColumn("guest_blocks", F.greatest(F.coalesce("guest_blocks", F.lit(1)), F.lit(1)))
    block = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    at_home = groups.withColumnRenamed("group", "host").join(blocks, "host").withColumn("own", block("blocks"))
    away = groups.join(visits, "group").join(blocks, "host").withColumn("guests", block("guest_blocks"))
    # Blocks of other groups count from 0; a later block of the host itself is -1 - its number.
    later = F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k > F.col("own")), lambda k: -1 - k)
    meets = F.concat(F.sequence(F.lit(0), F.col("guest_blocks") - 1), later)
    before = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k < F.col("own"))
    return (
        at_home.select("doc_id", "host", F.col("own").alias("block"), F.explode(meets).alias("guests"), F.lit(True).alias("member"))
        .union(at_home.select("doc_id", "host", F.explode(before), -1 - F.col("own"), F.lit(False)))
        .union(away.select("doc_id", "host", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "guests", F.lit(False)))
    )


def links(sets: DataFrame, percent: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Enough links between ``sets`` (``doc_id``, ``n_shingles``, ``tokens``, ``marks``)
    to connect all that hang together."""
    groups = grouped(sets)
    # Two linked sets share one of their rarest tokens, since leaving out all of these
    # leaves too few. So groups meet where such tokens do.
    rarest = F.expr(f"slice(tokens, 1, cast(greatest(0, size(tokens) - ceil(n_shingles * {percent} / 100) + 1) as int))")
    heads = sets.select("doc_id", F.explode(rarest).alias("token")).join(groups, "doc_id").select("token", "group").distinct()
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    heads = stored(heads.withColumn("meets", F.count("*").over(Window.partitionBy("token"))).where("meets > 1").select("token", "group"), "heads")
    meets = heads.join(heads.withColumnRenamed("group", "other"), "token").where("group < other").select("group", "other").distinct()
    sized = meets.join(sizes, "group").join(sizes.toDF("other", "n_other"), "other")
    # The smaller group visits the larger one.
    larger = F.col("n") >= F.col("n_other")
    visits = stored(sized.select(F.when(larger, F.col("other")).otherwise(F.col("group")).alias("group"), F.when(larger, F.col("group")).otherwise(F.col("other")).alias("host")), "visits")
    alone = sizes.where("n = 1").select(F.col("group").alias("host")).join(visits.select("host").distinct(), "host", "left_anti")
    rows = dealt(groups, visits, block_rows).join(alone, "host", "left_anti").join(sets.select("doc_id", "n_shingles", "tokens"), "doc_id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return opened(rows, percent) if rows["member"].any() else pd.DataFrame({"a": [], "b": []})

    return rows.groupBy("host", "block", "guests").applyInPandas(compare, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents that near-duplicate links connect.

    ``docs`` has ``doc_id`` (unique integers) and ``text``. A document's set holds its
    distinct runs of ``width`` words after A-Z became a-z; documents link when the
    intersection of their sets is at least ``percent`` hundredths of the union. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.
    Null, empty and blank texts have no n-grams and link with nothing; rows with a null
    id are left out; repeated rows each give a row; other columns are ignored.
    """
    rows = stored(shared_shingles(docs, width, percent), "shingles")
    may = rows.where("tokens is not null")
    # Equal sets are one set from here on.
    whole = F.size("tokens") == F.col("n_shingles")
    same = F.when(whole, F.struct(F.xxhash64("tokens"), F.xxhash64(F.lit(1), "tokens"), "n_shingles"))
    keyed = may.select("doc_id", same.alias("same")).where("same is not null")
    first = keyed.groupBy("same").agg(F.min("doc_id").alias("first"))
    copies = stored(keyed.join(first, "same").where("doc_id != first").select("doc_id", "first"), "copies")
    sets = stored(may.join(copies, "doc_id", "left_anti"), "sets")
    found = components(links(sets, percent))
    named = copies.join(found, copies["first"] == found["node"], "left").select("doc_id", F.coalesce("component", "first").alias("component_id"))
    named = named.union(found).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return rows.select("doc_id", "n_shingles").join(named, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
