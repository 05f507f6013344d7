"""Benchmark decontamination: find and remove test passages in training text.

The n-grams of all benchmark items become a sorted set of 64-bit hashes that every
task holds. Tasks slide the same window over the words of each text, look the hashes
up, and compare the words of each hit with the item's words, so no false hit
stays. The set is bounded: a benchmark of more than ``broadcast_bytes`` of text
is taken in several parts, and each row carries what earlier parts found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.shared import free_name, stored
from tavola.llm.text_bytes import LOWER, Texts, slices, words

# Word bytes: digits, a-z (and A-Z, which are lower-cased) and all non-ASCII.
IS_WORD = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    IS_WORD[_first : _last + 1] = True

FILTER_BITS = 22
PLACE = pa.struct([(k, pa.int64()) for k in ("first", "last", "start", "end")])
SPANS = "array<struct<first:long,last:long,start:long,end:long>>"


def _plain(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes of the words in lower case, with a space behind each."""
    after = np.cumsum(ends - starts + 1)
    own = np.arange(after[-1] if len(after) else 0) + np.repeat(ends + 1 - after, ends - starts + 1)
    plain = LOWER[texts.data[np.minimum(own, len(texts.data) - 1)]]
    plain[after - 1] = 0x20
    return plain


@dataclass
class Windows:
    """Hashes of equally wide windows in rising order, and the first word of each."""

    hashes: np.ndarray
    first: np.ndarray

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of those hashes that are in the set."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        return maybe[self.hashes[at] == hashes[maybe]]


class PassageSet:
    """Windows of benchmark items by width, with the words of all items as one text."""

    def __init__(self, items: list[tuple[str, str]], width: int, whole_windows_only: bool = False):
        self.names = [name for name, _ in items]
        plain, lengths, counts = [], [], []
        windows: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        before = 0
        for texts in slices(pa.array([text for _, text in items], pa.string())):
            found = words(texts, IS_WORD)
            plain.append(_plain(texts, found.starts, found.ends))
            lengths.append(found.ends - found.starts + 1)
            counts.append(np.diff(found.word_bounds))
            for own in np.unique(np.minimum(counts[-1], width)).tolist():
                if not own or whole_windows_only and own < width:
                    continue
                first, hashes = found.grams(own)
                if own < width:
                    whole = np.isin(first, found.word_bounds[:-1][counts[-1] == own])
                    first, hashes = first[whole], hashes[whole]
                windows[own].append((hashes, (first + before).astype(np.uint32)))
            before += len(found.starts)
        joined = lambda parts: np.concatenate([np.zeros(1, np.int64), *parts])
        self.plain = np.concatenate([np.zeros(0, np.uint8), *plain]).tobytes()
        self.word_at = np.cumsum(joined(lengths)).astype(np.uint32)
        self.item_at = np.cumsum(joined(counts))
        self.windows = {own: self._sorted(*map(np.concatenate, zip(*parts, strict=True))) for own, parts in windows.items()}

    def _items(self, first: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.item_at, first, "right") - 1

    def _sorted(self, hashes: np.ndarray, first: np.ndarray) -> Windows:
        """Windows by hash; of those that an item repeats, one stays."""
        order = np.lexsort((first, hashes))
        hashes, first = hashes[order], first[order]
        item, new = self._items(first), np.ones(len(first), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1])
        return Windows(hashes[new], first[new])

    def _holding(self, own: int, value: np.uint64, plain: bytes) -> set[str]:
        """Names of the items that hold a window with these words."""
        hashes, first = self.windows[own].hashes, self.windows[own].first
        first = first[np.searchsorted(hashes, value) : np.searchsorted(hashes, value, "right")].astype(np.int64)
        starts, ends = self.word_at[first].tolist(), self.word_at[first + own].tolist()
        same = [self.plain[a:b] == plain for a, b in zip(starts, ends, strict=True)]
        return {self.names[k] for k in self._items(first[same]).tolist()}

    def scan(self, texts: Texts, earlier: list[tuple[list[dict], list[str]]] | None = None) -> Iterator[tuple[int, list[dict], list[str]]]:
        """For each text: its number of words, the word spans that any window
        covers (with their character positions), and the items found. ``earlier`` has
        spans and items that other parts of the benchmark gave for these texts."""
        found = words(texts, IS_WORD)
        covered = np.zeros(len(found.starts) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        for i, (spans, names) in enumerate(earlier or ()):
            if names:
                items[i].update(names)
            for x in spans:
                covered[found.word_bounds[i] + x["first"]] += 1
                covered[found.word_bounds[i] + x["last"] + 1] -= 1
        for own, windows in self.windows.items():
            first, hashes = found.grams(own)
            hits, held = windows.known(hashes), {}
            for at, value in zip(first[hits].tolist(), hashes[hits], strict=True):
                plain = _plain(texts, found.starts[at : at + own], found.ends[at : at + own]).tobytes()
                if plain not in held:
                    held[plain] = self._holding(own, value, plain)
                if held[plain]:
                    covered[at] += 1
                    covered[at + own] -= 1
                    items[int(np.searchsorted(found.word_bounds, at, "right")) - 1] |= held[plain]
        inside = np.cumsum(covered[:-1]) > 0
        for i in range(len(texts)):
            a, b = found.word_bounds[i : i + 2].tolist()
            spans = []
            if i in items:
                edges = np.flatnonzero(np.diff(np.concatenate(([0], inside[a:b].view(np.int8), [0]))))
                start = texts.bounds[i]
                # A character starts at every byte that doesn't continue one.
                chars = np.cumsum((texts.data[start : texts.bounds[i + 1]] & 0xC0) != 0x80)
                for x, y in edges.reshape(-1, 2).tolist():
                    spans.append(
                        {
                            "first": x,
                            "last": y - 1,
                            "start": int(chars[found.starts[a + x] - start]) - 1,
                            "end": int(chars[found.ends[a + y - 1] - 1 - start]),
                        }
                    )
            yield b - a, spans, sorted(items.get(i, ()))


def passage_sets(
    docs: DataFrame, benchmark: DataFrame, width: int, whole_windows_only: bool, broadcast_bytes: int
) -> Iterator[tuple[Broadcast, int]]:
    """The benchmark's passages in parts of about ``broadcast_bytes`` of text, each with
    the number of parts."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // broadcast_bytes) or 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    for part in range(parts):
        own = PassageSet([(r.item_id, r.text) for r in items.where(F.col("part") == part).collect()], width, whole_windows_only)
        yield docs.sparkSession.sparkContext.broadcast(own), parts


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    whole_windows_only: bool = False,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Where benchmark passages occur in each text.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id``
    and ``text``. A window is ``width`` consecutive words of an item; an item with
    fewer words is one window, unless ``whole_windows_only`` leaves such items
    out. Returns per row ``doc_id``, ``n_words``, ``spans`` (runs of hit words
    with word and character positions, the end exclusive for characters) and
    ``items`` (sorted item ids); repeated rows and rows without an id each give a
    row. Null or empty texts have no words and no hits;
    items with a null id or no words take no part; other columns are ignored.
    """
    rows, kind = docs.select("doc_id", "text"), docs.schema["doc_id"].dataType.simpleString()
    for part, (passages, parts) in enumerate(passage_sets(docs, benchmark, width, whole_windows_only, broadcast_bytes), 1):

        def scan(batches: Iterator[pa.RecordBatch], passages=passages, first=part == 1, last=part == parts) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for texts in slices(batch.column(1)):
                    own = batch.slice(texts.first, len(texts))
                    earlier = None if first else list(zip(own["spans"].to_pylist(), own["items"].to_pylist(), strict=True))
                    found += passages.value.scan(texts, earlier)
                counts, spans, names = zip(*found, strict=True) if found else ((), (), ())
                columns = {"doc_id": batch.column(0)} | ({} if last else {"text": batch.column(1)})
                columns |= {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, pa.list_(PLACE)), "items": pa.array(names, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict(columns)

        text = "" if part == parts else "text string, "
        rows = rows.mapInArrow(scan, f"doc_id {kind}, {text}n_words long, spans {SPANS}, items array<string>")
        # Stored between parts, so that a task holds one part of the benchmark at a time.
        rows = rows if part == parts else stored(rows, "overlap")
    return rows


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, width: int = 10, broadcast_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` without the rows whose text holds ``width`` consecutive words of a
    benchmark item. Items of fewer words decide nothing here: they are too short
    to tell a leak from ordinary text. Each row is judged where it is read, so nothing
    is shuffled, and rows without an id are judged too."""
    at = docs.columns.index("text")
    for part, (passages, parts) in enumerate(passage_sets(docs, benchmark, width, True, broadcast_bytes), 1):

        def keep(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in slices(batch.column(at)):
                    clean = [not items for _, _, items in passages.value.scan(texts)]
                    yield batch.slice(texts.first, len(texts)).filter(pa.array(clean, pa.bool_()))

        kept = docs.mapInArrow(keep, docs.schema)
        # Stored between parts, so that a task holds one part of the benchmark at a time.
        docs = kept if part == parts else stored(kept, "clean")
    return docs


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with the hit words cut out of ``text``; everything else stays. Rows
    with a null id stay as they are; repeated rows are each cut."""
    leaks = benchmark_overlap(docs, benchmark, width, whole_windows_only=True).where("size(items) > 0").dropDuplicates(["doc_id"])
    hit = free_name(docs, "hit_spans")
    cut = F.expr(
        f"array_join(transform(sequence(0, size({hit})), i -> substring(text, "
        f"cast(if(i = 0, 0, get({hit}, i - 1).end) + 1 as int), "
        f"cast(if(i = size({hit}), length(text), get({hit}, i).start) - if(i = 0, 0, get({hit}, i - 1).end) as int))), '')"
    )
    joined = docs.join(leaks.select("doc_id", F.col("spans").alias(hit)), "doc_id", "left")
    return joined.withColumn("text", F.when(F.col(hit).isNull(), F.col("text")).otherwise(cut)).select(docs.columns)
