"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots, far more than there are shards. The
bytes of each slot are summed once, and a small map says which shard holds which
slot. Growing or rebalancing edits the map, so only the rows of moved slots move.
Everything that touches rows is a DataFrame expression; the driver sees one sum
for each slot, however many records there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def _literal(values: Sequence[int], kind: str) -> Column:
    """A constant array; one string that Spark folds, not a literal for each value."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot. ``version`` counts the edits."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Append this version to the map table at ``path``."""
        rows = spark.range(1).select(
            F.lit(self.version).alias("version"), F.lit(self.shards).alias("shards"), _literal(self.shard_of, "int").alias("shard_of")
        )
        rows.write.mode("append").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """The given version of the map table at ``path``, or its newest."""
        rows = spark.read.parquet(path)
        row = (rows.where(F.col("version") == version) if version else rows.orderBy(F.desc("version"))).first()
        if row is None:
            raise ValueError(f"the slot map has no version {version}")
        return SlotMap(row.version, row.shards, tuple(row.shard_of))


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> list[tuple[int, int]]:
    """Bytes and rows of each slot; ``rows`` has ``virtual_slot`` and ``size``."""
    sums = {r[0]: (r[1], r[2]) for r in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    return [sums.get(slot, (0, 0)) for slot in range(slots)]


def balanced(sizes: list[int], shards: int) -> SlotMap:
    """A first map: slots by falling size, each to the shard with the fewest bytes."""
    load, shard_of = [(0, shard) for shard in range(shards)], [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        held, shard = load[0]
        shard_of[slot] = shard
        heapq.heapreplace(load, (held + sizes[slot], shard))
    return SlotMap(1, shards, tuple(shard_of))


def grown(old: SlotMap, sizes: list[int]) -> SlotMap:
    """The next version, with one more shard. It takes slots from the fullest
    shards until it holds its share; no slot moves between the old shards."""
    shard_of, held, share = list(old.shard_of), [0] * old.shards, sum(sizes) / (old.shards + 1)
    own: list[list[int]] = [[] for _ in held]
    for slot in sorted(range(len(sizes)), key=lambda s: (sizes[s], -s)):
        held[shard_of[slot]] += sizes[slot]
        own[shard_of[slot]].append(slot)
    new = 0
    while True:
        shard = max(range(old.shards), key=lambda s: (held[s], -s))
        fits = next((slot for slot in reversed(own[shard]) if 0 < sizes[slot] <= share - new), None)
        if fits is None or held[shard] <= share:
            return SlotMap(old.version + 1, old.shards + 1, tuple(shard_of))
        own[shard].remove(fits)
        shard_of[fits], held[shard], new = old.shards, held[shard] - sizes[fits], new + sizes[fits]


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per document its id, stored size (UTF-8 bytes of the text plus 8 for the
    id), the CRC-32 of the text, and the virtual slot its id hashes to."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def sharded(rows: DataFrame, slot_map: SlotMap, counts: list[int]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard.

    Places are gapless from 0: each virtual slot starts where the one before it
    in the shard ends, so rows are numbered inside a slot and no task sees a
    whole shard. ``counts`` has the rows of each slot.
    """
    starts, filled = [], [0] * slot_map.shards
    for slot, shard in enumerate(slot_map.shard_of):
        starts.append(filled[shard])
        filled[shard] += counts[slot]
    of_slot = lambda values, kind: F.get(_literal(values, kind), F.col("virtual_slot"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("shard", of_slot(slot_map.shard_of, "int")).withColumn("slot", of_slot(starts, "bigint") + place)


def shard_documents(docs: DataFrame, shards: int = 24, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Deal documents out to shards of nearly equal bytes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text
    has no bytes and the checksum of none; rows with a null id share one slot.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and
    ``slot``. With ``map_path``, the map is saved there as version 1.
    """
    rows = with_slots(docs, slots)
    sums = slot_sizes(rows, slots)
    slot_map = balanced([size for size, _ in sums], shards)
    if map_path:
        slot_map.save(docs.sparkSession, map_path)
    return sharded(rows, slot_map, [count for _, count in sums])
