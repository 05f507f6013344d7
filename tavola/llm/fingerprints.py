"""Fingerprints of texts that tell how much two texts, or two collections, share.

A fingerprint is the sorted ``SIZE`` smallest hashes of a text's distinct five-word runs (a
bottom-k sketch; Broder, 1997). It holds all hashes of a text with fewer runs, and then
everything read from it is exact. The ``SIZE`` smallest hashes of several fingerprints
are the fingerprint of all their texts together, so parts can be read apart and merged.

Everything here is a column expression over arrays of numbers:

- ``fingerprint(text)``: a null or empty text, or one of white space only, has an empty one;
  a text of fewer than five words has its whole word sequence as its only run;
- ``resemblance(a, b)``: runs that both texts hold, as a share of all runs of both;
- ``containment(a, b)``: runs of a that b holds too, as a share of the runs of a;
- ``distinct_runs(a)``: how many different runs the text has;
- ``merged(a, b)``, and ``collection_fingerprints`` for whole groups of rows.

Two texts without words are alike (1); a text without words is contained in any other.
Equal texts have equal fingerprints. A null fingerprint gives null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.similar_documents import shingle_sets
from tavola.llm.text_bytes import slices

SIZE = 256
WIDTH = 5
HASH_BITS = 48


def fingerprint_arrays(column: pa.Array) -> pa.Array:
    """The fingerprint of each text of an Arrow column."""
    lengths, hashes = [np.zeros(1, np.int32)], [np.zeros(0, np.int64)]
    for texts in slices(column):
        owner, token = shingle_sets(texts, WIDTH)  # by text, then hash
        edges = np.searchsorted(owner, np.arange(len(texts) + 1))
        kept = np.arange(len(token)) - edges[owner] < SIZE
        hashes.append((token[kept] >> np.uint64(64 - HASH_BITS)).astype(np.int64))
        lengths.append(np.minimum(np.diff(edges), SIZE).astype(np.int32))
    bounds = np.cumsum(np.concatenate(lengths), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(hashes)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as ``array<long>``."""

    def of(column: pa.Array) -> pa.Array:
        return fingerprint_arrays(column)

    return F.arrow_udf(of, "array<long>")(text)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of both texts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, SIZE)


def _size(x: Column) -> Column:
    return F.size(x).cast("double")


def resemblance(a: Column, b: Column) -> Column:
    # Up to the largest hash of the merged fingerprint, both are complete.
    both = merged(a, b)
    return F.when(F.size(both) == 0, 1.0).otherwise(_size(F.array_intersect(F.array_intersect(both, a), b)) / F.greatest(_size(both), F.lit(1.0)))


def containment(a: Column, b: Column) -> Column:
    own = F.array_intersect(merged(a, b), a)
    return F.when(F.size(own) == 0, F.when(F.size(a) == 0, 1.0).otherwise(0.0)).otherwise(_size(F.array_intersect(own, b)) / F.greatest(_size(own), F.lit(1.0)))


def distinct_runs(a: Column) -> Column:
    # The SIZE smallest of n evenly spread hashes reach up to about SIZE / n of their range.
    full = F.round((SIZE - 1) * 2.0**HASH_BITS / F.greatest(F.array_max(a), F.lit(1)))
    return F.when(F.size(a) < SIZE, F.size(a)).otherwise(full).cast("long")


def compact(a: Column) -> Column:
    """A fingerprint as a short text (base64 of six bytes for each hash)."""
    digits = F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), HASH_BITS // 4, "0")), "")
    return F.translate(F.base64(F.unhex(digits)), "\r\n", "")


def collection_fingerprints(rows: DataFrame, keys: list[str], column: str) -> DataFrame:
    """The fingerprint of all texts of each group, merged from those in ``column``.

    Tasks first drop what can't be among a group's smallest hashes, so a group of any size
    sends few. Groups without any hash get no row; null keys form a group.
    """
    hashes = rows.select(*keys, F.explode(column).alias(column)).distinct()
    smallest = F.row_number().over(Window.partitionBy(*keys).orderBy(column))
    place = "_place"
    first = hashes.withColumn(place, smallest).where(F.col(place) <= SIZE)
    return first.groupBy(*keys).agg(F.array_sort(F.collect_list(column)).alias(column))
