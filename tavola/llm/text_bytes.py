"""Words, rolling hashes and n-grams of many texts at once, as NumPy arrays.

A batch of texts is handled as one run of UTF-8 bytes. Hashes of substrings come
from prefix sums of a polynomial modulo 2**64, so a hash of any span costs one
subtraction and one product however long the span is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 5
CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 2 * len(_powers))
        for_base, for_inverse = np.full((2, n), 1, np.uint64)
        for_base[1:] = BASE
        for_inverse[1:] = pow(BASE, -1, 2**64)
        _powers, _inverses = np.cumprod(for_base), np.cumprod(for_inverse)
    return _powers, _inverses


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Rolling:
    """Hashes of any spans of one run of bytes."""

    def __init__(self, data: np.ndarray):
        ups, self.downs = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * ups[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.downs[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position that has so many."""
        if len(self.sums) <= width:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[width:] - self.sums[:-width]) * self.downs[: len(self.sums) - width])


@dataclass
class Texts:
    """Consecutive texts of a batch: ``data[bounds[i]:bounds[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a column in runs of about ``size`` bytes; a longer text is a
    run of its own, and null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield Texts(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """Words of a run of texts: where they stand, their hashes, and which words
    belong to text i (``word_bounds[i]`` to ``word_bounds[i + 1]``)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    word_bounds: np.ndarray

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``width`` words inside one text."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.full(n, width, np.uint64)
        for k in range(width):
            total = (total + self.hashes[k : k + n]) * np.uint64(BASE)
        text = np.repeat(np.arange(len(self.word_bounds) - 1), np.diff(self.word_bounds))
        inside = np.flatnonzero(text[:n] == text[width - 1 :])
        return inside, mixed(total[inside])


def words(texts: Texts, is_word: np.ndarray) -> Words:
    """Runs of bytes for which the table ``is_word`` holds, after A-Z became a-z."""
    inside = np.zeros(len(texts.data) + 1, bool)
    inside[:-1] = is_word[texts.data]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[texts.bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside[1:].copy()
    after[texts.bounds[texts.bounds > 0] - 1] = False
    ends = np.flatnonzero(inside[:-1] & ~after) + 1
    return Words(starts, ends, Rolling(LOWER[texts.data]).spans(starts, ends), np.searchsorted(starts, texts.bounds))
