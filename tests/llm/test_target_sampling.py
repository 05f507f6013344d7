"""Importance resampling against plain Python over small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tavola.llm.target_sampling import PIECE_BYTES, drawn_documents, feature_buckets, kth_key, resample

SCHEMA = "doc_id long, text string, score string, n_words int, rank string"


def features(text: str | None) -> tuple[int, list[int]]:
    plain = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
    return len(words), [crc32(x.encode()) % 10_000 for x in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def expected(docs: list[tuple], target: list[str | None]) -> dict[int, tuple]:
    own = {k: features(text) for k, text, *_ in docs}
    s, t = (Counter(x for _, found in rows for x in found) for rows in (own.values(), map(features, target)))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = {}
    for k, (n, found) in own.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = (n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((k for k in rows if rows[k][0] >= 20), key=lambda k: (-rows[k][3], k))
    ranks = {k: place + 1 for place, k in enumerate(order[: len(order) * 25 // 100])}
    return {k: (*row, ranks.get(k)) for k, row in rows.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["Fox", "dog", "été", "x9", "sun-set"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    return [(k - 20, text, "s", 1, "r") for k, text in enumerate([*texts, None, "", "?!", "one", "long " * 30_000])]


def test_equals_plain_python(spark, rows):
    target = ["the fox and the dog", None, ""]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = resample(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    want = expected(rows, target)
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r.rank) for r in found.collect()} == want
    drawn = drawn_documents(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {k for k, x in want.items() if x[-1]}


def test_repeated_rows_missing_ids_and_empty_tables(spark, rows):
    target = spark.createDataFrame([], "text string")
    docs = spark.createDataFrame([(5, rows[0][1] + " a" * 30, "", 0, "")] * 41 + [(None, "b " * 40, "", 0, "")], SCHEMA)
    found = resample(docs, target).collect()
    assert len(found) == 42
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 11))
    assert [r.rank for r in found if r.doc_id is None] == [None]
    assert resample(docs.limit(0), target).count() == 0


def test_kth_key_for_every_k(spark):
    rng = random.Random(8)
    rows = [(k, rng.randint(0, 9)) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, score long").cache()
    order = sorted(((s, k) for k, s in rows), key=lambda x: (-x[0], x[1]))
    for k in (1, 2, 99, 199, 200):
        assert kth_key(table, k) == order[k - 1]


def test_pieces_of_a_long_text_keep_all_pairs():
    words = [f"w{k % 977}" for k in range(PIECE_BYTES // 3)]
    parts = list(feature_buckets(" ".join(words).encode(), 10_000))
    assert len(parts) > 1
    assert sum(n for n, _ in parts) == len(words)
    assert Counter(x for _, found in parts for x in found.tolist()) == Counter(features(" ".join(words))[1])
