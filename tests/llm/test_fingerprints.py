"""What fingerprints tell about texts, against their real sets of word runs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tavola.llm.fingerprints import (
    SIZE,
    collection_fingerprints,
    compact,
    containment,
    distinct_runs,
    fingerprint,
    merged,
    resemblance,
)


def runs(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs():
    """Pairs of texts made up for these tests, from nothing shared to equal."""
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    out = [(None, ""), ("", "one"), ("One two", "one  TWO"), ("a b c d e f", "a b c d e g")]
    for n in (60, 200, 3000, 40_000):
        for shared in (0.0, 0.3, 0.9, 1.0):
            own = text(n)
            cut = int(n * shared)
            out.append((" ".join(own), " ".join(own[:cut] + text(n - cut))))
    return out


def test_estimates(spark, pairs):
    rows = spark.createDataFrame([(k, a, b, "taken") for k, (a, b) in enumerate(pairs)], "k int, a string, b string, fingerprint string")
    a, b = F.col("x"), F.col("y")
    prints = rows.select("k", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    got = prints.select("k", "x", "y", resemblance(a, b).alias("near"), containment(a, b).alias("inside"), distinct_runs(a).alias("n"), compact(a).alias("text"))
    for r in got.collect():
        own, other = (runs(x) for x in pairs[r.k])
        exact = len(own | other) <= SIZE
        assert r.near == pytest.approx(len(own & other) / len(own | other) if own | other else 1, abs=1e-12 if exact else 0.12)
        assert r.inside == pytest.approx(len(own & other) / len(own) if own else 1, abs=1e-12 if exact else 0.15)
        assert r.n == pytest.approx(len(own), rel=0 if len(own) < SIZE else 0.25)
        assert len(r.x) == min(SIZE, len(own)) and r.x == sorted(r.x)
        assert len(r.text) == 8 * len(r.x)
        assert (r.x == r.y) == (own == other)


def test_parts_merge_to_the_whole(spark):
    text = [f"w{k}" for k in range(2000)]
    parts = [("g", " ".join(text[k : k + 104])) for k in range(0, 2000, 100)] + [("g", None), (None, "a b"), (None, "a b"), ("empty", "")]
    prints = spark.createDataFrame(parts, "g string, text string").select("g", fingerprint(F.col("text")).alias("own"))
    whole = spark.createDataFrame([(" ".join(text),)], "text string").select(fingerprint(F.col("text")).alias("own")).first().own
    found = {r.g: r.own for r in collection_fingerprints(prints, ["g"], "own").collect()}
    assert found["g"] == whole
    assert set(found) == {"g", None} and len(found[None]) == 1
    halves = spark.createDataFrame([(" ".join(text[:1004]), " ".join(text[1000:]))], "a string, b string")
    assert halves.select(merged(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("own")).first().own == whole


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint(F.col("text"))).count() == 0
