"""Hard negatives against all scores of small made-up tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.llm.hard_negatives import Asked, Coded, encoded, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def expected(rows: list[tuple], every: int, k: int = 5) -> list[tuple]:
    sound = [r for r in rows if None not in (r[0], r[1], r[2]) and all(x is not None and math.isfinite(x) for x in r[1])]
    width = max((len(r[1]) for r in sound), default=0)
    vectors = np.array([[math.floor(256 * x) for x in r[1]] + [0] * (width - len(r[1])) for r in sound], np.int64)
    out = []
    for own, vector in zip(sound, vectors, strict=True):
        if own[0] % every:
            continue
        order = sorted((-int(s), r[0], r[2]) for s, r in zip(vectors @ vector, sound, strict=True))
        for best, positive, _ in [x for x in order if x[2] == own[2] and x[1] != own[0]][:k]:
            fits = [x for x in order if x[2] != own[2] and 80 * -best <= 100 * -x[0] <= 100 * -best][:k]
            out += [(own[0], positive, place + 1, x[1], -best, -x[0]) for place, x in enumerate(fits)]
    return sorted(out)


def test_equals_all_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(k, [float(x) for x in rng.normal(size=70) / 8], int(rng.integers(3)), 1, "s") for k in range(400)]
    rows += [(400 + k, rows[5][1], k % 2, 1, "s") for k in range(30)]  # ties
    rows += [(500, None, 1, 1, "s"), (505, rows[0][1], None, 1, "s"), (510, [1.0, None], 1, 1, "s"), (515, [float("nan")] * 70, 1, 1, "s")]
    rows += [(520, [0.0] * 70, 1, 1, "s"), (525, [1.0, -2.0], 2, 1, "s"), (530, [], 0, 1, "s"), (None, rows[1][1], 0, 1, "s")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    want = expected(rows, 5)
    assert len(want) > 300
    assert sorted(map(tuple, found.collect())) == want


def test_repeated_rows_and_empty_tables(spark):
    rows = [(k // 2, [1.0, k / 40], k // 2 % 2, 1, "s") for k in range(40)]
    found = hard_negatives(spark.createDataFrame([r for r in rows for _ in (0, 1)], SCHEMA), F.col("vec_id") == 4)
    assert {r.positive_id for r in found.collect()} and not {r.positive_id for r in found.collect()} & {4}
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0


@pytest.mark.parametrize("width", [1, 64, 130])
def test_intervals_hold_every_score(width):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-300, 300, (500, width))
    rows = Coded(np.arange(500), vectors, *encoded(vectors.astype(float)))
    for vector in vectors[:20]:
        low, high = rows.intervals(Asked(vector))
        scores = vectors @ vector
        assert (low <= scores).all() and (scores <= high).all()
        assert (high - low).mean() < 0.7 * np.linalg.norm(vector) * np.linalg.norm(vectors, axis=1).mean()
