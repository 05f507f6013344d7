"""The rating-trained classifier and the k-means customer segments."""

import math

import pytest
from pyspark.sql import functions as F

from tavola.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classifier_accuracy_on_later_reviews(spark, scale):
    predictions = jobs.sentiment_model_training(spark, data_dir(scale))
    rated = predictions.where(F.col("rating").isin(1, 2, 4, 5))
    ok = rated.where((F.col("rating") >= 4) == (F.col("predicted") == "positive")).count()
    assert ok >= 0.75 * rated.count()
    assert predictions.where((F.col("probability_positive") < 0) | (F.col("probability_positive") > 1)).count() == 0


def test_segments_are_a_kmeans_fixed_point(spark):
    seg = jobs.customer_segments(spark, data_dir("sf0.01")).collect()
    groups = {}
    for r in seg:
        groups.setdefault(r.segment, []).append((r.f1, r.f2, r.f3))
    assert sorted(groups) == [0, 1, 2, 3]
    means = {s: tuple(sum(p[i] for p in pts) / len(pts) for i in range(3)) for s, pts in groups.items()}
    for r in seg:
        p = (r.f1, r.f2, r.f3)
        own = math.dist(p, means[r.segment])
        assert abs(own - r.distance) < 1e-6
        assert all(own <= math.dist(p, m) + 1e-9 for m in means.values())
    for i in range(3):
        values = [(r.f1, r.f2, r.f3)[i] for r in seg]
        assert abs(sum(values) / len(values)) < 1e-9
