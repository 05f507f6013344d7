"""Customer behaviour segments by k-means over standardised features.

Spark ML's k-means (k-means|| initialisation) finds the centres; Lloyd steps
then run until the segment means stop moving, so the result is a fixed point:
every customer is nearest to the mean of its own segment. Each step is one
distributed pass; only the k centres (k x 3 numbers) reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.operators.customers import segment_features
from tavola.session import ensure_checkpoint_dir

FEATURES = ["f1", "f2", "f3"]
# Means that move by no more than this count as settled.
SETTLED = 1e-9


def standardise(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Each column shifted to mean 0 and scaled to unit population deviation
    (a constant column becomes 0)."""
    stats = features.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out = features
    for c in cols:
        mean, sd = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0))
    return out


def _distance(center: list[float], cols: list[str]) -> Column:
    return F.sqrt(sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, center)))


def _assign(points: DataFrame, centers: list[list[float]], cols: list[str]) -> DataFrame:
    dists = F.array(*[F.struct(_distance(ctr, cols).alias("d"), F.lit(i).alias("segment")) for i, ctr in enumerate(centers)])
    best = F.array_min(dists)
    return points.withColumn("segment", best["segment"].cast("int")).withColumn("distance", best["d"])


def kmeans_fixed_point(
    points: DataFrame, k: int = 4, cols: list[str] = FEATURES, seed: int = 7, max_steps: int = 1000
) -> DataFrame:
    """Assign each row to one of k segments so that it is nearest to its own
    segment's mean; adds ``segment`` and ``distance``.

    Each Lloyd step assigns the points to the current centres and averages
    them; it depends only on the points (checkpointed once, so lineage stays
    short) and the k centres, which travel as literals. The loop ends when the
    means equal the centres they were assigned with, to ``SETTLED``; means that never
    settle raise an error."""
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    points = points.checkpoint().cache()
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=20, tol=1e-4).fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    moved = float("inf")
    for _ in range(max_steps):
        assigned = _assign(points, centers, cols)
        rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        means = {r["segment"]: [r[c] for c in cols] for r in rows}
        if len(means) < k:
            # Re-seed an empty segment with the point farthest from its centre.
            far = assigned.orderBy(F.col("distance").desc()).select(*cols).first()
            empty = min(i for i in range(k) if i not in means)
            means[empty] = [far[c] for c in cols]
        new_centers = [means[i] for i in range(k)]
        moved = max(abs(a - b) for old, new in zip(centers, new_centers) for a, b in zip(old, new))
        centers = new_centers
        if moved <= SETTLED and len(rows) == k:
            points.unpersist()
            return _assign(points, centers, cols)
    points.unpersist()
    raise RuntimeError(f"the segment means still move by {moved} after {max_steps} steps")


def customer_segments(recency: DataFrame, k: int = 4) -> DataFrame:
    """Four behaviour segments of customers from order frequency, spend and
    recency; f1..f3 are the standardised features and ``distance`` the
    Euclidean distance to the segment mean."""
    points = standardise(segment_features(recency))
    return kmeans_fixed_point(points, k=k).select("customer_id", *FEATURES, "segment", "distance")
