"""Review labelling and review marts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.sentiment import sentiment_label
from tavola.functions.time import utc_month_start
from tavola.schemas import REVIEW_COLUMNS


def label_reviews(reviews: DataFrame, labeller: Callable[[Column], Column] = sentiment_label) -> DataFrame:
    """The seven review columns unchanged plus ``sentiment`` judged from
    review_text alone. ``labeller`` may be any Column -> Column classifier, for
    example a pandas UDF wrapping a model."""
    return reviews.select(*REVIEW_COLUMNS, labeller(F.col("review_text")).alias("sentiment"))


def review_words_by_restaurant(reviews: DataFrame) -> DataFrame:
    """Every word of a restaurant's reviews, with the number of reviews that use it and
    how those rate the restaurant. A word is a longest run of letters with their
    combining marks, in lower case; a review counts once for each of its words."""
    words = F.regexp_extract_all(F.lower("review_text"), F.lit(r"(\p{L}[\p{L}\p{M}]*)"))
    return (
        reviews.select("restaurant_id", "rating", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("restaurant_id", "word")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("rating").isin(1, 2)).alias("low_reviews"),
            F.count_if(F.col("rating").isin(4, 5)).alias("high_reviews"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def rating_by_restaurant(reviews: DataFrame) -> DataFrame:
    """Review rows, rated rows, the star distribution and the mean rating per
    restaurant (ratings outside 1-5 count in rated and the mean only)."""
    rating = F.col("rating")
    return reviews.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(rating).alias("rated"),
        *[F.count(F.when(rating == s, F.lit(1))).alias(f"stars_{s}") for s in range(1, 6)],
        F.avg(rating).alias("avg_rating"),
    )


def review_coverage_by_restaurant(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of each restaurant's distinct orders that some review names
    (whatever restaurant the review gives)."""
    orders = lines.where(F.col("restaurant_id").isNotNull()).select("restaurant_id", "order_id").distinct()
    reviewed = reviews.select("order_id").distinct().withColumn("reviewed", F.lit(True))
    counts = (
        orders.join(reviewed, "order_id", "left")
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count(F.col("reviewed")).alias("reviewed_orders"))
    )
    return counts.withColumn("coverage", F.col("reviewed_orders").cast("double") / F.col("orders").cast("double"))


# Reference SQL (DuckDB) over the view ``reviews`` (and the silver CTE).
RATING_BY_RESTAURANT_SQL = """
SELECT restaurant_id, count(*) AS reviews, count(rating) AS rated,
       count(*) FILTER (WHERE rating = 1) AS stars_1, count(*) FILTER (WHERE rating = 2) AS stars_2,
       count(*) FILTER (WHERE rating = 3) AS stars_3, count(*) FILTER (WHERE rating = 4) AS stars_4,
       count(*) FILTER (WHERE rating = 5) AS stars_5, avg(rating) AS avg_rating
FROM reviews GROUP BY 1"""

REVIEW_COVERAGE_BY_RESTAURANT_SQL = """
, o AS (SELECT DISTINCT restaurant_id, order_id FROM silver WHERE restaurant_id IS NOT NULL)
SELECT restaurant_id, count(*) AS orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM reviews)) AS reviewed_orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM reviews)) / count(*) AS coverage
FROM o GROUP BY 1"""


def sentiment_trend_by_restaurant(labelled: DataFrame) -> DataFrame:
    """Monthly (UTC) review rows, rated rows and mean rating per restaurant and
    sentiment label, from the labelled reviews; reviews without a time are
    left out."""
    timed = labelled.where(F.col("review_timestamp").isNotNull())
    return timed.groupBy(
        "restaurant_id", utc_month_start(F.col("review_timestamp")).alias("month"), "sentiment"
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
    )
