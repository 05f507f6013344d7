"""Lexicon labels: invariants on texts built here, and quality against star
ratings on the review table."""

import pytest
from pyspark.sql import functions as F

from tavola.functions.sentiment import sentiment_label
from tavola.functions.text import is_blank
from tavola.plans import jobs
from tests.conftest import data_dir


def label(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.s for r in df.select(sentiment_label(F.col("t")).alias("s")).collect()]


def test_labels_of_simple_texts(spark):
    texts = [
        "Great food and friendly staff.",
        "Delicious, fresh and fast!",
        "Terrible service, the food was cold.",
        "The soup was not good.",
        "Tasty curry but slow delivery.",
        "We ordered at noon.",
        "",
        "   ",
        None,
        "The curry was not overpriced.",
        "Not very good at all.",
    ]
    assert label(spark, texts) == [
        "positive",
        "positive",
        "negative",
        "negative",
        "mixed",
        "neutral",
        "neutral",
        "neutral",
        None,
        "positive",
        "negative",
    ]


def test_case_and_white_space_do_not_change_labels(spark):
    base = ["The food was great.", "The soup was not good, and the driver was rude."]
    variants = [t.upper() for t in base] + ["  " + t.replace(" ", "   ") + " \n" for t in base]
    assert label(spark, variants) == label(spark, base) * 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_against_ratings(spark, scale):
    labelled = jobs.reviews_with_sentiment(spark, data_dir(scale)).where(~is_blank(F.col("review_text")))
    for rating, good, bad in ((5, "positive", "negative"), (1, "negative", "positive")):
        rows = labelled.where(F.col("rating") == rating).groupBy("sentiment").count().collect()
        counts = {r.sentiment: r["count"] for r in rows}
        total = sum(counts.values())
        assert counts.get(good, 0) >= 0.7 * total
        assert counts.get(bad, 0) <= 0.1 * total


def test_labelled_reviews_keep_rows_and_columns(spark):
    src = data_dir("odd")
    labelled = jobs.reviews_with_sentiment(spark, src)
    reviews = spark.read.parquet(f"{src}/reviews.parquet")
    assert labelled.columns == reviews.columns + ["sentiment"]
    assert labelled.count() == reviews.count()
    assert labelled.where(F.col("review_text").isNull() != F.col("sentiment").isNull()).count() == 0


def test_sentiment_mart_counts_non_null_ids(spark):
    src = data_dir("odd")
    mart = jobs.sentiment_by_restaurant(spark, src)
    per_restaurant = {r.restaurant_id: r.n for r in mart.groupBy("restaurant_id").agg(F.sum("review_count").alias("n")).collect()}
    reviews = spark.read.parquet(f"{src}/reviews.parquet")
    expected = {r.restaurant_id: r.n for r in reviews.groupBy("restaurant_id").agg(F.count("review_id").alias("n")).collect()}
    assert per_restaurant == expected


def test_sentiment_trend_adds_up_to_timed_reviews(spark):
    src = data_dir("odd")
    trend = jobs.sentiment_trend_by_restaurant(spark, src)
    reviews = spark.read.parquet(f"{src}/reviews.parquet").where(F.col("review_timestamp").isNotNull())
    assert trend.agg(F.sum("reviews")).first()[0] == reviews.count()
    assert trend.agg(F.sum("rated")).first()[0] == reviews.where(F.col("rating").isNotNull()).count()
