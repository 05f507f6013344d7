"""A review sentiment classifier trained on star ratings.

Reviews before a cut-off time with a clear rating (1-2 negative, 4-5 positive)
train a logistic regression over hashed word and word-pair counts of the
normalised text (lower case, single spaces), so 'not good' is a feature of its
own. The fitted model is saved, and later reviews get a probability of
being positive. Training and scoring are Spark ML jobs over the partitions of
the review table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.text import is_blank

TRAINING_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _cutoff(ts: dt.datetime) -> F.Column:
    return F.timestamp_micros(F.lit(int(ts.timestamp() * 1_000_000)))


def sentiment_estimator(num_features: int = 1 << 18) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, trim(regexp_replace(lower(review_text), '\\\\s+', ' ')) AS _text FROM __THIS__"),
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True),
            NGram(n=2, inputCol="_words", outputCol="_pairs"),
            SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
            HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=30, regParam=0.01),
        ]
    )


def training_rows(reviews: DataFrame, cutoff: dt.datetime = TRAINING_CUTOFF) -> DataFrame:
    return reviews.where(
        (F.col("review_timestamp") < _cutoff(cutoff))
        & ~is_blank(F.col("review_text"))
        & F.col("rating").isin(1, 2, 4, 5)
    ).withColumn("label", F.when(F.col("rating") >= 4, 1.0).otherwise(0.0))


def scoring_rows(reviews: DataFrame, cutoff: dt.datetime = TRAINING_CUTOFF) -> DataFrame:
    return reviews.where((F.col("review_timestamp") >= _cutoff(cutoff)) & ~is_blank(F.col("review_text")))


def train_sentiment_model(reviews: DataFrame, model_path: str, cutoff: dt.datetime = TRAINING_CUTOFF) -> PipelineModel:
    """Fit the classifier on the training rows and save it to ``model_path``."""
    train = training_rows(reviews, cutoff).select("review_text", "label")
    model = sentiment_estimator().fit(train.cache())
    train.unpersist()
    model.save(model_path)
    return model


def predict_sentiment(model: PipelineModel, reviews: DataFrame, cutoff: dt.datetime = TRAINING_CUTOFF) -> DataFrame:
    """review_id, order_id, rating, probability_positive and predicted label of
    every review on or after the cut-off with non-blank text."""
    scored = model.transform(scoring_rows(reviews, cutoff))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "review_id",
        "order_id",
        "rating",
        p.alias("probability_positive"),
        F.when(p >= 0.5, F.lit("positive")).otherwise(F.lit("negative")).alias("predicted"),
    )

