"""Looking ahead: daily orders to expect per restaurant, and restaurants that a
customer may like next. Both learn from orders of a training period only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.time import utc_date
from tavola.operators.ranking import global_rank
from tavola.session import ensure_checkpoint_dir

# A customer group's own taste counts as much as this many customers of average taste.
AVERAGE_CUSTOMERS = 100


def daily_order_forecast(lines: DataFrame, first_training_day: dt.date, first_day: dt.date, days: int = 30) -> DataFrame:
    """Expected and actual distinct orders per restaurant and day, for ``days`` days
    from ``first_day`` on.

    The forecast is the restaurant's mean over all training days, those without
    orders included, times the factor by which its weekday differs from the average
    day over all restaurants. Only lines before ``first_day`` shape it. Restaurants
    without a line in training have no rows."""
    ensure_checkpoint_dir(lines.sparkSession)
    training_days = (first_day - first_training_day).days
    day = utc_date(F.col("order_timestamp"))
    daily = (
        lines.where(F.col("restaurant_id").isNotNull())
        .select("restaurant_id", day.alias("order_date"), "order_id")
        .where(F.col("order_date").between(F.lit(first_training_day), F.lit(first_day + dt.timedelta(days - 1))))
        .groupBy("restaurant_id", "order_date")
        .agg(F.count_distinct("order_id").alias("orders"))
        .checkpoint()
    )
    training = daily.where(F.col("order_date") < F.lit(first_day))
    found = {r["weekday"]: r["orders"] for r in training.groupBy(F.weekday("order_date").alias("weekday")).agg(F.sum("orders").alias("orders")).collect()}
    in_training = [(first_training_day + dt.timedelta(n)).weekday() for n in range(training_days)]
    mean = sum(found.values()) / training_days
    ahead = []
    for n in range(days):
        date = first_day + dt.timedelta(n)
        same = in_training.count(date.weekday())
        factor = found.get(date.weekday(), 0) / same / mean if same and mean else 1.0
        ahead.append(F.struct(F.lit(date).alias("order_date"), F.lit(factor).alias("factor")))
    means = training.groupBy("restaurant_id").agg((F.sum("orders") / training_days).alias("mean"))
    return (
        means.select("restaurant_id", "mean", F.inline(F.array(*ahead)))
        .join(daily, ["restaurant_id", "order_date"], "left")
        .select(
            "restaurant_id",
            "order_date",
            F.coalesce("orders", F.lit(0)).cast("long").alias("actual_orders"),
            (F.col("mean") * F.col("factor")).alias("forecast_orders"),
        )
    )


def _unseen(customers: DataFrame, k: int) -> DataFrame:
    """The first ``k`` places of a ranking that are not among the places ``seen``;
    ``ranked`` is the length of the ranking.

    Whoever has seen n places finds them among the first n + k, so no customer meets
    the whole ranking."""
    places = F.sequence(F.lit(1), F.least(F.size("seen") + k, F.col("ranked")))
    return customers.withColumn("place", F.explode(F.slice(F.array_except(places, "seen"), 1, k)))


def restaurant_recommendations(lines: DataFrame, end: dt.datetime, k: int = 5) -> DataFrame:
    """``k`` restaurants for each customer that the customer hasn't ordered from
    before ``end``, or all of those if there are fewer.

    Customers form groups by the restaurant where they order most. A restaurant's
    score is the share of the group that orders there, drawn towards the share of all
    customers. Candidates are the best of the group's ranking and of the overall one:
    outside the first, a score depends on the overall share alone."""
    ensure_checkpoint_dir(lines.sparkSession)
    known = F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull()
    visits = (
        lines.where(known & (F.col("order_timestamp") < F.lit(end)))
        .groupBy("customer_id", "restaurant_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    favourite = F.min_by("restaurant_id", F.struct(-F.col("orders"), F.col("restaurant_id")))
    groups = visits.groupBy("customer_id").agg(favourite.alias("favourite"))
    visits = visits.join(groups, "customer_id").select("customer_id", "favourite", "restaurant_id").checkpoint()

    popular = visits.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("customers"))
    popular = global_rank(popular, [F.desc("customers"), F.asc("restaurant_id")], "place").checkpoint()
    restaurants, everyone = popular.count(), visits.select("customer_id").distinct().count()
    share = F.col("customers") / F.lit(max(everyone, 1)) * AVERAGE_CUSTOMERS

    sizes = visits.where(F.col("restaurant_id") == F.col("favourite")).groupBy("favourite").agg(F.count(F.lit(1)).alias("size"))
    taste = (
        visits.groupBy("favourite", "restaurant_id")
        .agg(F.count(F.lit(1)).alias("together"))
        .join(popular.select("restaurant_id", share.alias("share")), "restaurant_id")
        .join(sizes, "favourite")
        .withColumn("score", (F.col("together") + F.col("share")) / (F.col("size") + AVERAGE_CUSTOMERS))
    )
    within = Window.partitionBy("favourite")
    taste = taste.select(
        "favourite",
        "restaurant_id",
        "score",
        F.row_number().over(within.orderBy(F.desc("score"), "restaurant_id")).alias("place"),
        F.count(F.lit(1)).over(within).cast("int").alias("ranked"),
    ).checkpoint()

    seen = F.collect_list("place").alias("seen")
    by_group = visits.join(taste, ["favourite", "restaurant_id"]).groupBy("customer_id", "favourite", "ranked").agg(seen)
    by_all = visits.join(popular, "restaurant_id").groupBy("customer_id", "favourite").agg(seen).withColumn("ranked", F.lit(restaurants))
    from_group = _unseen(by_group, k).join(taste.drop("ranked"), ["favourite", "place"])
    from_all = (
        _unseen(by_all, k)
        .join(popular, "place")
        .join(sizes, "favourite")
        .withColumn("score", share / (F.col("size") + AVERAGE_CUSTOMERS))
    )
    columns = ["customer_id", "restaurant_id", "score"]
    # A restaurant in both rankings has its whole score in the group's.
    found = from_group.select(columns).unionByName(from_all.select(columns)).groupBy("customer_id", "restaurant_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "restaurant_id")
    return (
        found.withColumn("recommendation_rank", F.row_number().over(best))
        .where(F.col("recommendation_rank") <= k)
        .select("customer_id", "recommendation_rank", "restaurant_id", "score")
    )
