"""One job per result table. Each takes a SparkSession and the folder holding
the input tables, builds the result with the library's transforms and returns
it as a DataFrame. Jobs whose result is a stored table write it to ``store`` and
return the stored rows; the next run on the same store replaces the table, or
resumes the stream. Without a store they use a fresh one under the session's
checkpoint folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import (
    approx,
    catalogue,
    customers,
    enrich,
    journeys,
    marts,
    matching,
    menu,
    monitoring,
    orders,
    outlook,
    profile,
    quality,
    recovery,
    reviews,
    segments,
    sentiment_model,
    silver,
    timelines,
)
from tavola.operators.reviews import label_reviews
from tavola.plans.analytics_run import OrderAnalytics, publish_tables
from tavola.plans.analytics_run import layer_row_counts as stored_row_counts
from tavola.sources.inputs import ORDER_TOPIC, REVIEWS, STATUS_CHANGES, Inputs, spread
from tavola.sources.store import TableStore, fresh_store
from tavola.streaming import incremental_marts, layers, order_state, overdue, stateful


def _silver(inputs: Inputs) -> DataFrame:
    return silver.silver_lines(spread(inputs.order_topic()))


def _parsed(inputs: Inputs) -> DataFrame:
    return silver.parse_records(spread(inputs.order_topic()))


def _enriched(inputs: Inputs) -> DataFrame:
    return enrich.enrich_lines(_silver(inputs), inputs.customers(), inputs.restaurants(), inputs.menu_items())


def orders_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every broker record parsed into order fields, one row per message."""
    return silver.orders_parsed(spread(Inputs(spark, source_dir).order_topic()))


def orders_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order lines computed in batch over the whole topic."""
    return _silver(Inputs(spark, source_dir))


def silver_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten silver lines for a quick look (all of them when there are fewer)."""
    return _silver(Inputs(spark, source_dir)).limit(10)


def enrich_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines with the customer name and city of every matching customer row."""
    inputs = Inputs(spark, source_dir)
    return enrich.enrich_customers(_silver(inputs), inputs.customers())


def enrich_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines with the name, city and country of every matching restaurant row."""
    inputs = Inputs(spark, source_dir)
    return enrich.enrich_restaurants(_silver(inputs), inputs.restaurants())


def enrich_menu_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines with the vegetarian flag and spice level of every matching menu row."""
    inputs = Inputs(spark, source_dir)
    return enrich.enrich_menu_items(_silver(inputs), inputs.menu_items())


def orders_enriched(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Enriched order lines, stored as a replaced snapshot table."""
    return (store or fresh_store(spark)).replace(_enriched(Inputs(spark, source_dir)), "orders_enriched")


def revenue_by_restaurant(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct orders, revenue and mean line revenue per restaurant, stored as a replaced mart."""
    mart = marts.revenue_by_restaurant(_enriched(Inputs(spark, source_dir)))
    return (store or fresh_store(spark)).replace(mart, "revenue_by_restaurant")


def orders_by_hour(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct orders per UTC hour of day, stored as a replaced mart in hour order."""
    mart = marts.orders_by_hour(_enriched(Inputs(spark, source_dir)))
    return (store or fresh_store(spark)).replace(mart, "orders_by_hour")


def customer_order_patterns(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct orders and spend per customer, stored as a replaced mart."""
    mart = marts.customer_order_patterns(_enriched(Inputs(spark, source_dir)))
    return (store or fresh_store(spark)).replace(mart, "customer_order_patterns")


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the most distinct orders (ten by default; fifteen
    for the longer report)."""
    return marts.top_customers(marts.customer_order_patterns(_enriched(Inputs(spark, source_dir))), k=k)


def restaurant_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every restaurant mart row with its position by revenue, highest first."""
    return marts.restaurant_revenue_ranking(marts.revenue_by_restaurant(_enriched(Inputs(spark, source_dir))))


def reviews_with_sentiment(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Reviews with a lexicon sentiment label, stored as a replaced table."""
    labelled = label_reviews(spread(Inputs(spark, source_dir).reviews()))
    return (store or fresh_store(spark)).replace(labelled, "reviews_with_sentiment")


def sentiment_by_restaurant(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Sentiment mart, summarised from the stored labelled reviews so every
    review is labelled once per run."""
    store = store or fresh_store(spark)
    labelled = store.replace(label_reviews(spread(Inputs(spark, source_dir).reviews())), "reviews_with_sentiment")
    return store.replace(marts.sentiment_by_restaurant(labelled), "sentiment_by_restaurant")


def order_funnel_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status path, to see where orders get stuck or lost."""
    inputs = Inputs(spark, source_dir)
    return journeys.order_funnel_by_status(_silver(inputs), inputs.status_changes())


def basket_affinity_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confidence and lift of item pairs, to find dishes that sell each other."""
    return journeys.basket_affinity_lift(_silver(Inputs(spark, source_dir)))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """What customers spend in their first 30, 60 and 90 days, by cohort."""
    return journeys.customer_lifetime_value(_silver(Inputs(spark, source_dir)))


def delivery_time_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each restaurant's orders take from being placed to being delivered."""
    inputs = Inputs(spark, source_dir)
    return journeys.delivery_time_by_restaurant(_silver(inputs), inputs.status_changes())


def review_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with the status their order had when they were written."""
    inputs = Inputs(spark, source_dir)
    return timelines.review_order_status(inputs.reviews(), _silver(inputs), inputs.status_changes())


def customer_ordering_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that customers place shortly after one another, and what they add up to."""
    return timelines.customer_ordering_sessions(_silver(Inputs(spark, source_dir)))


def days_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """After how many days customers order again, with those still waiting."""
    return timelines.days_to_next_order(_silver(Inputs(spark, source_dir)))


def kitchen_load_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most orders that each restaurant had open at the same time, and when."""
    inputs = Inputs(spark, source_dir)
    return timelines.kitchen_load_by_restaurant(_silver(inputs), inputs.status_changes())


def unusual_hours_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours with far more or fewer orders than the restaurant usually has then."""
    return timelines.unusual_hours_per_restaurant(_silver(Inputs(spark, source_dir)))


def same_person_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customer ids that likely belong to the same person."""
    return matching.same_person_customers(Inputs(spark, source_dir).customers())


def customers_gained_and_lost(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Customers gained, lost and kept between any two months, from a stored summary of each
    day that answers the same for other periods."""
    by_day = (store or fresh_store(spark)).replace(matching.customers_by_day(_silver(Inputs(spark, source_dir))), "customers_by_day")
    return matching.customers_gained_and_lost(by_day, F.trunc("day", "month"))


def menu_catalogue(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The complete menu with names, categories and latest prices, stored as a replaced table."""
    inputs = Inputs(spark, source_dir)
    return (store or fresh_store(spark)).replace(catalogue.menu_catalogue(_silver(inputs), inputs.menu_items()), "menu_catalogue")


def item_sets_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of three or more dishes that guests order together, for set menus."""
    return catalogue.item_sets_together(_silver(Inputs(spark, source_dir)))


def daily_order_forecast(
    spark: SparkSession,
    source_dir: str,
    first_training_day: dt.date = dt.date(2026, 1, 1),
    first_day: dt.date = dt.date(2026, 6, 1),
) -> DataFrame:
    """Orders to expect per restaurant on each of 30 days, beside the actual ones, to
    plan staff and stock."""
    return outlook.daily_order_forecast(_silver(Inputs(spark, source_dir)), first_training_day, first_day)


def restaurant_recommendations(
    spark: SparkSession, source_dir: str, end: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Five restaurants that each customer hasn't ordered from before ``end``."""
    return outlook.restaurant_recommendations(_silver(Inputs(spark, source_dir)), end)


# Streaming jobs. Each drains the available input into a fresh store and
# returns the resulting table.


def bronze_ingest(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Broker records streamed into the append-only bronze table."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    layers.ingest_bronze_files(inputs.stream(ORDER_TOPIC), store)
    return store.read_appended(layers.BRONZE)


def orders_silver_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bronze ingestion, then bronze rows streamed into the silver table."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    layers.ingest_bronze_files(inputs.stream(ORDER_TOPIC), store)
    layers.silver_from_bronze(spark, store)
    return store.read_appended(layers.SILVER)


def orders_silver_direct(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Silver lines streamed straight from the topic by a second consumer."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    layers.silver_from_topic(inputs.stream(ORDER_TOPIC), store)
    return store.read_appended(layers.SILVER_DIRECT)


def orders_enriched_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Silver lines enriched as they stream in, appended to an enriched table."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    layers.silver_from_topic(
        inputs.stream(ORDER_TOPIC), store, layers.SILVER
    )
    layers.enrich_stream(
        layers.read_silver_stream(spark, store),
        inputs.customers(),
        inputs.restaurants(),
        inputs.menu_items(),
        store,
    )
    return store.read_appended(layers.ENRICHED_STREAM)


def review_labels_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Reviews labelled as they arrive, appended to the labelled review table."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    layers.label_review_stream(inputs.stream(REVIEWS), store)
    return store.read_appended(layers.REVIEWS_LABELLED_STREAM)


def _silver_stream(inputs: Inputs) -> DataFrame:
    records = inputs.stream(ORDER_TOPIC)
    return silver.silver_lines(records)


def running_revenue_by_restaurant_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Line counts and revenue per restaurant kept current as lines stream in."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    return stateful.running_revenue_by_restaurant(_silver_stream(inputs), store)


def distinct_orders_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The first delivery of every order, streamed; later copies are dropped."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    records = inputs.stream(ORDER_TOPIC)
    return stateful.distinct_orders(records, store)


def hourly_windows_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Lines and revenue per UTC clock hour of order time, maintained as lines stream in."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    return stateful.hourly_windows(_silver_stream(inputs), store)


def order_current_state_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per order with its newest message and latest status, kept up to date as
    both stream in."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    return order_state.order_current_state(inputs.stream(ORDER_TOPIC), inputs.stream(STATUS_CHANGES), store)


def overdue_orders_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Orders still open two hours after they were placed, found as messages and status
    changes stream in."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    return overdue.overdue_orders(inputs.stream(ORDER_TOPIC), inputs.stream(STATUS_CHANGES), store)


def order_marts_incremental(spark: SparkSession, source_dir: str, store: TableStore | None = None, topic_dir: str | None = None) -> DataFrame:
    """The three order marts after counting the order messages that no earlier run on the
    same store has counted. ``topic_dir`` is the folder of the topic if it isn't the one of the
    dimensions."""
    inputs, store = Inputs(spark, source_dir), store or fresh_store(spark)
    incremental_marts.count_new_lines(Inputs(spark, topic_dir or source_dir).stream(ORDER_TOPIC), store)
    incremental_marts.refresh_marts(store, inputs.customers(), inputs.restaurants(), inputs.menu_items())
    return incremental_marts.mart_rows(store)


# The end-to-end run.


def order_analytics_run(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run every layer in order into a fresh store; rows per written table."""
    return OrderAnalytics(spark, Inputs(spark, source_dir), store or fresh_store(spark)).run()


def layer_row_counts(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Row count of each stored layer table after one complete run from empty."""
    store = store or fresh_store(spark)
    OrderAnalytics(spark, Inputs(spark, source_dir), store).run()
    return stored_row_counts(store)


def published_tables_profile(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run every layer, make its tables readable by name in SQL, and count the rows,
    nulls and distinct values of each of their columns."""
    store = store or fresh_store(spark)
    OrderAnalytics(spark, Inputs(spark, source_dir), store).run()
    return profile.profile_tables({name: spark.table(name) for name in publish_tables(store)}, not_counted=("sentiment",))


# Order analytics.


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct restaurants, orders and revenue per restaurant country and city."""
    return orders.revenue_by_city(_enriched(Inputs(spark, source_dir)))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers, orders and revenue per restaurant country."""
    return orders.revenue_by_country(_enriched(Inputs(spark, source_dir)))


def customer_city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers, orders and revenue per city where customers live."""
    return orders.customer_city_revenue(_enriched(Inputs(spark, source_dir)))


def orders_by_hour_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and revenue per restaurant and UTC hour of day."""
    return orders.orders_by_hour_per_restaurant(_silver(Inputs(spark, source_dir)))


def orders_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and revenue per UTC weekday and hour: the weekly demand grid."""
    return orders.orders_by_weekday_hour(_silver(Inputs(spark, source_dir)))


def daily_revenue_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, distinct orders and revenue per restaurant and UTC date."""
    return orders.daily_revenue_by_restaurant(_silver(Inputs(spark, source_dir)))


def peak_hour_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each restaurant's busiest UTC hour by distinct orders."""
    return orders.peak_hour_per_restaurant(_silver(Inputs(spark, source_dir)))


def restaurant_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each restaurant's share of all revenue and the cumulative share down the ranking."""
    return orders.restaurant_revenue_share(_silver(Inputs(spark, source_dir)))


def revenue_by_order_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, distinct orders and revenue per order type, payment method and status."""
    return orders.revenue_by_order_attributes(_silver(Inputs(spark, source_dir)))


def restaurant_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue beside review count and mean rating, per restaurant."""
    inputs = Inputs(spark, source_dir)
    return orders.restaurant_scorecard(_silver(inputs), inputs.reviews())


# Menu analytics.


def item_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling items of each restaurant by units."""
    return menu.item_popularity(_silver(Inputs(spark, source_dir)))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, distinct orders and revenue per item category."""
    return menu.category_revenue(_silver(Inputs(spark, source_dir)))


def vegetarian_share_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each restaurant's enriched lines that are vegetarian."""
    return menu.vegetarian_share_by_restaurant(_enriched(Inputs(spark, source_dir)))


def spice_level_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, distinct orders and revenue per menu spice level."""
    return menu.spice_level_mix(_enriched(Inputs(spark, source_dir)))


def unsold_menu_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menu items that no order line names, per restaurant."""
    inputs = Inputs(spark, source_dir)
    return menu.unsold_menu_items(inputs.menu_items(), _silver(inputs))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and units per number of lines a message gives."""
    return menu.basket_size_distribution(_parsed(Inputs(spark, source_dir)))


def item_pairs_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of a restaurant's items bought together in at least three orders."""
    return menu.item_pairs_together(_silver(Inputs(spark, source_dir)))


# Customer analytics.


def customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order time, distinct orders and restaurants, and spend per customer."""
    return customers.customer_recency(_silver(Inputs(spark, source_dir)))


def repeat_customers_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each restaurant and how many ordered there more than once."""
    return customers.repeat_customers_per_restaurant(_silver(Inputs(spark, source_dir)))


def new_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers placing their first order on each UTC date."""
    return customers.new_customers_by_day(_silver(Inputs(spark, source_dir)))


def monthly_customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per month since the month of their first order."""
    return customers.monthly_customer_retention(_silver(Inputs(spark, source_dir)))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four k-means behaviour segments from order frequency, spend and recency."""
    return segments.customer_segments(customers.customer_recency(_silver(Inputs(spark, source_dir))))


# Topic monitoring.


def partition_offset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, offset range, missing offsets and broker time range per topic partition."""
    return monitoring.partition_offset_summary(Inputs(spark, source_dir).order_topic())


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that reached the broker more than an hour after their order time."""
    return monitoring.late_arrivals(_parsed(Inputs(spark, source_dir)))


def ingest_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate daily percentiles of broker arrival lag."""
    return monitoring.ingest_lag_percentiles(_parsed(Inputs(spark, source_dir)))


def ingest_volume_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, payload bytes, rejected records and null keys per broker hour."""
    return monitoring.ingest_volume_by_hour(spread(Inputs(spark, source_dir).order_topic()))


def payload_unknown_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level payload keys the order schema does not know, with their records."""
    return monitoring.payload_unknown_keys(spread(Inputs(spark, source_dir).order_topic()))


# Data quality.


def rejected_messages(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every record that yields no silver line, stored as a quarantine table."""
    rejected = quality.rejected_messages(spread(Inputs(spark, source_dir).order_topic()))
    return (store or fresh_store(spark)).replace(rejected, "rejected_messages")


def recovered_order_lines(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Lines of rejected messages that only have the wrong shape, stored as a table that
    can be added to the silver lines."""
    lines = recovery.recovered_order_lines(spread(Inputs(spark, source_dir).order_topic()))
    return (store or fresh_store(spark)).replace(lines, "recovered_order_lines")


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered in more than one message, and whether the copies differ."""
    records = spread(Inputs(spark, source_dir).order_topic())
    return quality.duplicate_deliveries(silver.parse_records(records, keep=("value",)))


def invalid_order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages reaching silver whose order time is missing or unparseable."""
    return quality.invalid_order_timestamps(spread(Inputs(spark, source_dir).order_topic()))


def order_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages whose stated total differs from the sum of their line subtotals."""
    return quality.order_total_mismatch(_parsed(Inputs(spark, source_dir)))


def line_subtotal_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose subtotal differs from quantity times unit price."""
    return quality.line_subtotal_mismatch(_silver(Inputs(spark, source_dir)))


def dimension_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched and multiply matched silver lines per dimension."""
    inputs = Inputs(spark, source_dir)
    return quality.dimension_match_report(_silver(inputs), inputs.customers(), inputs.restaurants(), inputs.menu_items())


def dim_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys found on more than one row."""
    inputs = Inputs(spark, source_dir)
    return quality.dim_duplicate_keys(inputs.customers(), inputs.restaurants(), inputs.menu_items())


def review_quality_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows per data-quality issue."""
    inputs = Inputs(spark, source_dir)
    return quality.review_quality_issues(inputs.reviews(), _silver(inputs))


# Reviews.


def rating_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review counts, star distribution and mean rating per restaurant."""
    return reviews.rating_by_restaurant(Inputs(spark, source_dir).reviews())


def review_words_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of each restaurant's reviews and the ratings that go with them."""
    return reviews.review_words_by_restaurant(spread(Inputs(spark, source_dir).reviews()))


def review_coverage_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each restaurant's orders that some review names."""
    inputs = Inputs(spark, source_dir)
    return reviews.review_coverage_by_restaurant(_silver(inputs), inputs.reviews())


def sentiment_model_training(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Fit the rating-trained classifier, store it, and store its predictions
    for the later reviews."""
    store = store or fresh_store(spark)
    review_rows = Inputs(spark, source_dir).reviews()
    model = sentiment_model.train_sentiment_model(review_rows, store.location(f"sentiment_model-{uuid.uuid4().hex}"))
    predictions = sentiment_model.predict_sentiment(model, review_rows)
    return store.replace(predictions, "review_sentiment_predictions")


# Approximate aggregates.


def approx_distinct_orders_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and sketched distinct orders and customers per restaurant."""
    return approx.approx_distinct_orders_by_restaurant(_silver(Inputs(spark, source_dir)))


def approx_orders_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched distinct orders per UTC hour of day."""
    return approx.approx_orders_by_hour(_silver(Inputs(spark, source_dir)))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per restaurant."""
    return approx.approx_order_value_quantiles(_parsed(Inputs(spark, source_dir)))


# Further order, menu and review analytics.


def item_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly lines, units, orders and revenue per restaurant item."""
    return menu.item_revenue_trend(_silver(Inputs(spark, source_dir)))


def order_status_mix_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per restaurant and status, with each status's share."""
    return orders.order_status_mix_by_restaurant(_silver(Inputs(spark, source_dir)))


def fee_gap_by_order_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap between stated totals and line subtotals per order type."""
    return quality.fee_gap_by_order_type(_parsed(Inputs(spark, source_dir)))


def sentiment_trend_by_restaurant(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Monthly sentiment mix per restaurant, from the stored labelled reviews."""
    store = store or fresh_store(spark)
    labelled = store.replace(label_reviews(spread(Inputs(spark, source_dir).reviews())), "reviews_with_sentiment")
    return reviews.sentiment_trend_by_restaurant(labelled)
