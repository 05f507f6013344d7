"""The end-to-end run of all layers: ingestion, flattening, enrichment, order
marts and review sentiment, in dependency order, each writing its table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import marts
from tavola.operators.enrich import enrich_lines
from tavola.operators.reviews import label_reviews
from tavola.sources.inputs import ORDER_TOPIC, Inputs, spread
from tavola.sources.store import TableStore
from tavola.sources.topic import KafkaTopic
from tavola.streaming.layers import BRONZE, SILVER, ingest_bronze, ingest_bronze_files, silver_from_bronze

ENRICHED = "orders_enriched"
REVENUE_BY_RESTAURANT = "revenue_by_restaurant"
ORDERS_BY_HOUR = "orders_by_hour"
CUSTOMER_ORDER_PATTERNS = "customer_order_patterns"
REVIEWS_WITH_SENTIMENT = "reviews_with_sentiment"
SENTIMENT_BY_RESTAURANT = "sentiment_by_restaurant"

# Tables reported after a run, with whether each is appended (stream sink) or a
# replaced snapshot. The sentiment mart is left out: its size depends on labels.
REPORTED_TABLES = [
    (BRONZE, True),
    (SILVER, True),
    (ENRICHED, False),
    (REVENUE_BY_RESTAURANT, False),
    (ORDERS_BY_HOUR, False),
    (CUSTOMER_ORDER_PATTERNS, False),
    (REVIEWS_WITH_SENTIMENT, False),
]


class RunStepError(RuntimeError):
    """A step of the run failed; later steps were not started."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"step {step!r} failed: {cause}")
        self.step = step


@dataclass
class OrderAnalytics:
    """Runs every layer against one table store.

    ``topic`` is the broker to ingest from; without it the order topic is read
    as a file stream from the input folder.
    """

    spark: SparkSession
    inputs: Inputs
    store: TableStore
    topic: KafkaTopic | None = None

    def _ingest(self) -> None:
        if self.topic is not None:
            ingest_bronze(self.topic.read_stream(self.spark), self.store)
        else:
            ingest_bronze_files(self.inputs.stream(ORDER_TOPIC), self.store)

    def steps(self):
        s = self.store
        return [
            ("bronze_ingest", self._ingest),
            ("orders_silver", lambda: silver_from_bronze(self.spark, s)),
            (
                ENRICHED,
                lambda: s.replace(
                    enrich_lines(
                        s.read_appended(SILVER),
                        self.inputs.customers(),
                        self.inputs.restaurants(),
                        self.inputs.menu_items(),
                    ),
                    ENRICHED,
                ),
            ),
            (REVENUE_BY_RESTAURANT, lambda: s.replace(marts.revenue_by_restaurant(s.read(ENRICHED)), REVENUE_BY_RESTAURANT)),
            (ORDERS_BY_HOUR, lambda: s.replace(marts.orders_by_hour(s.read(ENRICHED)), ORDERS_BY_HOUR)),
            (
                CUSTOMER_ORDER_PATTERNS,
                lambda: s.replace(marts.customer_order_patterns(s.read(ENRICHED)), CUSTOMER_ORDER_PATTERNS),
            ),
            (
                REVIEWS_WITH_SENTIMENT,
                lambda: s.replace(label_reviews(spread(self.inputs.reviews())), REVIEWS_WITH_SENTIMENT),
            ),
            (
                SENTIMENT_BY_RESTAURANT,
                lambda: s.replace(marts.sentiment_by_restaurant(s.read(REVIEWS_WITH_SENTIMENT)), SENTIMENT_BY_RESTAURANT),
            ),
        ]

    def run(self) -> DataFrame:
        """Run all steps in order; a failed step stops the run with
        ``RunStepError``. Returns the row count of each reported table."""
        if self.topic is not None:
            self.topic.options()  # fails before any step when the secret is missing
        for name, step in self.steps():
            try:
                step()
            except Exception as e:
                raise RunStepError(name, e) from e
        return layer_row_counts(self.store)


def publish_tables(store: TableStore) -> list[str]:
    """Make the reported tables of a store readable by name; returns the names."""
    for name, appended in REPORTED_TABLES:
        store.publish(name, appended)
    return [name for name, _ in REPORTED_TABLES]


def layer_row_counts(store: TableStore) -> DataFrame:
    """One (table_name, total_rows) row per reported table of a store."""
    counts = [
        (store.read_appended(name) if appended else store.read(name))
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .select(F.lit(name).alias("table_name"), "total_rows")
        for name, appended in REPORTED_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB) for the table sizes after one run, the final SELECT
# after the silver and enriched CTEs.
LAYER_ROW_COUNTS_SQL = """
SELECT 'orders_raw' AS table_name, count(*) AS total_rows FROM order_topic
UNION ALL SELECT 'orders_silver', count(*) FROM silver
UNION ALL SELECT 'orders_enriched', count(*) FROM enriched
UNION ALL SELECT 'revenue_by_restaurant', count(*) FROM (
    SELECT DISTINCT restaurant_id, restaurant_name, restaurant_city, country FROM enriched)
UNION ALL SELECT 'orders_by_hour', count(DISTINCT extract(hour FROM timezone('UTC', order_timestamp)))
    + max(CASE WHEN order_timestamp IS NULL THEN 1 ELSE 0 END) FROM enriched
UNION ALL SELECT 'customer_order_patterns', count(*) FROM (
    SELECT DISTINCT customer_id, customer_name, customer_city FROM enriched)
UNION ALL SELECT 'reviews_with_sentiment', count(*) FROM reviews"""
