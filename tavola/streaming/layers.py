"""Streaming layer jobs: bronze ingestion, silver flattening, enrichment and
review labelling, each appending to its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tavola.operators.enrich import enrich_lines
from tavola.operators.reviews import label_reviews
from tavola.operators.silver import silver_lines
from tavola.schemas import RECORD_SCHEMA, SILVER_COLUMNS
from tavola.sources.store import TableStore
from tavola.streaming.runner import drain_to_table

# The most records that one micro-batch of bronze ingestion takes, and the files that
# these are spread over so that many tasks can share the batch. Spark lists more than 32
# files (spark.sql.sources.parallelPartitionDiscovery.threshold) in a job of its own, which
# would take a third of each batch's time.
MAX_RECORDS = 50_000
BATCH_FILES = 25

BRONZE = "orders_raw"
SILVER = "orders_silver"
SILVER_DIRECT = "orders_silver_direct"
ENRICHED_STREAM = "orders_enriched_stream"
REVIEWS_LABELLED_STREAM = "reviews_with_sentiment_stream"


def ingest_bronze(records: DataFrame, store: TableStore, table: str = BRONZE) -> StreamingQuery:
    """Append broker records, unparsed and unfiltered, to the bronze table."""
    raw = records.select(*RECORD_SCHEMA.fieldNames())
    return drain_to_table(raw, store.location(table), store.checkpoint(f"bronze_{table}"), store.fmt, MAX_RECORDS)


def ingest_bronze_files(records: DataFrame, store: TableStore, table: str = BRONZE) -> StreamingQuery:
    """``ingest_bronze`` for a topic that is read from files.

    A file source can't count records, so they first land in small files, of which bronze
    takes ``BATCH_FILES`` at a time: together, these hold ``MAX_RECORDS`` at most.
    """
    landing = f"{table}_landing"
    raw = records.select(*RECORD_SCHEMA.fieldNames())
    drain_to_table(raw, store.location(landing), store.checkpoint(f"bronze_{landing}"), store.fmt, MAX_RECORDS // BATCH_FILES)
    reader = records.sparkSession.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", str(BATCH_FILES))
    return ingest_bronze(reader.format(store.fmt).load(store.location(landing)), store, table)


def read_bronze_stream(spark: SparkSession, store: TableStore, table: str = BRONZE) -> DataFrame:
    """New rows of the bronze table, as a stream."""
    return spark.readStream.schema(RECORD_SCHEMA).format(store.fmt).load(store.location(table))


def silver_from_bronze(spark: SparkSession, store: TableStore, bronze: str = BRONZE, table: str = SILVER) -> None:
    """Flatten new bronze rows into the silver table of order lines."""
    lines = silver_lines(read_bronze_stream(spark, store, bronze))
    drain_to_table(lines, store.location(table), store.checkpoint(f"silver_{table}_from_{bronze}"), store.fmt)


def silver_from_topic(
    records: DataFrame, store: TableStore, table: str = SILVER_DIRECT
) -> None:
    """Flatten broker records straight into a silver table, as a consumer of the
    topic beside bronze ingestion with progress of its own."""
    lines = silver_lines(records)
    drain_to_table(lines, store.location(table), store.checkpoint(f"silver_{table}_from_topic"), store.fmt)


def read_silver_stream(spark: SparkSession, store: TableStore, table: str = SILVER) -> DataFrame:
    silver_schema = spark.read.format(store.fmt).load(store.location(table)).schema
    return spark.readStream.schema(silver_schema).format(store.fmt).load(store.location(table)).select(*SILVER_COLUMNS)


def enrich_stream(
    lines: DataFrame,
    customers: DataFrame,
    restaurants: DataFrame,
    menu_items: DataFrame,
    store: TableStore,
    table: str = ENRICHED_STREAM,
) -> None:
    """Enrich arriving silver lines with the (unchanging) dimensions and append
    them, instead of rebuilding the whole enriched table."""
    enriched = enrich_lines(lines, customers, restaurants, menu_items)
    drain_to_table(enriched, store.location(table), store.checkpoint(f"enrich_{table}"), store.fmt)


def label_review_stream(
    reviews: DataFrame, store: TableStore, table: str = REVIEWS_LABELLED_STREAM
) -> None:
    """Label arriving reviews and append them to the labelled review table."""
    drain_to_table(label_reviews(reviews), store.location(table), store.checkpoint(f"label_{table}"), store.fmt)


# Reference SQL (DuckDB): bronze holds every record of the topic unchanged.
BRONZE_INGEST_SQL = "SELECT * FROM order_topic"
