"""The input tables: the order topic, the orders' status changes and the customer,
restaurant, menu and review tables, each stored as Parquet named ``<name>.parquet`` under one folder
(a single file or a folder of part files)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tavola.schemas import (
    DIM_CUSTOMERS_SCHEMA,
    DIM_MENU_ITEMS_SCHEMA,
    DIM_RESTAURANTS_SCHEMA,
    RECORD_SCHEMA,
    REVIEW_SCHEMA,
    STATUS_CHANGE_SCHEMA,
)

ORDER_TOPIC = "order_topic"
STATUS_CHANGES = "order_status_changes"
DIM_CUSTOMERS = "dim_customers"
DIM_RESTAURANTS = "dim_restaurants"
DIM_MENU_ITEMS = "dim_menu_items"
REVIEWS = "reviews"

SCHEMAS = {
    ORDER_TOPIC: RECORD_SCHEMA,
    STATUS_CHANGES: STATUS_CHANGE_SCHEMA,
    DIM_CUSTOMERS: DIM_CUSTOMERS_SCHEMA,
    DIM_RESTAURANTS: DIM_RESTAURANTS_SCHEMA,
    DIM_MENU_ITEMS: DIM_MENU_ITEMS_SCHEMA,
    REVIEWS: REVIEW_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """Input tables under one folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def order_topic(self) -> DataFrame:
        return self.table(ORDER_TOPIC)

    def status_changes(self) -> DataFrame:
        return self.table(STATUS_CHANGES)

    def customers(self) -> DataFrame:
        return self.table(DIM_CUSTOMERS)

    def restaurants(self) -> DataFrame:
        return self.table(DIM_RESTAURANTS)

    def menu_items(self) -> DataFrame:
        return self.table(DIM_MENU_ITEMS)

    def reviews(self) -> DataFrame:
        return self.table(REVIEWS)

    def stream(self, name: str, max_bytes_per_trigger: int = 10 << 30) -> DataFrame:
        """Read one input table as a file stream of its Parquet files.

        A file stream cannot watch a single file by its plain path, so the
        table is given as a glob that matches exactly its own name
        (``<name>.[p]arquet``): it resolves to the file itself, or to the
        folder of part files, and lists nothing else.
        A micro-batch takes files of up to ``max_bytes_per_trigger``; size it to what
        the cluster works through at once.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name]).option("ignoreMissingFiles", "true")
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        return reader.parquet(f"{self.root.rstrip('/')}/{name}.[p]arquet")


# Session setting: tasks that parse a table read in batch. Set it where tables are
# stored as fewer files than there are cores; without it, nothing is shuffled.
PARSE_TASKS = "spark.tavola.parseTasks"


def spread(df: DataFrame) -> DataFrame:
    """The rows dealt to ``PARSE_TASKS`` tasks, for expensive work on each row such as
    parsing; as they are read if that isn't set."""
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df
