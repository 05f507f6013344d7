"""Starting streaming queries that drain the available input and stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tavola.sources.store import TableStore


def drain_to_table(
    stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", max_records_per_file: int = 0
) -> StreamingQuery:
    """Append a stream to the table at ``path`` until the available input is
    processed, then stop. The file sink's metadata log and the checkpoint make
    each micro-batch land exactly once across restarts. A limit of 0 records for
    each file means none."""
    query = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_records_per_file)
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()
    return query


def drain_updates(
    stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet"
) -> StreamingQuery:
    """Run an aggregating stream in update mode and append every micro-batch's
    updated rows, tagged with the batch id, to a change log at ``path``.

    A replayed batch writes rows identical to its first attempt, so reading the
    newest row per key (``latest_per_key``) gives each key's current value
    exactly once, and old rows are never rewritten.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.format(fmt).mode("append").save(path)

    return drain_batches(stream, append_batch, checkpoint)


def drain_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Call ``fn`` with the rows and the id of every micro-batch of the available input,
    then stop. After a stop in the middle, the last batch comes again under the same id."""
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_per_key(changes: DataFrame, keys: list[str], keep_batch: bool = False) -> DataFrame:
    """The newest row of each key in a change log written by ``drain_updates``."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("v")
    )
    kept = values + (["batch_id"] if keep_batch else [])
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in kept])


COMPACTED = "__compacted"
# New rows of a change log, as a share of its snapshot, that make a new snapshot worth writing.
COMPACT_SHARE = 0.25


def current_values(store: TableStore, table: str, keys: list[str], keep_batch: bool = False) -> DataFrame:
    """Each key's current row: the newest compacted snapshot of the change log
    plus only the batches written after it."""
    return latest_per_key(_since_snapshot(store, table)[0], keys, keep_batch)


def _since_snapshot(store: TableStore, table: str) -> tuple[DataFrame, bool]:
    """Rows that hold the current values of a change log, and whether so many came after its
    snapshot that a new one is due.

    Each log file holds one batch, so the filter on the batch id skips older
    files by their Parquet statistics instead of reading the whole log."""
    changes = store.read_appended(table)
    if store.current_snapshot(table + COMPACTED) is None:
        return changes, True
    base = store.read(table + COMPACTED)
    rows, upto = base.agg(F.count(F.lit(1)), F.max("batch_id")).first()
    newer = changes if upto is None else changes.where(F.col("batch_id") > F.lit(upto))
    return base.select(*changes.columns).unionByName(newer), newer.count() > COMPACT_SHARE * rows


def compact_changes(store: TableStore, table: str, keys: list[str]) -> DataFrame:
    """The current row of every key. They become the change log's new compacted snapshot
    when enough has changed; otherwise a run writes nothing but its changes. Old log files
    are left in place; readers no longer need them."""
    changes, due = _since_snapshot(store, table)
    current = latest_per_key(changes, keys, keep_batch=True)
    return (store.replace(current, table + COMPACTED) if due else current).drop("batch_id")
