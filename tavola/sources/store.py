"""Where layer tables live, and how they are replaced or appended.

Streaming layers (bronze, silver and the other appended tables) are Parquet
folders written by Spark's file sink, whose metadata log makes each micro-batch
land exactly once. Snapshot tables (enriched lines and the marts) are replaced
as a whole on every run. A plain Parquet overwrite deletes the old files before
writing the new ones, so a failed run would leave a missing or partial table;
instead each run writes a new snapshot folder and only then appends its name to
the table's commit log. Readers take the newest committed snapshot, so they see
either the old table or the new one, never a partial one. Tables of parts (``put_part``)
grow by one part at a time in the same way. With
``fmt="delta"`` the table format's own atomic overwrite is used instead.

``publish`` gives a table a name in the session's catalog, for users of SQL.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.session import ensure_checkpoint_dir

COMMITS = "_commits"


def _stamp() -> str:
    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class TableStore:
    """Layer tables under the folder ``root``.

    ``keep`` is the number of snapshots to keep of each replaced table (all if None).
    Older ones are removed as soon as a new one is committed, but only those that this
    store object wrote itself: ``old_snapshots`` lists those of earlier runs, for the
    clean-up rules of the storage. A DataFrame over a removed snapshot can't be read
    any more, so keep as many as the longest reader needs."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    keep: int | None = None
    _written: dict[str, list[str]] = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self):
        if self.keep is not None and self.keep < 1:
            raise ValueError("a store keeps at least one snapshot of each table")

    def location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, query_name: str) -> str:
        """Progress folder of one streaming query; never shared between queries."""
        return f"{self.root.rstrip('/')}/_checkpoints/{query_name}"

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Replace snapshot table ``name`` with ``df`` and return the stored rows."""
        loc = self.location(name)
        if self.fmt != "parquet":
            df.write.format(self.fmt).mode("overwrite").save(loc)
            return self.read(name)
        snapshot = f"v-{_stamp()}"
        df.write.parquet(f"{loc}/{snapshot}")
        commit = self.spark.range(1).select(F.lit(snapshot).alias("snapshot"))
        commit.write.mode("append").json(f"{loc}/{COMMITS}")
        self._written.setdefault(name, []).append(snapshot)
        self._remove_old(name)
        return self.spark.read.schema(df.schema).parquet(f"{loc}/{snapshot}")

    def _remove_old(self, name: str) -> None:
        written = self._written[name]
        while self.keep is not None and len(written) > self.keep:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location(name)}/{written.pop(0)}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def put_part(self, df: DataFrame, name: str, part: int) -> None:
        """Store ``df`` as one part of a table; a part stored again replaces itself."""
        folder = f"part-{_stamp()}"
        df.write.format(self.fmt).save(f"{self.location(name)}/{folder}")
        commit = self.spark.range(1).select(F.lit(part).cast("long").alias("part"), F.lit(folder).alias("folder"))
        commit.write.mode("append").json(f"{self.location(name)}/{COMMITS}")

    def read_parts(self, name: str, schema: str) -> DataFrame:
        """Rows of all parts of a table; an empty table if there are none yet."""
        try:
            commits = self.spark.read.schema("part long, folder string").json(f"{self.location(name)}/{COMMITS}")
            newest = commits.groupBy("part").agg(F.max("folder").alias("folder")).collect()
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.location(name)}/{r['folder']}" for r in newest]
        return self.spark.read.format(self.fmt).schema(schema).load(paths)

    def old_snapshots(self, name: str, keep: int) -> list[str]:
        """Paths of all committed snapshots but the ``keep`` newest, oldest first; some may
        be removed already."""
        commits = self.spark.read.schema("snapshot string").json(f"{self.location(name)}/{COMMITS}")
        names = [r["snapshot"] for r in commits.orderBy("snapshot").collect()]
        return [f"{self.location(name)}/{x}" for x in names[: max(len(names) - keep, 0)]]

    def publish(self, name: str, appended: bool) -> None:
        """Make the table readable in SQL under its name, in the current database.

        The name is a view of the table's files: of the newest snapshot, or of all
        committed batches of an appended table. Publish a replaced table after each run."""
        folder = self.location(name)
        if self.fmt == "parquet" and not appended:
            folder += f"/{self.current_snapshot(name)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM {self.fmt}.`{folder}`")

    def current_snapshot(self, name: str) -> str | None:
        """Name of the newest committed snapshot, or None when there is none."""
        try:
            commits = self.spark.read.schema("snapshot string").json(f"{self.location(name)}/{COMMITS}")
            return commits.agg(F.max("snapshot")).first()[0]
        except AnalysisException:
            return None

    def read(self, name: str) -> DataFrame:
        """Rows of a snapshot table (its newest committed snapshot)."""
        loc = self.location(name)
        if self.fmt != "parquet":
            return self.spark.read.format(self.fmt).load(loc)
        snapshot = self.current_snapshot(name)
        if snapshot is None:
            raise FileNotFoundError(f"table {name!r} has no committed snapshot under {loc}")
        return self.spark.read.parquet(f"{loc}/{snapshot}")

    def read_appended(self, name: str) -> DataFrame:
        """Rows of an appended (stream sink) table; only committed batches are read."""
        return self.spark.read.format(self.fmt).load(self.location(name))

    def count(self, name: str, appended: bool) -> int:
        return (self.read_appended(name) if appended else self.read(name)).count()


def fresh_store(spark: SparkSession, fmt: str = "parquet") -> TableStore:
    """A new, empty store under the session's shared checkpoint folder."""
    root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tavola-run-{_stamp()}"
    return TableStore(spark, root, fmt)
