"""Steps that several jobs of this package need."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tavola.session import ensure_checkpoint_dir


def shared_path(df: DataFrame, name: str) -> str:
    """A new path in the checkpoint folder, which all executors share."""
    return f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then read the table instead of computing it again, also after
    executors are lost.
    """
    path = shared_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or that with underscores behind it if ``df`` has such a column."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
