"""Row, null and distinct counts of every column of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _number(name: str, kind: T.DataType) -> Column | None:
    """The value as a whole number; None for columns that hold none."""
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(name)
    return F.col(name).cast("long") if isinstance(kind, T.IntegralType | T.BooleanType) else None


def _text(name: str, kind: T.DataType) -> Column:
    """At most 32 bytes that are equal for equal values only: the value, or a hash as long as
    no value that stands for itself."""
    value = (F.col(name) if isinstance(kind, T.StringType | T.BinaryType) else F.col(name).cast("string")).cast("binary")
    return F.when(F.octet_length(value) < 32, value).otherwise(F.unhex(F.sha2(value, 256))).cast("string")


def profile_columns(df: DataFrame, not_counted: tuple[str, ...] = ()) -> DataFrame:
    """One row per column: the table's rows, rows where the column is null, and distinct
    other values, which are null for doubles and for the columns ``not_counted``.

    Equal values are brought together before the shuffle, so a value that most rows share is
    one row for each task. Numbers and texts are shuffled apart, each in its shortest form."""
    counted = [f for f in df.schema if f.name not in not_counted and not isinstance(f.dataType, T.DoubleType)]
    numbers = {f.name: x for f in counted if (x := _number(f.name, f.dataType)) is not None}
    texts = {f.name: _text(f.name, f.dataType) for f in counted if f.name not in numbers}
    # One row over the whole table, also if that is empty.
    filled = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count(F.col(f.name)).alias(f"filled_{k}") for k, f in enumerate(df.schema)])
    columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"filled_{k}").alias("filled")) for k, f in enumerate(df.schema)])
    distinct = df.sparkSession.createDataFrame([], "column_name string, distinct_values long")
    for values in (numbers, texts):
        if values:
            cells = F.array(*[F.struct(F.lit(k).alias("at"), value.alias("value")) for k, value in enumerate(values.values())])
            counts = df.select(F.inline(cells)).where("value is not null").distinct().groupBy("at").agg(F.count(F.lit(1)).alias("distinct_values"))
            distinct = distinct.unionByName(counts.select(F.array(*[F.lit(x) for x in values])[F.col("at")].alias("column_name"), "distinct_values"))
    return filled.select("total_rows", F.inline(columns)).join(distinct, "column_name", "left").select(
        "column_name", "total_rows", (F.col("total_rows") - F.col("filled")).alias("null_rows"),
        F.when(F.col("column_name").isin([*numbers, *texts]), F.coalesce("distinct_values", F.lit(0))).alias("distinct_values"),
    )


def profile_tables(tables: dict[str, DataFrame], not_counted: tuple[str, ...] = ()) -> DataFrame:
    """``profile_columns`` of several tables, with the name of each."""
    profiles = [profile_columns(df, not_counted).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, profiles)
