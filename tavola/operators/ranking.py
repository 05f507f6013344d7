"""Positions and running totals in one global order without a single-task sort.

A window with no partition moves every row into one task. Here rows are
range-partitioned on the sort keys and sorted within each partition; a row's
position is its index within the partition plus the row counts of all earlier
partitions. Only one small row per partition (its count and sum) reaches the
driver, so the work stays spread however many rows are ranked.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.session import ensure_checkpoint_dir

_PART = "__range_part"
_POS = "__range_pos"


def money_order(total: Column) -> Column:
    """A sum of money to sort by. The last digits of a sum of doubles depend on the order
    of its terms, so equal sums would otherwise not always tie."""
    return F.round(total, 6)


def _offsets_map(values: dict[int, float | int], cast: str) -> Column:
    if not values:
        return F.create_map().cast(f"map<int,{cast}>")
    keys = sorted(values)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]).cast("array<int>"),
        F.array(*[F.lit(values[k]) for k in keys]).cast(f"array<{cast}>"),
    )


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str,
    running_sum: tuple[str, str] | None = None,
    num_partitions: int | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """Add ``rank_col`` = 1-based position under ``order`` (which must be a total
    order for ranks to be unique), and optionally ``running_sum = (source, name)``:
    the sum of ``source`` over this and all earlier rows. Tables that may hold over two
    billion rows need ``rank_type="long"``.

    The range-partitioned rows are checkpointed so the per-partition counts and
    the final numbering read the same partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Sized like any other shuffle of this session, which is tuned to the data.
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    staged = (
        ordered.withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
        .checkpoint()
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    if running_sum:
        aggs.append(F.sum(F.col(running_sum[0]).cast("double")).alias("s"))
    per_part = sorted(staged.groupBy(_PART).agg(*aggs).collect(), key=lambda r: r[_PART])
    parts = [r[_PART] for r in per_part]
    counts = [0] + list(accumulate(r["n"] for r in per_part))[:-1]
    out = staged.withColumn(
        rank_col,
        (F.element_at(_offsets_map(dict(zip(parts, counts)), "bigint"), F.col(_PART)) + F.col(_POS) + 1).cast(
            rank_type
        ),
    )
    if running_sum:
        source, name = running_sum
        sums = [0.0] + list(accumulate((r["s"] or 0.0) for r in per_part))[:-1]
        within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(
            name,
            F.element_at(_offsets_map(dict(zip(parts, sums)), "double"), F.col(_PART))
            + F.sum(F.coalesce(F.col(source).cast("double"), F.lit(0.0))).over(within),
        )
    return out.drop(_PART, _POS)
