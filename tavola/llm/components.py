"""Connected components of a table of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for every
    node in ``links`` (``a``, ``b``).

    Large-star and small-star steps (Kiveris et al., 2014) hang each node's neighbours
    on their smallest member until nothing changes. Links shrink to one for each node,
    and the number of steps grows with the logarithm of the longest chain. Links with
    a null or with two equal ends are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least).distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).toDF("node", "component")
