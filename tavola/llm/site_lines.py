"""Removal of boilerplate lines by how often a site repeats them.

For each site, the pages that hold a line are counted and divided by the site's
pages. Lines above a ratio are boilerplate there, while the same line on another
site may stay. Copies and near copies of a page count as one, so a copied article is
not taken for boilerplate. Pages are compared by the lines of their own, as a long menu
would make different stories look alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.shared import free_name, stored
from tavola.llm.similar_documents import similar_documents

END_WORDS = 4
OWN_WORDS = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank line."""
    plain = F.btrim(line, F.lit(" \t\r"))
    return F.when(plain != "", F.xxhash64(plain))


def _ends(line: Column) -> Column:
    """Hashes of a line's first and last words. An edited copy of a line keeps one of them."""
    plain = F.btrim(line, F.lit(" \t\r"))
    return F.array(*[F.xxhash64(F.lit(k), F.substring_index(plain, " ", k)) for k in (END_WORDS, -END_WORDS)])


def _own_text(text: Column, repeated: Column, ends: Column) -> Column:
    """A page's lines that are neither repeated ones nor edited copies of these; the whole
    text if they hold fewer than ``OWN_WORDS`` words."""
    own = F.filter(_lines(text), lambda x: _key(x).isNotNull() & ~F.array_contains(repeated, _key(x)) & ~F.arrays_overlap(ends, _ends(x)))
    joined = F.array_join(own, "\n")
    return F.when(F.size(F.split(F.btrim(joined), r"\s+")) >= OWN_WORDS, joined).otherwise(text)


def boilerplate_lines(docs: DataFrame, site: str = "source", ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """Per site (column ``site``), the hashes of its boilerplate lines.

    A line is boilerplate when at least ``min_pages`` pages of the site hold it and
    their share of the site's pages exceeds ``ratio``. Pages that are near copies of
    each other (see ``similar_documents``) by the lines of their own hold it once; a page
    without such lines is compared as a whole. A site has at most (mean
    lines of a page) / ``ratio`` such lines, so its list is short however many
    pages it has.
    """
    pages = docs.where("text is not null").select(
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        "text",
        F.array_distinct(F.filter(F.transform(_lines(F.col("text")), lambda x: F.struct(_key(x).alias("line"), _ends(x).alias("ends"))), lambda x: x["line"].isNotNull())).alias("lines"),
    )
    # Null stands for the page itself, so one pass counts pages and lines.
    itself = F.array(F.struct(F.lit(None).cast("long").alias("line"), F.lit(None).cast("array<long>").alias("ends")))
    rows = pages.select("site", F.xxhash64("text").alias("page"), F.inline(F.concat(itself, "lines")))
    counts = rows.distinct().groupBy("site", "line", "ends").count()
    totals = counts.where("line is null").select("site", F.col("count").alias("pages"))
    often = (F.col("count") >= min_pages) & (F.col("count") > ratio * F.col("pages"))
    repeated = counts.where((F.col("count") >= min_pages) & F.col("line").isNotNull()).join(totals, "site").where(often)
    repeated = stored(repeated.groupBy("site", "pages").agg(F.collect_list("line").alias("repeated"), F.flatten(F.collect_list("ends")).alias("ends")), "repeated-lines")
    # Only pages with such lines have to be compared to find the copies among them.
    holders = pages.join(repeated, "site").withColumn("lines", F.array_intersect("lines.line", "repeated")).where("size(lines) > 0")
    own = _own_text(F.col("text"), F.col("repeated"), F.col("ends")).alias("text")
    holders = stored(holders.select(F.monotonically_increasing_id().alias("doc_id"), "site", "pages", own, "lines"), "line-holders")
    articles = similar_documents(holders.select("doc_id", "text")).select("doc_id", "component_id")
    held = holders.select("doc_id", "site", "pages", F.explode("lines").alias("line")).join(articles, "doc_id")
    held = held.select("site", "pages", "line", "component_id").distinct().groupBy("site", "pages", "line").count()
    return held.where(often).groupBy("site").agg(F.collect_list("line").alias("lines"))


def without_boilerplate(
    docs: DataFrame, site: str = "source", ratio: float = 0.01, min_pages: int = 5, counts: bool = False
) -> DataFrame:
    """``docs`` with the boilerplate lines of each site removed from ``text``.

    They go whatever share of a page they make up. Blank lines are never counted or
    removed. Pages without a site form one site; null and empty texts, other columns
    and repeated rows stay as they are. With ``counts``, ``n_lines`` and ``n_dropped``
    follow the other columns.
    """
    # Stored, its size is known before the join, so a short list spares the texts a shuffle.
    found = stored(boilerplate_lines(docs, site, ratio, min_pages), "site-lines")
    key, drop, lines, kept = (free_name(docs, x) for x in ("site_key", "site_lines", "all_lines", "kept_lines"))
    joined = docs.withColumn(key, F.coalesce(F.col(site).cast("string"), F.lit(""))).join(
        found.select(F.col("site").alias(key), F.col("lines").alias(drop)), key, "left"
    )
    stays = lambda line: _key(line).isNull() | ~F.array_contains(F.col(drop), F.coalesce(_key(line), F.lit(0)))
    cut = joined.withColumn(lines, _lines(F.col("text"))).withColumn(
        kept, F.when(F.col(drop).isNull(), F.col(lines)).otherwise(F.filter(F.col(lines), stays))
    )
    out = cut.withColumn("text", F.when(F.size(kept) < F.size(lines), F.array_join(kept, "\n")).otherwise(F.col("text")))
    more = [
        F.greatest(F.size(lines), F.lit(0)).alias("n_lines"),
        F.greatest(F.size(lines) - F.size(kept), F.lit(0)).alias("n_dropped"),
    ]
    return out.select(*docs.columns, *(more if counts else []))
