"""Each job of this package over whole tables: functions of a session and the
folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.benchmark_overlap import benchmark_overlap
from tavola.llm.length_buckets import pack_documents
from tavola.llm.main_text import extract_main_text
from tavola.llm.repeated_passages import without_repeats
from tavola.llm.sharding import shard_documents
from tavola.llm.shared import shared_path
from tavola.llm.similar_documents import similar_documents
from tavola.llm.site_lines import without_boilerplate
from tavola.llm.target_sampling import resample
from tavola.llm.toxicity import toxicity_scores, train
from tavola.llm.vector_search import nearest_vectors
from tavola.llm.warc import read_warc, write_warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return without_boilerplate(_table(spark, folder, "documents"), counts=True)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with each row's place.
    A row's shard depends on the bytes of all slots, so the law is ``bytes``."""
    docs = _table(spark, folder, "documents")
    rows = shard_documents(docs, 24, map_path=shared_path(docs, "slot-map"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in padded training batches."""
    return pack_documents(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC and list the records read back."""
    pages = _table(spark, folder, "pages")
    path = shared_path(pages, "warc")
    write_warc(pages, path)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_warc(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"),
        number("refers_to").alias("refers_to"), "target_uri",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the held-out fifth
    of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity_scores(docs, train(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return similar_documents(_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removal of 100-byte strings that occurred earlier."""
    kept = without_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches for every twentieth vector, among all others."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its likeness to the benchmark, and the rank of the quarter drawn
    by it."""
    found = resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
