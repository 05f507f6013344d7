"""Prepares a document corpus for training, stage by stage.

Each stage takes the documents that the stage before it kept, and all but the
last return the same columns. ``run`` stores every stage's result, so a later
stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.llm.benchmark_overlap import without_benchmark_documents
from tavola.llm.length_buckets import pack_documents
from tavola.llm.shared import stored
from tavola.llm.similar_documents import similar_documents
from tavola.llm.site_lines import without_boilerplate
from tavola.llm.toxicity import train, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the table ``labels`` doesn't call toxic."""
    return without_toxic(docs, train(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that their source repeats on many pages."""
    return without_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = similar_documents(docs).where("component_id != doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark_documents(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document in padded training batches."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
