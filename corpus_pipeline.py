"""Turns raw documents into packed training sequences.

Toxic documents, near copies, documents that hold benchmark items and documents that
hold secrets are removed in turn; what is left is packed. Each stage sees all that
the one before it kept, written and read again as Parquet, so a failed stage can be
repeated alone.

Rows that share a doc_id are treated as one document: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.decontamination import find_benchmark_items
from hotgrid.llm.jaccard_join import link_similar_documents
from hotgrid.llm.packing import pack_table
from hotgrid.llm.secrets import find_secrets
from hotgrid.llm.toxicity import keep_clean_documents, train_toxicity_model
from hotgrid.llm.words import read_corpus_table
from hotgrid.sources.storage import fresh_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose most toxic passage scores below one half."""
    labels = read_corpus_table(spark, data_dir, "labels", "doc_id", "toxic")
    return keep_clean_documents(docs, train_toxicity_model(docs, labels))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = link_similar_documents(docs).where("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_items(docs, read_corpus_table(spark, data_dir, "benchmark", "item_id", "text"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no secret."""
    found = find_secrets(docs).where(F.size("spans") > 0)
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_table(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`; returns the packed sequences' layout."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
