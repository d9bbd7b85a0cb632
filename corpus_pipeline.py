"""Preparing a training corpus: clean, deduplicate, decontaminate and pack documents.

Each stage reads what the one before it kept, so every stage can be rerun alone.

All stages take null and empty texts, repeated rows, empty tables and columns of their
own beside the usual ones.  A null text counts as empty.  All empty texts are copies of
one another, so one of them stays; it is neither toxic nor near any other text.  Repeated
rows are copies too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegrow.llm.decontamination import without_benchmark_text
from tablegrow.llm.exact_duplicates import without_exact_duplicates
from tablegrow.llm.labels import training_labels
from tablegrow.llm.near_duplicates import without_near_duplicates
from tablegrow.llm.packing import pack_documents
from tablegrow.llm.toxicity import without_toxic_documents
from tablegrow.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those the toxicity model rejects; without labels all stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without_toxic_documents(docs, training_labels(labels, "toxic", 3, 1))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group sharing 80 % of their 5-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that hold passages of the benchmark."""
    return without_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per document piece."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, keeping each one's result in a table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
