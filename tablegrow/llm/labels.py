"""Bounded training samples from a table of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_labels(labels: DataFrame, label: str, modulus: int, held_out: int) -> DataFrame:
    """Usable labels outside the held-out fold: ``doc_id`` and ``label``, one row per document.

    The fold of a document is the CRC-32 of its id's decimal text modulo ``modulus``.
    """
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (fold(F.col("doc_id"), modulus) != held_out))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def fold(doc_id, modulus: int):
    """The fold number of a document id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def sample(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled documents, chosen alike in every run and without regard to order."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
