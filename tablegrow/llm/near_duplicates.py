"""Near duplicates: an exact Jaccard join of word-shingle sets in their metric space.

The Jaccard distance is a metric, so pivots can divide the documents:

1. In a random order of all shingles, a document lies in the region of the first
   shingle it holds.  Two documents share that region with a probability equal to
   their similarity.  Regions of several orders are intersected and the division
   is repeated until a linked pair misses every common region with a probability
   below ``MISS``, less than that of two shingles having the same 64-bit hash.
2. In each region the most central document is the pivot.  All others are compared
   with it; those within the distance are linked to it and need no comparing with
   each other.
3. Regions that hold several groups after that are divided again into rings by the
   distance to the pivot.  By the triangle inequality only documents of the same or
   neighbouring rings can be linked, so each one is copied to the next ring and the
   rings are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegrow.llm.graph import connected_components
from tablegrow.llm.joining import spread_left_join
from tablegrow.llm.set_links import WORD_BYTES, compared_pairs, links_in_blocks, shingle_sets
from tablegrow.llm.text_arrays import mixed, runs, split_words, word_sets
from tablegrow.sources.storage import materialize

#: Orders intersected per region, and the chance that a pair exactly at the threshold shares no region.
ORDERS = 5
MISS = 1e-11


def region_count(percent: int) -> int:
    """Divisions needed for a pair with a similarity of ``percent`` to share a region."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** ORDERS)))


def regions(sets: list[np.ndarray], count: int) -> np.ndarray:
    """Region numbers of non-empty shingle sets, one column per division."""
    flat, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    factors = np.random.default_rng(7).integers(0, 2**63, count * ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sets), count), np.uint64)
    for k in range(count):
        key = np.full(len(sets), k, np.uint64)
        for factor in factors[k * ORDERS : (k + 1) * ORDERS]:
            key = mixed(key + np.minimum.reduceat(flat * factor, starts))
        out[:, k] = key
    return out.view(np.int64)


def _described(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, identity and regions of each row's shingle set."""
    count = region_count(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text", 400_000):
            sets = word_sets(split_words(batch.column("text"), WORD_BYTES), words)
            filled = [s for s in sets if len(s)]
            found = iter(regions(filled, count)) if filled else iter(())
            own = [next(found) if len(s) else None for s in sets]
            keys = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(own, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_shingles", "set_key", "regions"])

    return rows.mapInArrow(describe, "id long, n_shingles long, set_key binary, regions array<long>")


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` percent.

    One row per document: ``id_col``, ``n_shingles`` (distinct shingles of
    ``words`` words, A-Z lower-cased) and ``component_id``, the smallest id
    reachable over links, its own if it has none.  A text of fewer words is one
    shingle; null and empty texts have none and link with nothing.  Rows without
    an id link with nothing and have no component.  Rows that share an id count as one
    document in links.  Equal sets are compared once.  ``docs`` needs a long id.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = materialize(_described(rows, words, percent), "shingles")
    some = described.where("n_shingles > 0 AND id IS NOT NULL")
    distinct = some.groupBy("set_key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("regions").alias("regions")
    )
    distinct = materialize(distinct, "distinct-sets")
    placed = distinct.select("id", F.explode("regions").alias("region"))
    crowded = placed.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(placed.join(crowded, "region"), "regions")
    links = _region_links(members, rows, words, percent)
    groups = connected_components(links)
    firsts = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left")
    firsts = firsts.where("copies > 1 OR component IS NOT NULL").select("set_key", F.coalesce("component", "id").alias("component"))
    return spread_left_join(described, firsts, ["set_key"]).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )


def _region_links(members: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough links between documents of common regions to connect every group."""
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    weighted = members.join(central, "id")
    first = Window.partitionBy("region").orderBy(F.desc("weight"), "id")
    pivots = weighted.withColumn("place", F.row_number().over(first)).where("place = 1").select("region", F.col("id").alias("pivot"))
    around = materialize(members.join(pivots, "region").select("region", "size", "id", "pivot"), "pivots")
    texts = rows.join(central.select("id"), "id", "left_semi")
    sets = materialize(shingle_sets(texts, words), "sets")
    pairs = around.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    compared = materialize(compared_pairs(pairs, sets), "compared")
    near = compared.where(f"100 * common >= {percent} * union").select("a", "b")
    groups = materialize(connected_components(near), "groups")

    # Regions whose documents, without the pivot, are still in several groups.
    rest = around.where("size > 2 AND id <> pivot").join(groups.withColumnRenamed("node", "id"), "id", "left")
    rest = rest.withColumn("group", F.coalesce("component", "id"))
    several = rest.groupBy("region").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("held"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("held_too"),
    ).where("low < high")
    # Regions of the same documents are divided once; 128 bits tell their sets apart.
    once = several.groupBy("held", "held_too").agg(F.min("region").alias("region"))
    width = 1 - percent / 100
    open_rest = rest.join(once, "region", "left_semi").join(
        compared.select(F.col("a").alias("id"), F.col("b").alias("pivot"), (1 - F.col("common") / F.col("union")).alias("distance")),
        ["id", "pivot"],
    )
    ring = F.floor(F.col("distance") / (width + 1e-9))
    ringed = materialize(open_rest.select("region", "id", "group", F.explode(F.array(ring, ring + 1)).alias("ring")), "rings")
    found = links_in_blocks(ringed, ["region", "ring"], sets, percent)
    return materialize(near.union(found), "near-links")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id of each group, all columns unchanged."""
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col)
    dropped = groups.where(F.col("component_id") < F.col(id_col)).select(F.col(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents sharing at least 85 % of their 4-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)
