"""Near duplicates by SuperMinHash signatures, banding, exact verification and grouping.

Each element of a shingle set deals its random numbers over the slots of a signature in
the order of a permutation of its own: the first number, below 1, to the first slot, the
second, between 1 and 2, to the next one, and so on.  A slot keeps the least number it is
dealt.  So a set fills its slots evenly, which makes the share of equal slots a less
noisy estimate of the similarity than with independent orders, and the dealing stops as
soon as every slot is filled.

Sets that agree in all slots of a band are candidates.  Candidates are compared exactly
on their full shingle sets: first with one set of their band, then, where a band still
holds several groups, the groups with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.llm.graph import connected_components
from tablegrow.llm.joining import spread_left_join
from tablegrow.llm.set_links import WORD_BYTES, compared_pairs, links_in_blocks, shingle_sets
from tablegrow.llm.text_arrays import mixed, runs, split_words, word_sets
from tablegrow.sources.storage import materialize

#: Bands of a signature and slots in each.  Two sets with a similarity of 0.8 agree in no band with a probability of 1.3e-7.
BANDS, ROWS = 40, 5

_TURN = np.uint64(0x9E3779B97F4A7C15)


def super_minhash(sets: list[np.ndarray], slots: int = BANDS * ROWS) -> np.ndarray:
    """Signatures of non-empty sets of 64-bit numbers: one row per set, one 64-bit number per slot."""
    elements, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    out = np.zeros((len(sets), slots), np.uint64)
    empty = np.ones((len(sets), slots), bool)
    order = None
    for turn in range(slots):
        drawn = mixed(elements + np.uint64((turn + 1) * int(_TURN) % 2**64))
        pick = turn + (drawn % np.uint64(slots - turn)).astype(np.int64)
        if order is None:
            # The first step of a permutation needs no table of it.
            slot = pick
        else:
            at = np.arange(len(elements))
            slot = order[at, pick].astype(np.int64)
            order[at, pick] = order[:, turn]
        cell = owner * slots + slot
        own = empty.ravel()[cell]
        least = np.full(out.size, np.iinfo(np.uint64).max)
        np.minimum.at(least, cell[own], mixed(drawn[own]))
        new = np.zeros(out.size, bool)
        new[cell[own]] = True
        out.ravel()[new] = least[new]
        empty.ravel()[new] = False
        waiting = empty.any(axis=1)
        if not waiting.any():
            break
        kept = waiting[owner]
        if order is None:
            elements, owner, first = elements[kept], owner[kept], pick[kept]
            order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(elements), 1))
            order[np.arange(len(elements)), first] = 0
        elif not kept.all():
            elements, owner, order = elements[kept], owner[kept], order[kept]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    slots = signatures.reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), slots.shape[:2]).copy()
    for k in range(ROWS):
        keys = mixed(keys * _TURN + slots[:, :, k])
    return keys.view(np.int64)


def _signed(rows: DataFrame, words: int) -> DataFrame:
    """Size, identity and band keys of each row's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text", 400_000):
            sets = word_sets(split_words(batch.column("text"), WORD_BYTES), words)
            filled = [s for s in sets if len(s)]
            # Few sets at a time, whose permutations then fit into the processor's cache.
            bands = (keys for low in range(0, len(filled), 20) for keys in band_keys(super_minhash(filled[low : low + 20])))
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_shingles", "set_key", "bands"])

    return rows.mapInArrow(sign, "id long, n_shingles long, set_key binary, bands array<long>")


def _links(members: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect every group of similar sets among ``members`` (``band``, ``id``, ``first``)."""
    texts = rows.join(members.select("id").distinct(), "id", "left_semi")
    sets = materialize(shingle_sets(texts, words), "sets")
    pairs = members.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    near = materialize(compared_pairs(pairs, sets).where(f"100 * common >= {percent} * union").select("a", "b"), "verified")
    groups = materialize(connected_components(near), "groups")

    # Every member was compared with the first one; what is left are links among the others.
    rest = members.where("id <> first").join(groups.withColumnRenamed("node", "id"), "id", "left")
    rest = rest.select("band", "id", F.coalesce("component", "id").alias("group"))
    several = rest.groupBy("band").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("held"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("held_too"),
    ).where("low < high")
    # Bands of the same sets are compared once; 128 bits tell them apart.
    once = several.groupBy("held", "held_too").agg(F.min("band").alias("band"))
    open_bands = materialize(rest.join(once, "band", "left_semi"), "open-bands")
    return materialize(near.union(links_in_blocks(open_bands, ["band"], sets, percent)), "links")


def minhash_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents whose shingle sets are similar by ``percent`` percent or more.

    One row per document: ``id_col``, ``n_shingles`` (distinct shingles of ``words``
    words, A-Z lower-cased), ``component_id`` (the smallest id reachable over links, its
    own included) and ``kept``, true for that smallest one.  A text of fewer words is one
    shingle; null and empty texts have none and link with nothing.  Rows without an id
    link with nothing, have no component and are kept.  Rows that share an id count as one
    document in links.  Equal sets are compared once, however many documents have them.
    An empty table gives no rows; other columns are not read.

    Every link is verified on the full sets.  ``BANDS`` and ``ROWS`` are set for
    thresholds of 80 percent and more.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(_signed(rows, words), "signatures")
    distinct = materialize(
        signed.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")),
        "distinct-sets",
    )
    banded = distinct.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = materialize(banded.join(shared.drop("last"), "band"), "bands")
    groups = connected_components(_links(members, rows, words, percent))
    known = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left")
    known = known.where("copies > 1 OR component IS NOT NULL").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return spread_left_join(signed.drop("bands"), known, ["set_key"]).select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def document_minhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents sharing at least 80 % of their 4-word shingles, one document of each kept."""
    return minhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=80)
