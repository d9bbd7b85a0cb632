"""Links between similar shingle sets: exact comparison of given pairs, and of all sets of a cell in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegrow.llm.text_arrays import byte_table, runs, split_words, word_sets

#: Everything but ASCII white space.
WORD_BYTES = byte_table([(0x20, 0x20), (0x09, 0x0D)])
#: Sets of one cell are compared in pairs of blocks of about this size.
BLOCK = 256


def shingle_sets(rows: DataFrame, words: int) -> DataFrame:
    """The shingle set of each row as packed 64-bit numbers."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            own = word_sets(split_words(batch.column("text"), WORD_BYTES), words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.tobytes() for s in own], pa.binary())], names=["id", "shingles"])

    return rows.mapInArrow(sets, "id long, shingles binary")


def compared_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Common shingles and union size of each pair of documents ``a``, ``b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, union = [], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common.append(int((both[1:] == both[:-1]).sum()))
                union.append(len(both) - common[-1])
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(union, pa.int64())], names=["a", "b", "common", "union"])

    full = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return full.mapInArrow(compare, "a long, b long, common long, union long")


def _block_links(percent: int):
    """Compare the documents of one block; returns links that join documents not yet in one group."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id")
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        ids, groups, sizes = block["id"].to_numpy(), block["group"].to_numpy().copy(), np.array([len(s) for s in sets])
        values, inverse, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = uses[inverse] > 1
        column = (np.cumsum(uses > 1) - 1)[inverse[shared]]
        owner, common = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
        by = np.argsort(column, kind="stable")
        owner, column = owner[by], column[by]
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
            a, b = np.searchsorted(column, [low, low + 8192])
            holds = np.zeros((len(sets), 8192), np.float32)
            holds[owner[a:b], column[a:b] - low] = 1
            common += holds @ holds.T
        union = sizes[:, None] + sizes[None, :] - common
        links = []
        for i, j in zip(*np.nonzero(np.triu(100 * common >= percent * union, 1))):
            if groups[i] != groups[j]:
                links.append((ids[i], ids[j]))
                groups[groups == groups[j]] = groups[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def links_in_blocks(members: DataFrame, cell: list[str], sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the groups of each cell wherever sets of different groups are similar.

    ``members`` has the columns of ``cell``, ``id`` and ``group``; ``sets`` has ``id`` and
    ``shingles``.  Members of a cell's largest group are linked already: they are
    compared with the others only.  A task holds two blocks, however large a cell is.
    """
    sizes = members.groupBy(*cell, "group").agg(F.count(F.lit(1)).alias("n")).groupBy(*cell).agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"), F.max("n").alias("most"), F.sum("n").alias("all")
    ).where("all > most")
    in_largest, parts = F.col("group") == F.col("largest"), lambda n: F.ceil(n / BLOCK).cast("int")
    dealt = members.join(sizes, cell).withColumns(
        {"linked": parts(F.col("most")), "others": parts(F.col("all") - F.col("most"))}
    ).withColumn("part", F.pmod(F.xxhash64("id"), F.when(in_largest, F.col("linked")).otherwise(F.col("others"))).cast("int"))
    pair = lambda p, q: F.struct(p.alias("p"), q.alias("q"))
    upto = lambda name: F.sequence(F.lit(0), F.col(name) - 1)
    part = F.col("part")
    with_linked = F.transform(upto("linked"), lambda q: pair(part, -1 - q))
    with_others = F.filter(F.transform(upto("others"), lambda r: pair(F.least(r, part), F.greatest(r, part))), lambda b: b["p"] < b["q"])
    own = F.when(in_largest, F.transform(upto("others"), lambda r: pair(r, -1 - part))).otherwise(F.concat(with_linked, with_others))
    blocks = dealt.withColumn("block", F.explode(own)).join(sets, "id")
    return blocks.select(*cell, "block", "id", "group", "shingles").groupBy(*cell, "block").applyInPandas(
        _block_links(percent), "a long, b long"
    )
