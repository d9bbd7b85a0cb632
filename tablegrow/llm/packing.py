"""Packing documents into training sequences of a fixed number of tokens.

Best-fit decreasing: documents are first cut into full windows; the rests are
placed longest first, each into the open window it fills best.  Every task packs
its own rows in blocks of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.llm.bpe import encoder, read_tokenizer
from tablegrow.llm.text_arrays import runs

#: Tokens gathered before a block is packed and passed on; the only rows held in memory.
BLOCK_TOKENS = 3_000_000


class OpenWindows:
    """Open windows by remaining capacity, over a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        """Record that ``window`` has ``capacity`` tokens left."""
        if capacity:
            self.at[capacity].append(window)
            self._change(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity of at least ``length``, with that capacity."""
        tree, node = self.tree, length + self.leaves
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return self.at[capacity].pop(), capacity


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Window number and offset of each piece, placing the longest first."""
    open_windows, places, used = OpenWindows(window), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take(lengths[i])
        if found is None:
            found, used = (used, window), used + 1
        number, capacity = found
        places[i] = (number, window - capacity)
        open_windows.put(number, capacity - lengths[i])
    return places


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``window`` tokens.

    One row per piece: ``id_col``; ``start`` (its document's tokens before it);
    ``length``; ``ids`` (little-endian unsigned 32-bit numbers); ``doc_tokens``;
    ``sequence_id`` and ``offset``, gapless from 0; and ``padded_length``, what a
    batch pads the sequence to: its own length if that is a power of two, else
    ``window``.  Null or empty texts are the end id alone; repeated rows are
    packed again; other columns are not read.  An empty table gives no rows.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "padded_length"]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, padded_length long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(spec.value).packed, end_id.to_bytes(4, "little")
        first, pieces, held = TaskContext.get().partitionId() << 33, [], 0
        id_type = None

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            places = best_fit([len(p[2]) // 4 for p in pieces], window)
            filled: dict[int, int] = {}
            for (number, _), piece in zip(places, pieces):
                filled[number] = filled.get(number, 0) + len(piece[2]) // 4
            padded = {k: n if n & (n - 1) == 0 else window for k, n in filled.items()}
            out = [
                (doc, start, len(ids) // 4, ids, total, first + number, offset, padded[number])
                for (doc, start, ids, total), (number, offset) in zip(pieces, places)
            ]
            first += len(filled)
            for low in range(0, len(out), 2000):
                columns = [list(c) for c in zip(*out[low : low + 2000])]
                arrays = [pa.array(columns[0], id_type), *map(pa.array, columns[1:3]), pa.array(columns[3], pa.binary())]
                yield pa.RecordBatch.from_arrays([*arrays, *map(pa.array, columns[4:])], names=names)

        for batch in runs(batches, "text"):
            id_type = batch.schema.field("id").type
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                pieces += [(doc, at, ids[4 * at : 4 * (at + window)], total) for at in range(0, total, window)]
                held += total
            if held >= BLOCK_TOKENS:
                yield from flush()
                pieces, held = [], 0
        if pieces:
            yield from flush()

    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def packed_document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in 2048-token sequences, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length"
    )
