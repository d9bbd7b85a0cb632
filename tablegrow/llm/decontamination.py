"""Finding benchmark passages in a corpus with suffix arrays.

Every task builds suffix arrays over shards of its documents and searches all
suffixes of the benchmark items in them.  A suffix of a shard that starts with
too few benchmark words for any match is left out of the array.  Overlapping
matches are merged into the longest verbatim stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.llm.text_arrays import Words, byte_table, runs, split_words

#: Digits, letters and every character beyond ASCII.
WORD_BYTES = byte_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

#: Text bytes per shard, and benchmark characters per search; a larger benchmark is searched in parts.
SHARD_BYTES = 4_000_000
BENCHMARK_CHARS = 32_000_000


@dataclass
class BenchmarkSuffixes:
    """The items' words, numbered from 1, and their suffixes that are long enough to begin with a passage."""

    vocabulary: np.ndarray
    words: np.ndarray
    begins: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: np.ndarray


def benchmark_suffixes(items: list[tuple], window: int) -> BenchmarkSuffixes:
    """Suffixes of (id, text) items; ``length`` is that of the passage each begins with."""
    words = split_words(pa.array([text for _, text in items], pa.string()), WORD_BYTES)
    vocabulary, ids = np.unique(words.hashes(), return_inverse=True)
    first = np.cumsum(words.per_row) - words.per_row
    size = np.minimum(words.per_row, window)
    counts = np.where(words.per_row > 0, words.per_row - size + 1, 0)
    item = np.repeat(np.arange(len(items)), counts)
    begins = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    names = np.array(["" if i is None else str(i) for i, _ in items], dtype=object)
    return BenchmarkSuffixes(vocabulary, ids + 1, begins, size[item], item, names)


def suffix_order(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` sorted by at least ``depth`` following words; each round doubles the compared length."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    length = 1
    while length < depth:
        ahead = np.zeros_like(rank)
        ahead[: max(len(rank) - length, 0)] = rank[length:] + 1
        rank = np.unique(rank * (len(rank) + 1) + ahead, return_inverse=True)[1].astype(np.int64)
        length *= 2
    return starts[np.argsort(rank[starts], kind="stable")]


def search(words: np.ndarray, order: np.ndarray, found: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: the range of ``order`` whose suffixes begin with each benchmark suffix's passage."""
    low = np.zeros(len(found.begins), np.int64)
    high = np.full(len(found.begins), len(order), np.int64)
    active = np.arange(len(low))

    def bound(depth: int, after: bool) -> np.ndarray:
        a, b, word = low[active], high[active], found.words[found.begins[active] + depth]
        while (going := a < b).any():
            middle = (a + b) // 2
            at = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)]
            less = at <= word if after else at < word
            a, b = np.where(going & less, middle + 1, a), np.where(going & ~less, middle, b)
        return a

    for depth in range(int(found.length.max())):
        active = np.flatnonzero((low < high) & (found.length > depth))
        low[active], high[active] = bound(depth, False), bound(depth, True)
    return low, high


def passages(words: Words, hashes: np.ndarray, found: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard lie in benchmark passages, and (row, item) of every find."""
    nothing = np.zeros(len(hashes), bool), np.zeros((0, 2), np.int64)
    if not len(found.begins) or not len(hashes):
        return nothing
    at = np.minimum(np.searchsorted(found.vocabulary, hashes), len(found.vocabulary) - 1)
    number = np.where(found.vocabulary[at] == hashes, at + 1, 0)
    known = number > 0
    # Runs of benchmark words in one document, each closed by a zero that no passage has.
    opens = known.copy()
    opens[1:] &= ~known[:-1] | (words.row[1:] != words.row[:-1])
    begin = np.flatnonzero(opens)
    length = np.bincount(np.cumsum(opens)[known] - 1, minlength=len(begin))
    long_enough = length >= found.length.min()
    begin, length = begin[long_enough], length[long_enough]
    if not len(begin):
        return nothing
    spot = np.cumsum(length + 1) - (length + 1)
    source = np.arange((length + 1).sum()) + np.repeat(begin - spot, length + 1)
    closing = np.zeros(len(source), bool)
    closing[spot + length] = True
    sequence = np.where(closing, 0, number[np.minimum(source, len(number) - 1)])
    order = suffix_order(sequence, np.flatnonzero(~closing), int(found.length.max()))
    low, high = search(sequence, order, found)
    count = np.maximum(high - low, 0)
    suffix = np.repeat(np.arange(len(count)), count)
    position = source[order[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)]]
    size = len(hashes) + 1
    change = np.bincount(position, minlength=size) - np.bincount(position + found.length[suffix], minlength=size)
    pairs = np.unique(words.row[position] * len(found.names) + found.item[suffix])
    return np.cumsum(change[:-1]) > 0, np.stack(np.divmod(pairs, len(found.names)), axis=1)


def shard_report(texts: pa.Array, parts: list[BenchmarkSuffixes]) -> tuple[np.ndarray, np.ndarray, list, list]:
    """Per text: words, words in passages, ids of the items found, and the stretches as word positions."""
    words = split_words(texts, WORD_BYTES)
    hashes, inside = words.hashes(), np.zeros(len(words.row), bool)
    items: list[set] = [set() for _ in words.per_row]
    for found in parts:
        hit, pairs = passages(words, hashes, found)
        inside |= hit
        for row, item in pairs:
            items[row].add(found.names[item])
    edge = np.ones(len(inside) + 1, bool)
    edge[1:-1] = (inside[1:] != inside[:-1]) | (words.row[1:] != words.row[:-1])
    edges, first = np.flatnonzero(edge), np.cumsum(words.per_row) - words.per_row
    spans: list[list] = [[] for _ in words.per_row]
    for a, b in zip(edges[:-1], edges[1:]):
        if inside[a]:
            row = words.row[a]
            spans[row].append({"start": int(a - first[row]), "end": int(b - first[row])})
    return words.per_row, np.bincount(words.row[inside], minlength=len(items)), [sorted(i) for i in items], spans


def _shared(benchmark: DataFrame, window: int) -> list[Broadcast]:
    """The benchmark's suffixes for every task, in parts of bounded size."""
    context, parts, held, size = benchmark.sparkSession.sparkContext, [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BENCHMARK_CHARS:
            parts.append(context.broadcast(benchmark_suffixes(held, window)))
            held, size = [], 0
    return [*parts, context.broadcast(benchmark_suffixes(held, window))]


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Benchmark passages in every document.

    A passage is ``window`` consecutive words of an item, or the whole item if it
    has fewer.  Columns: ``id_col``, ``n_words``, ``n_hit`` (words inside a
    passage), ``items`` (ids of the items found, sorted as strings) and ``spans``
    (the verbatim stretches, as word positions).  Null and empty texts have no
    words; a null item id counts as an empty string; repeated rows stay; other
    columns are not read.  With an empty benchmark nothing is found.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = _shared(benchmark, window)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text", SHARD_BYTES):
            n_words, n_hit, items, spans = shard_report(batch.column("text"), [part.value for part in shared])
            columns = [pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_words", "n_hit", "items", "spans"])

    schema = f"id {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
    return rows.mapInArrow(report, schema).withColumnRenamed("id", id_col)


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns unchanged."""
    shared = _shared(benchmark, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, text_col, SHARD_BYTES):
            n_hit = shard_report(batch.column(text_col), [part.value for part in shared])[1]
            yield batch.filter(pa.array(n_hit == 0))

    return docs.mapInArrow(clean, docs.schema)


def document_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and from which items."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_text(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
