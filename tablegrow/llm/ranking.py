"""Ranked lexical search: the best documents of a corpus for each of many queries.

A first pass counts how many documents hold each query term.  In a second pass every
task indexes its documents a segment at a time and runs all queries over it:

1. A query's short posting lists are summed term by term into accumulators, which from
   then on are one list with a bound of its own.
2. That list and the long ones are then read document by document, a range at a time.
   Lists whose bounds together can't lift a document into the best ones name no
   candidates; candidates are looked up in them, skipping everything in between, until
   their own bound falls below the best ones.

Scores are whole numbers, so every run and every partitioning gives the same ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegrow.llm.text_arrays import byte_table, runs, split_words

#: ASCII letters, digits and every character beyond ASCII.
TERM_BYTES = byte_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
#: Text bytes that a segment's index covers, and documents whose lists are read at once.
SEGMENT_BYTES, RANGE = 24_000_000, 4096
#: Query text that one pass over the corpus answers.
QUERY_BYTES = 4_000_000
#: A list is short if it holds no more than this share of a segment's documents.
SHORT_SHARE = 1 / 16


@dataclass
class Queries:
    """Distinct terms of a set of queries, each query's terms with their repeats, and the corpus counts."""

    terms: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    documents: int = 0
    length: int = 0


def read_queries(texts: list[str | None]) -> Queries:
    """The terms of each query text."""
    words = split_words(pa.array(texts, pa.string()), TERM_BYTES)
    terms, place = np.unique(words.hashes(), return_inverse=True)
    ends = np.cumsum(words.per_row)
    return Queries(terms, [np.unique(place[end - n : end], return_counts=True) for end, n in zip(ends, words.per_row)])


def postings(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, row and uses of each query term in a run of texts, ordered by row, and all terms per row."""
    words = split_words(column, TERM_BYTES)
    hashes = words.hashes()
    if not len(terms) or not len(hashes):
        return *(np.zeros(0, np.int64) for _ in range(3)), words.per_row
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    found = terms[place] == hashes
    key, uses = np.unique(words.row[found] * len(terms) + place[found], return_counts=True)
    return key % len(terms), key // len(terms), uses, words.per_row


@dataclass
class Segment:
    """Posting lists of the query terms over some documents: document numbers and scores, term after term."""

    ids: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    scores: np.ndarray

    @classmethod
    def build(cls, parts: list[tuple], queries: Queries) -> Segment:
        """Index runs of documents given as (ids, terms, rows, uses, lengths)."""
        ids, lengths = (np.concatenate([p[k] for p in parts]) for k in (0, 4))
        firsts = np.cumsum([0, *(len(p[0]) for p in parts)])
        term = np.concatenate([p[1] for p in parts])
        doc = np.concatenate([p[2] + first for p, first in zip(parts, firsts)])
        uses = np.concatenate([p[3] for p in parts])
        order = np.argsort(term, kind="stable")
        term, doc, uses = term[order], doc[order], uses[order]
        # Term frequency saturates and long documents count less, in thousandths and rounded down.
        size = 75 + (25 * lengths[doc] * queries.documents) // max(queries.length, 1)
        scores = queries.weights[term] * ((1_000_000_000 * uses) // (1000 * uses + 12 * size))
        return cls(ids, np.searchsorted(term, np.arange(len(queries.terms) + 1)), doc, scores)

    def lists(self, terms: np.ndarray, repeats: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """The non-empty posting lists of a query, each with the greatest score in it."""
        out = []
        for term, times in zip(terms, repeats):
            low, high = self.starts[term], self.starts[term + 1]
            if low < high:
                scores = self.scores[low:high] * times
                out.append((self.docs[low:high], scores, int(scores.max())))
        return out


def summed(docs: list[np.ndarray], scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct documents of several lists in order, and the sum of each one's scores."""
    if not docs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    all_docs, all_scores = np.concatenate(docs), np.concatenate(scores)
    order = np.argsort(all_docs, kind="stable")
    all_docs, all_scores = all_docs[order], all_scores[order]
    first = np.flatnonzero(np.append(True, all_docs[1:] != all_docs[:-1])) if len(all_docs) else np.zeros(0, np.int64)
    return all_docs[first], np.add.reduceat(all_scores, first) if len(first) else all_scores


@dataclass
class Best:
    """The best documents of one query so far, and the score that a document needs to be among them."""

    top: int
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[order], scores[order]


def search(segment: Segment, terms: np.ndarray, repeats: np.ndarray, best: Best) -> None:
    """Bring the documents of a segment into a query's best ones."""
    found = segment.lists(terms, repeats)
    short = [x for x in found if len(x[0]) <= SHORT_SHARE * len(segment.ids)]
    lists = [x for x in found if len(x[0]) > SHORT_SHARE * len(segment.ids)]
    docs, scores = summed([x[0] for x in short], [x[1] for x in short])
    # Accumulators alone already bound the last of the best documents from below.
    least = best.least
    if len(docs):
        lists.append((docs, scores, int(scores.max())))
        if len(docs) >= best.top:
            least = max(least, int(np.partition(scores, -best.top)[-best.top]))
    lists.sort(key=lambda x: x[2])
    below = np.cumsum([0, *(x[2] for x in lists)])
    edges = np.arange(0, len(segment.ids) + RANGE, RANGE)
    cuts = [np.searchsorted(x[0], edges) for x in lists]
    for k in range(len(edges) - 1):
        # Documents that only the first lists hold stay below the least score.
        skipped = max(int(np.searchsorted(below, least, side="left")) - 1, 0)
        own = [(x[0][c[k] : c[k + 1]], x[1][c[k] : c[k + 1]]) for x, c in zip(lists, cuts)]
        docs, scores = summed([d for d, _ in own[skipped:]], [s for _, s in own[skipped:]])
        for rest in range(skipped, 0, -1):
            able = scores + below[rest] >= least
            docs, scores = docs[able], scores[able]
            others, values = own[rest - 1]
            if len(docs) and len(others):
                at = np.minimum(np.searchsorted(others, docs), len(others) - 1)
                scores = scores + np.where(others[at] == docs, values[at], 0)
        able = scores >= least
        if able.any():
            best.add(segment.ids[docs[able]], scores[able])
            least = max(least, best.least)


def _counted(rows: DataFrame, queries: Queries) -> Queries:
    """``queries`` with term weights and corpus counts, from one pass over all documents."""
    terms = rows.sparkSession.sparkContext.broadcast(queries.terms)
    size = len(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count the documents with terms, and all their terms.
        uses = np.zeros(size + 2, np.int64)
        for batch in batches:
            for run in runs(iter([batch]), "text"):
                term, _, _, lengths = postings(run.column("text"), terms.value)
                uses[:size] += np.bincount(term, minlength=size)
                uses[size:] += (lengths > 0).sum(), lengths.sum()
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["place", "n"])

    # At most one row per term of the bounded query set.
    sums = rows.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    uses = np.zeros(size + 2, np.int64)
    for place, n in sums:
        uses[place] = n
    total = int(uses[size])
    queries.weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(n) + 1))) for n in uses[:size]], np.int64)
    queries.documents, queries.length = total, int(uses[size + 1])
    return queries


def _best_documents(rows: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """The best documents of each query (by its place in ``texts``) in every task."""
    queries = rows.sparkSession.sparkContext.broadcast(_counted(rows, read_queries(texts)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        best = [Best(top) for _ in asked.wanted]
        parts, held = [], 0

        def search_all() -> None:
            segment = Segment.build(parts, asked)
            for (terms, repeats), own in zip(asked.wanted, best):
                search(segment, terms, repeats, own)

        for batch in runs(batches, "text"):
            parts.append((batch.column("id").to_numpy(), *postings(batch.column("text"), asked.terms)))
            held += batch.column("text").nbytes
            if held >= SEGMENT_BYTES:
                search_all()
                parts, held = [], 0
        if parts:
            search_all()
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [query, *(np.concatenate([getattr(b, name) for b in best] or [query]) for name in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])

    return rows.mapInArrow(find, "query long, id long, score long")


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` best documents of each query: ``query_id_col``, ``rank`` from 1, ``id_col``, ``score``.

    Terms are runs of letters and digits, A-Z lower-cased.  A rare term weighs more, and
    repeats of a term in a document add less and less, the less the longer the document.
    Equal scores rank by ascending id; documents without any term of a query are left
    out, so a query without terms has no rows, nor has an empty table.  Null texts have no
    terms.  Equal query rows count once; rows that share an id but not the text are ranked
    each on its own.  Documents without an id are not ranked and not counted.

    Queries are answered in passes of about ``QUERY_BYTES`` of query text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("query_text")).distinct()
    size = asked.agg(F.sum(F.octet_length("query_text"))).first()[0] or 0
    passes = -(-size // QUERY_BYTES) or 1
    results = []
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("query_id", "query_text"), F.lit(passes)) == turn).collect()
        names = docs.sparkSession.createDataFrame(
            [(k, row[0]) for k, row in enumerate(part)], f"query long, query_id {asked.schema['query_id'].dataType.simpleString()}"
        )
        found = _best_documents(rows, [row[1] for row in part], top)
        # The best of many tasks are narrowed down in 32 shares first, so no task ranks them all.
        for share in ([F.pmod(F.xxhash64("id"), F.lit(32))], []):
            order = Window.partitionBy("query", *share).orderBy(F.desc("score"), "id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        results.append(found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.union(more)
    return ranked.toDF(query_id_col, "rank", id_col, "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that each benchmark item finds first."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)
