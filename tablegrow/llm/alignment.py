"""Aligning the tokens of two tokenizers over the same text.

A byte-level BPE file of the ``tokenizers`` library (A) and a ``sentencepiece`` model (B)
encode each text.  The bytes that a text's tokens stand for, one after another, are the
text itself, so they say where each token ends.  Where tokens of both end at the same byte,
the text is cut into groups.

No token of either tokenizer crosses from a visible character into a space.  So texts are
cut there, and a process encodes and aligns every distinct piece once, many at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.llm.bpe import PieceEncoder, byte_symbols, read_tokenizer, tokenizer_path
from tablegrow.llm.text_arrays import runs
from tablegrow.sources.storage import materialize

#: The first space after a visible character, if a visible character follows the spaces.
_CUT = re.compile(r"(?<=\S) (?= *\S)")
#: Spaces that are not alone between visible characters.
_OTHER_SPACE = re.compile(r"\s | \s|^ | $")
#: New pieces encoded as one text.
JOINED = 64
#: Distinct pieces, and characters of them, remembered per process; the memory is emptied when full, which changes no result.
MAX_PIECES, MAX_CHARS = 400_000, 8_000_000
#: Linked id pairs whose counts are sent to all tasks, at about 30 bytes each; more are dealt out with the links.
MAX_PAIRS = 4_000_000


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of ``starts[0] .. starts[0] + counts[0] - 1``, then those of the next range, and so on."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _repeats(groups: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group in order, their uses, and each group's first place and number of distinct ids."""
    keys, uses = np.unique(groups << 32 | ids, return_counts=True)
    sizes = np.bincount(keys >> 32, minlength=count)
    return keys & 0xFFFFFFFF, uses, np.cumsum(sizes) - sizes, sizes


class PairedTokenizers:
    """Two tokenizers and the alignment of every piece of text seen."""

    def __init__(self, a_spec: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = PieceEncoder(a_spec, plain=True)
        parts, symbols = json.loads(a_spec), byte_symbols()
        vocab = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, number in vocab.items():
            self.a_bytes[number] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        self.b = SentencePieceProcessor(model_proto=b_model)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)
        ]
        self.cuttable = self.a.cuttable and not any(re.search("[^▁]▁", name) for name in names)
        self.size = len(self.a_bytes) * len(self.b_bytes)
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes))
        most = max(len(self.a_bytes), len(names))
        self.spelled = {mark: np.array([f"{k}{mark}" for k in range(most)], object) for mark in ",|;"}
        self.forget()

    def forget(self) -> None:
        """Empty the memory of pieces."""
        self.known: dict[str, int] = {}
        self.chars = 0
        # Per piece: tokens of A and B, groups, links; whether both tokenizers keep its bytes; its groups as text.
        self.sizes, self.kept = np.zeros((0, 4), np.int64), np.zeros(0, bool)
        self.texts: list[str] = []
        # Links of all pieces, one after another: the pair of ids and its repeats.
        self.firsts, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encoded(self, pieces: list[str], joined: int) -> tuple[list[str], list[int], list[int], list[str]]:
        """Pieces whose bytes both tokenizers keep, with all their ids of A and of B, and the other pieces.

        Up to ``joined`` pieces are encoded as one text.  White space at a piece's end
        would go on in the next piece, so such a piece ends its text.
        """
        ends = [k for k, p in enumerate(pieces, 1) if p[-1].isspace()] if joined > 1 else []
        cuts = sorted({*range(0, len(pieces), joined), *ends, len(pieces)})
        parts = [pieces[low:high] for low, high in zip(cuts, cuts[1:])]
        texts = ["".join(own) for own in parts]
        kept, a_ids, b_ids, lost = [], [], [], []
        for own, text, y in zip(parts, texts, self.b.encode([t[1:] for t in texts], num_threads=1)):
            x, raw = self.a.encode(text), text.encode()
            if b"".join(map(self.a_bytes.__getitem__, x)) == raw == b"".join(map(self.b_bytes.__getitem__, y)):
                kept += own
                a_ids += x
                b_ids += y
            else:
                lost += own
        return kept, a_ids, b_ids, lost

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces, which all start with a space that B adds itself."""
        good, a_ids, b_ids, lost = self._encoded(pieces, JOINED if self.cuttable else 1)
        if lost and self.cuttable:
            more, a_more, b_more, lost = self._encoded(lost, 1)
            good, a_ids, b_ids = good + more, a_ids + a_more, b_ids + b_more
        pieces, n = good + lost, len(good)
        sizes, texts, links = np.zeros((len(pieces), 4), np.int64), [""] * len(pieces), np.zeros(len(pieces), np.int64)
        if good:
            piece_ends = np.cumsum([len(p.encode()) for p in good])
            a_ids, b_ids = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
            a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
            n_a, n_b = (np.diff(np.searchsorted(ends, piece_ends, side="right"), prepend=0) for ends in (a_ends, b_ends))
            cuts = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]
            a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
            group_ends = np.searchsorted(cuts, piece_ends, side="right")
            # Links of a group: its distinct ids of A with those of B.
            x, x_uses, _, x_sizes = _repeats(a_group, a_ids, len(cuts))
            y, y_uses, y_first, y_sizes = _repeats(b_group, b_ids, len(cuts))
            own = np.repeat(np.arange(len(cuts)), x_sizes)
            other = spread(y_first[own], y_sizes[own])
            pairs = np.repeat(x, y_sizes[own]) * len(self.b_bytes) + y[other]
            times = np.repeat(x_uses, y_sizes[own]) * y_uses[other]
            per_group = np.stack([np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))])
            both = np.concatenate([[0], np.cumsum(per_group[0] * per_group[1])])
            distinct = np.concatenate([[0], np.cumsum(x_sizes * y_sizes)])
            group_starts = np.append(0, group_ends[:-1])
            sizes[:n] = np.stack([n_a, n_b, group_ends - group_starts, both[group_ends] - both[group_starts]], axis=1)
            links[:n] = distinct[group_ends] - distinct[group_starts]
            self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
            # Ids with the mark that follows each: a comma inside a group's side, a bar after A's, a semicolon after B's.
            a_marked = np.where(np.append(a_group[1:] == a_group[:-1], False), self.spelled[","][a_ids], self.spelled["|"][a_ids])
            b_marked = np.where(np.append(b_group[1:] == b_group[:-1], False), self.spelled[","][b_ids], self.spelled[";"][b_ids])
            order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
            marked, ends = np.concatenate([a_marked, b_marked])[order].tolist(), np.cumsum(n_a + n_b).tolist()
            texts[:n] = ["".join(marked[low:high]) for low, high in zip([0, *ends], ends)]
        self.known.update(zip((p[1:] for p in pieces), range(len(self.texts), len(self.texts) + len(pieces))))
        self.chars += sum(map(len, pieces))
        self.sizes, self.kept = np.concatenate([self.sizes, sizes]), np.concatenate([self.kept, np.arange(len(pieces)) < n])
        self.firsts = np.concatenate([self.firsts, self.firsts[-1] + np.cumsum(links)])
        self.texts += texts

    def _pieces(self, text: str) -> list[str]:
        if not self.cuttable:
            return [text]
        return _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")

    def pieces(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts, and how many each has: none if it is empty or a tokenizer doesn't keep its bytes."""
        if len(self.texts) > MAX_PIECES or self.chars > MAX_CHARS:
            self.forget()
        # Without the space in front of each piece.
        parts = [self._pieces(t) if t else [] for t in texts]
        new = [" " + p for p in set(chain.from_iterable(parts)).difference(self.known)]
        for low in range(0, len(new), 20_000):
            self._learn(new[low : low + 20_000])
        counts = np.array([len(own) for own in parts])
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, counts.sum())
        row = np.repeat(np.arange(len(parts)), counts)
        lost = np.bincount(row, weights=~self.kept[numbers], minlength=len(parts)) > 0
        return numbers[~lost[row]], np.where(lost, 0, counts)


_PAIRED: dict[tuple[int, int], PairedTokenizers] = {}


def paired(files: tuple[str, bytes]) -> PairedTokenizers:
    """This process's tokenizers for two files' content."""
    key = (hash(files[0]), hash(files[1]))
    if key not in _PAIRED:
        _PAIRED[key] = PairedTokenizers(*files)
    return _PAIRED[key]


def _described(rows: DataFrame, files) -> DataFrame:
    """Token, group and link counts of each row, with a number for the row and the distinct id pairs it links."""
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, row long, a array<int>, b array<int>, times array<int>"
    names = [column.split()[0] for column in schema.split(", ")]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, first = paired(files.value), TaskContext.get().partitionId() << 33
        for batch in runs(batches, "text"):
            numbers, held = both.pieces(batch.column("text").to_pylist())
            ends = np.append(0, np.cumsum(held))
            sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(both.sizes[numbers], axis=0)])
            sizes = sums[ends[1:]] - sums[ends[:-1]]
            spelled = [both.texts[k] for k in numbers.tolist()]
            digests = [
                sha256("".join(spelled[low:high])[:-1].encode()).hexdigest() if high > low else ""
                for low, high in zip(ends[:-1].tolist(), ends[1:].tolist())
            ]
            # Links of each row's pieces, equal pairs added up.
            per_piece = both.firsts[numbers + 1] - both.firsts[numbers]
            at = spread(both.firsts[numbers], per_piece)
            key = np.repeat(np.repeat(np.arange(len(held)), held), per_piece) * both.size + both.pairs[at]
            order = np.argsort(key, kind="stable")
            key = key[order]
            own = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else order
            times = np.add.reduceat(both.times[at][order], own) if len(own) else own
            row, pair = key[own] // both.size, key[own] % both.size
            cuts = pa.array(np.searchsorted(row, np.arange(len(held) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (pair // len(both.b_bytes), pair % len(both.b_bytes), times)]
            columns = [batch.column("id"), *(pa.array(sizes[:, c]) for c in range(4)), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first + np.arange(len(held))), *lists], names=names)
            first += len(held)

    return rows.mapInArrow(describe, schema)


def aligned_tokens(
    docs: DataFrame,
    a_tokenizer: str | None = None,
    b_tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """How the tokens of two tokenizers meet in each text, which both read with a space in front.

    One row per row of ``docs``: ``id_col``; ``n_a`` and ``n_b``, its tokens; ``n_groups``,
    the parts between places where tokens of both end; ``n_links``, the pairs of an A and
    a B token in one group; ``n_best``, the links whose pair of ids is linked in as many
    documents as any pair of that A id; ``count_sum``, the documents that hold each link's
    pair, summed over the links; ``groups_sha256``, a digest of all groups' ids.

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no
    tokens: zeros and an empty digest.  Repeated rows count as documents of their own.  An
    empty table gives no rows.  Strings of special tokens are plain text.

    The counts of up to ``most_pairs`` pairs go to every task; for more, pairs and links are dealt out by pair.
    """
    with open(tokenizer_path(b_tokenizer, "piece_bpe_32k.model"), "rb") as f:
        files = docs.sparkSession.sparkContext.broadcast((read_tokenizer(a_tokenizer), f.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = materialize(_described(rows, files), "token-links")
    pair = F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")
    links = described.select("row", F.inline(F.arrays_zip("a", "b", "times"))).select("row", "a", pair.alias("pair"), "times")
    counts = materialize(links.groupBy("pair", "a").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    ranked = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    if counts.count() <= most_pairs:
        ranked = F.broadcast(ranked)
    sums = links.join(ranked, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")
    )
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return described.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(*names).withColumnRenamed("id", id_col)


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How byte-level BPE and sentencepiece tokens meet in every document."""
    return aligned_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
