"""Texts as byte arrays: words, their hashes and word n-grams for a whole Arrow batch at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in runs of about this many bytes; one longer text is a run of its own.
RUN_BYTES = 2_000_000
#: Words are hashed in blocks of about this many bytes, each of which takes some 40 bytes of memory meanwhile.
HASH_BYTES = 1 << 18

_BYTES = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_table(excluded: list[tuple[int, int]]) -> np.ndarray:
    """True for the bytes that belong to words: all but the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and each row's offsets; null counts as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(batches: Iterator[pa.RecordBatch], text: str, limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` text bytes, so memory doesn't follow the batch size."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts: lower-cased bytes, spans in them, and the row each word is in."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    per_row: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        powers = np.full(int(lengths.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        held, out = np.cumsum(lengths), np.empty(len(lengths), np.uint64)
        cuts = np.unique([0, *np.searchsorted(held, np.arange(HASH_BYTES, held[-1], HASH_BYTES)), len(lengths)])
        for low, high in zip(cuts.tolist(), cuts[1:].tolist()):
            own = lengths[low:high]
            first = np.cumsum(own) - own
            within = np.arange(own.sum()) - np.repeat(first, own)
            letters = _BYTES[self.data[within + np.repeat(self.starts[low:high], own)]]
            out[low:high] = np.add.reduceat(letters * powers[within], first)
        return mixed(out)


def split_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find the maximal runs of ``word_bytes`` in each text, after lower-casing A-Z."""
    raw, offsets = utf8_bytes(column)
    data = LOWER[raw]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    begins = (inside[1:-1] > inside[:-2])
    stops = (inside[1:-1] > inside[2:])
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] |= inside[1:-1][edges] > 0
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[last] |= inside[1:-1][last] > 0
    starts = np.flatnonzero(begins)
    cuts = np.searchsorted(starts, offsets)
    per_row = np.diff(cuts)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.repeat(np.arange(len(per_row)), per_row), per_row)


def word_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each row's distinct ``size``-word shingles as sorted 64-bit hashes.

    A row with fewer words, but not none, has its whole word sequence as its one shingle.
    """
    hashes, out = words.hashes(), []
    n = len(hashes)
    grams = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        grams[: n - k] += hashes[k:] * np.uint64(2 * k + 3)
        grams[: n - k] = mixed(grams[: n - k])
    low = 0
    for count in words.per_row:
        if count >= size:
            out.append(np.unique(grams[low : low + count - size + 1]))
        elif count:
            whole = np.uint64(count)
            for h in hashes[low : low + count]:
                whole = mixed(np.array([whole]) * _BASE + h)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        low += count
    return out
