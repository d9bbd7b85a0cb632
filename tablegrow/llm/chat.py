"""Chat conversations as token sequences with a loss mask.

Roles and texts are encoded apart and joined by reserved ids that no text can
produce.  Written out, the reserved ids are control strings; the same strings
inside a text are escaped with a backslash, so the written form reads back too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegrow.llm.bpe import PieceEncoder, encoder, read_tokenizer, unpacked
from tablegrow.llm.text_arrays import runs

#: Written forms of the reserved ids: before the role, between role and text, after the text.
CONTROLS = ("### ", ": ", " </turn>\n")
_ESCAPED = re.compile(r"\\|#|(?<=:) |</turn>")
_UNESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    """Put a backslash before every backslash and into every control string, so that none is left."""
    return _ESCAPED.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPED.sub(r"\1", text)


def first_reserved(encode: PieceEncoder) -> int:
    """The first id after the vocabulary; the controls take it and the next two."""
    return encode.library.get_vocab_size(with_added_tokens=True)


def format_turn(encode: PieceEncoder, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of one turn, and which of them are trained on (an assistant's text)."""
    start = first_reserved(encode)
    role_ids, text_ids = (np.frombuffer(encode.packed(escape(t)), "<u4") for t in (role, text))
    segments = [[start], role_ids, [start + 1], text_ids, [start + 2]]
    ends = np.cumsum([len(s) for s in segments])
    change = np.zeros(ends[-1] + 1, np.int8)
    if role == "assistant":
        change[ends[2]] += 1
        change[ends[3]] -= 1
    return np.concatenate(segments).astype("<u4"), np.cumsum(change[:-1]).astype(np.uint8)


def read_turn(encode: PieceEncoder, ids: list[int], mask: bytes) -> tuple[str, str, str, int]:
    """Role, text and trained text of a formatted turn, and the length of its written form."""
    start = first_reserved(encode)
    middle = ids.index(start + 1)
    role, text = encode.text(ids[1:middle]), encode.text(ids[middle + 1 : -1])
    trained = encode.text([i for i, m in zip(ids, mask) if m])
    return unescape(role), unescape(text), unescape(trained), len(role) + len(text) + sum(map(len, CONTROLS))


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids and loss mask of every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns ``conv_id``, ``turn``, ``ids`` (little-endian unsigned 32-bit
    numbers) and ``loss_mask`` (a byte, 0 or 1, per id).  A conversation's
    sequence is its rows in the order of ``turn``.  Null roles and texts are
    empty; repeated rows are turns of their own; other columns are not read.
    """
    spec = turns.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    names = ["conv_id", "turn", "ids", "loss_mask"]

    def encode_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value, plain=True)
        for batch in runs(batches, "text"):
            done = [format_turn(encode, r or "", t or "") for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            columns = [pa.array([part[k].tobytes() for part in done], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *columns], names=names)

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(encode_turns, "conv_id long, turn long, ids binary, loss_mask binary")


def conversation_digests(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What the rows of :func:`format_conversations` say when read back, one row per conversation.

    Columns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, each followed by a line feed), ``loss_chars`` and ``loss_sha256`` (all
    trained text), and ``formatted_chars``.  Turns are read back in parallel; a
    conversation is then hashed as a stream, so a long one is never held whole.
    """
    spec = formatted.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value, plain=True)
        for batch in runs(batches, "ids"):
            ids, masks = batch.column("ids").to_pylist(), batch.column("loss_mask").to_pylist()
            back = [read_turn(encode, unpacked(i), m) for i, m in zip(ids, masks)]
            columns = [pa.array([b[k] for b in back], kind) for k, kind in enumerate([pa.string()] * 3 + [pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *columns], names=["conv_id", "turn", "role", "text", "trained", "chars"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        state, out = None, []

        def closed() -> tuple:
            conv, n, all_turns, loss_chars, loss, chars = state
            return conv, n, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            for conv, role, text, trained, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "trained", "chars"))):
                if state is None or state[0] != conv:
                    if state is not None:
                        out.append(closed())
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(trained)
                state[4].update(trained.encode())
                state[5] += chars
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names=names)
                out = []
        if state is not None:
            last = closed()
            yield pa.RecordBatch.from_arrays([pa.array([last[k]], kind) for k, kind in enumerate(kinds)], names=names)

    turns = formatted.mapInArrow(read, "conv_id long, turn long, role string, text string, trained string, chars long")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
