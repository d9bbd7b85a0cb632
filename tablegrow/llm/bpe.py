"""Token ids of texts by a byte-level BPE file of the ``tokenizers`` library.

Spaces between two visible characters are boundaries no token crosses, so a text
is cut there and each distinct piece is encoded once per process.  The result is
the one the library gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property

#: Distinct pieces remembered per process; the memory is emptied when full, which changes no result.
MAX_PIECES = 200_000

#: White space of this length goes to the tokenizers library; the faster encoder's pattern matcher runs out of stack on a million of it.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(r"\s{%d}" % LONG_SPACE)
_SPACE_RUN = re.compile(r"\s | \s")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(path: str | None, name: str) -> str:
    """``path``, or by default ``name`` in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's content; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR."""
    with open(tokenizer_path(path, name), encoding="utf-8") as f:
        return f.read()


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts piece by piece.  ``plain`` treats strings of special tokens as ordinary text."""

    def __init__(self, spec: str, plain: bool = False):
        import tiktoken

        self.spec, self.plain = spec, plain
        parts = json.loads(spec)
        self.special = [] if plain else [t["content"] for t in parts["added_tokens"]]
        model, split = parts["model"], parts["pre_tokenizer"] or {}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
        vocab = model["vocab"]
        ranks = [vocab["".join(m)] for m in merges]
        self.cuttable = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and parts["normalizer"] is None
            and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in parts["added_tokens"])
        )
        self.fast = None
        if self.cuttable and ranks == sorted(ranks) and not model.get("ignore_merges"):
            symbols = byte_symbols()
            own = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if all(c in symbols for c in token)}
            self.fast = tiktoken.Encoding("pieces", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=own, special_tokens={})
        self.ids: dict[str, bytes] = {}
        self.counts: dict[str, int] = {}

    @cached_property
    def library(self):
        """The tokenizers library's encoder, loaded for the few texts that need it."""
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.spec)
        library.encode_special_tokens = self.plain
        return library

    def encode(self, piece: str) -> list[int]:
        """Token ids of a text, encoded as a whole."""
        hard = len(piece) >= LONG_SPACE and _LONG_SPACE.search(piece)
        if self.fast is None or hard or any(s in piece for s in self.special):
            return self.library.encode(piece, add_special_tokens=False).ids
        return self.fast.encode_ordinary(piece)

    def _pieces(self, text: str) -> list[str]:
        if not self.cuttable:
            return [text]
        return _SAFE_SPACE.split(text) if _SPACE_RUN.search(text) else text.split(" ")

    def count(self, text: str) -> int:
        """The number of tokens of a text."""
        if not text:
            return 0
        first, *rest = self._pieces(text)
        known = self.counts
        try:
            return len(self.encode(first)) + sum(map(known.__getitem__, rest))
        except KeyError:
            if len(known) > MAX_PIECES:
                known.clear()
            for piece in set(rest).difference(known):
                known[piece] = len(self.encode(" " + piece))
            return len(self.encode(first)) + sum(map(known.__getitem__, rest))

    def text(self, ids: list[int]) -> str:
        """The text that the ids of a whole text stand for."""
        if self.fast is None:
            return self.library.decode(ids, skip_special_tokens=False)
        return self.fast.decode_bytes(ids).decode("utf-8")

    def packed(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        first, *rest = self._pieces(text)
        known, head = self.ids, array("I", self.encode(first)).tobytes()
        try:
            return head + b"".join(map(known.__getitem__, rest))
        except KeyError:
            if len(known) > MAX_PIECES:
                known.clear()
            for piece in set(rest).difference(known):
                known[piece] = array("I", self.encode(" " + piece)).tobytes()
            return head + b"".join(map(known.__getitem__, rest))


_ENCODERS: dict[tuple[int, bool], PieceEncoder] = {}


def encoder(spec: str, plain: bool = False) -> PieceEncoder:
    """This process's encoder for a tokenizer file's content."""
    key = (hash(spec), plain)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(spec, plain)
    return _ENCODERS[key]


def unpacked(packed: bytes) -> list[int]:
    """The numbers in a string of little-endian unsigned 32-bit ids."""
    ids = array("I")
    ids.frombytes(packed)
    return ids.tolist()
