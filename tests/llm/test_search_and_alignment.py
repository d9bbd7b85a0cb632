"""Ranked search, token alignment and SuperMinHash groups against plain versions, on small odd rows."""

import math
import os
import re
import string
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tablegrow.llm import minhash_groups, ranking
from tablegrow.llm.alignment import PairedTokenizers, aligned_tokens
from tablegrow.llm.bpe import byte_symbols, read_tokenizer, tokenizer_path

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORDS = "the old house by a river was sold again in spring while rain fell on its garden and roof for days".split()
# Made-up texts: null, empty, repeated, other scripts, control characters, special strings and one long text.
TEXTS = [
    None, "", " ", "  two  spaces  ", "One word", "ONE word", "Straße 12, naïve café", "漢字 und 😀🎉 é", "a\tb\n\nc \r\n d",
    "<|endoftext|> and </s> or <0x0A>", "x▁y is no space", "zwölf " * 30, " ".join(WORDS), " ".join(WORDS[:-1]) + " nights",
    " ".join(WORDS) + "!", " ".join(reversed(WORDS)), " ".join(WORDS), "river " * 3000, "e" * 5000, "\x00\x1f",
]


@pytest.fixture(scope="module")
def docs(spark):
    # A column named like one of the operators' own.
    rows = [(10 * k, text, "odd") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = {10 * k: Counter(terms.findall((t or "").translate(LOWER))) for k, t in enumerate(TEXTS)}
    lengths = {k: sum(c.values()) for k, c in counted.items()}
    n, total = sum(x > 0 for x in lengths.values()), sum(lengths.values())
    held = Counter(t for c in counted.values() for t in c)
    asked = {1: "The RIVER, the river", 2: "zwölf café house", 3: "", 4: None, 5: "nowhere", 6: " ".join(WORDS)}
    expected = []
    for item, text in asked.items():
        scored = []
        for doc, uses in counted.items():
            size = 75 + 25 * lengths[doc] * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * uses[t] // (1000 * uses[t] + 12 * size))
                for t, times in Counter(terms.findall((text or "").translate(LOWER))).items() if t in uses
            )
            if score:
                scored.append((-score, doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:4], 1)]
    queries = spark.createDataFrame([*asked.items(), (1, asked[1])], "item_id long, text string")
    for passes in (4_000_000, 40):
        monkeypatch.setattr(ranking, "QUERY_BYTES", passes)
        assert sorted(tuple(r) for r in ranking.ranked_documents(docs, queries, top=4).collect()) == sorted(expected)
    assert ranking.ranked_documents(docs.limit(0), queries).isEmpty() and ranking.ranked_documents(docs, queries.limit(0)).isEmpty()


def test_skipping_lists_loses_no_document():
    draw = np.random.default_rng(3)
    size, words = 9000, 12
    queries = ranking.Queries(np.arange(words, dtype=np.uint64), [], draw.integers(1, 5000, words), size, 40 * size)
    term, row, uses = [], [], []
    for word in range(words):
        docs = np.flatnonzero(draw.random(size) < draw.choice([0.002, 0.05, 0.4, 0.9]))
        term.append(np.full(len(docs), word)), row.append(docs), uses.append(draw.integers(1, 4, len(docs)))
    part = (np.arange(size) * 3, *(np.concatenate(x) for x in (term, row, uses)), draw.integers(5, 80, size))
    segment = ranking.Segment.build([part], queries)
    for _ in range(20):
        asked = np.unique(draw.integers(0, words, 6))
        repeats = draw.integers(1, 3, len(asked))
        best = ranking.Best(15)
        ranking.search(segment, asked, repeats, best)
        total = np.zeros(size, np.int64)
        for t, times in zip(asked, repeats):
            total[segment.docs[segment.starts[t] : segment.starts[t + 1]]] += times * segment.scores[segment.starts[t] : segment.starts[t + 1]]
        order = np.lexsort((segment.ids, -total))[:15]
        order = order[total[order] > 0]
        assert best.ids.tolist() == segment.ids[order].tolist() and best.scores.tolist() == total[order].tolist()


def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    symbols, names = byte_symbols(), {k: t for t, k in a.get_vocab().items()}
    spelled = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    groups = []
    for text in texts:
        own = []
        if text:
            left = [(k, bytes(symbols[c] for c in names[k])) for k in a.encode(" " + text, add_special_tokens=False).ids]
            right = [(k, spelled(k)) for k in b.encode(text, num_threads=1)]
            if b"".join(x for _, x in left) == b"".join(x for _, x in right) == (" " + text).encode():
                ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (left, right)]
                cuts, parts = sorted(ends[0] & ends[1]), []
                for side in (left, right):
                    place = np.searchsorted(cuts, np.cumsum([len(x) for _, x in side]))
                    own_groups = [[] for _ in cuts]
                    for (k, _), at in zip(side, place):
                        own_groups[at].append(k)
                    parts.append(own_groups)
                own = list(zip(*parts))
        groups.append(own)
    return groups


def test_alignment_equals_whole_text_encoding(docs):
    groups = plain_alignment(TEXTS)
    links = [[(a, b) for x, y in own for a in x for b in y] for own in groups]
    held, most = Counter(pair for own in links for pair in set(own)), defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = []
    for k, (own, pairs) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
        counts = (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(pairs))
        best, total = sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs)
        expected.append((10 * k, *counts, best, total, sha256(text.encode()).hexdigest() if own else ""))
    assert sum(row[1] == 0 for row in expected) >= 3
    for most_pairs in (10**6, 0):
        assert sorted(tuple(r) for r in aligned_tokens(docs, most_pairs=most_pairs).collect()) == expected
    assert aligned_tokens(docs.limit(0)).isEmpty()


def test_new_words_are_encoded_together(monkeypatch):
    with open(tokenizer_path(None, "piece_bpe_32k.model"), "rb") as f:
        both = PairedTokenizers(read_tokenizer(), f.read())
    calls, encode = [], both.a.encode
    monkeypatch.setattr(both.a, "encode", lambda text: calls.append(text) or encode(text))
    # Made-up words; one holds a character that the second tokenizer changes, one text ends in white space.
    words = [f"wo{k}rd{k % 7}" for k in range(3000)]
    numbers, held = both.pieces([" ".join(words), "ends here  \n", "not▁kept", "  two  spaces"])
    assert len(calls) < 200 and held[0] == 3000 and held[2] == 0
    assert [both.texts[k] for k in numbers] == [
        "".join(f"{','.join(map(str, x))}|{','.join(map(str, y))};" for x, y in own)
        for own in plain_alignment([*words, "ends", "here  \n", "  two", " spaces"])
    ]


def plain_groups(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set())
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(10 * k, len(x), 10 * g, g == k) for k, (x, g) in enumerate(zip(sets, group))]


def test_minhash_groups_equal_all_pairs(spark, docs):
    assert sorted(tuple(r) for r in minhash_groups.minhash_groups(docs, words=3).collect()) == plain_groups(TEXTS, 3, 80)
    draw = np.random.default_rng(9)
    base = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(150):
        # Chains of ever more changed copies, so that groups reach beyond direct links.
        at = draw.integers(0, 60)
        base[at] = f"w{draw.integers(10**6)}"
        texts.append(" ".join(base))
    rows = spark.createDataFrame([(10 * k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(tuple(r) for r in minhash_groups.minhash_groups(rows, words=2).collect()) == plain_groups(texts, 2, 80)
    assert minhash_groups.minhash_groups(docs.limit(0)).isEmpty()


def test_rows_without_an_id_are_kept(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in minhash_groups.minhash_groups(rows).collect()}
    assert got == {None: (None, True), 4: (2, False), 2: (2, True)}


def test_signature_estimates_the_similarity():
    draw = np.random.default_rng(1)
    for size in (1, 7, 400):
        first = [draw.integers(0, 2**63, size, dtype=np.uint64) for _ in range(40)]
        second = [np.append(x[: size - size // 9], draw.integers(0, 2**63, size // 9, dtype=np.uint64)) for x in first]
        equal = (minhash_groups.super_minhash(first) == minhash_groups.super_minhash(second)).mean()
        assert equal == pytest.approx((size - size // 9) / (size + size // 9), abs=0.03)
        assert (minhash_groups.super_minhash(first[:1]) == minhash_groups.super_minhash(first)[:1]).all()
