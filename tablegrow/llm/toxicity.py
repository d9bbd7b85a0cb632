"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word as toxic or not.  Its training words are labelled from
labelled documents: a word of a toxic document is toxic if it, or how it begins,
occurs in several unrelated toxic documents and significantly less in clean ones.
Up to ``MAX_COUNTED`` labelled documents of each kind are counted for that; a smaller
sample of them trains the field.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.llm.joining import spread_left_join
from tablegrow.llm.labels import fold, sample, training_labels
from tablegrow.llm.text_arrays import Words, byte_table, mixed, runs, split_words, utf8_bytes
from tablegrow.sources.storage import materialize

#: ASCII letters and every character beyond ASCII.
WORD_BYTES = byte_table([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
#: Bytes of a word's beginning that are features beside the whole word.
BEGINNINGS = (4, 6, 8)
SLOTS = 1 << 20
#: Most toxic documents that the field is trained on; of clean ones it takes up to three times as many.
MAX_LABELLED = 700
#: Most bytes of text that the field is trained on, which bounds the training task's memory.
MAX_BYTES = 40_000_000
#: Most documents of each label in which words are counted.
MAX_COUNTED = 100_000
ROUNDS = 25
#: Words are tagged in blocks of about this many, cut between texts, each of which takes some 200 bytes of memory meanwhile.
BLOCK_WORDS = 1 << 17
#: Fewest toxic documents with a toxic word, and the least log-likelihood ratio (G) of its uses; chance exceeds it once in 3,000 times.
MIN_TOXIC = 3
MIN_RATIO = 13.0
#: Weight that a toxic word or beginning has before training, so that those outside the sample count too.
START_WEIGHT = 8.0


def word_features(words: Words) -> np.ndarray:
    """Weight slots of each word: the word and its beginnings."""
    length = words.ends - words.starts
    out, key = np.empty((len(length), 1 + len(BEGINNINGS)), np.int64), np.zeros(len(length), np.uint64)
    out[:, 0] = words.hashes() & np.uint64(SLOTS - 1)
    for k in range(max(BEGINNINGS)):
        has = length > k
        at = words.data[np.minimum(words.starts + k, len(words.data) - 1)].astype(np.uint64) if len(length) else key
        key = np.where(has, mixed(key * np.uint64(257) + at + np.uint64(1)), key)
        if k + 1 in BEGINNINGS:
            out[:, 1 + BEGINNINGS.index(k + 1)] = mixed(key + np.uint64(k)) & np.uint64(SLOTS - 1)
    return out


def _follow(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """All values of r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + d[t]), whose first step has a = c = 0.

    Steps are composed in chunks side by side, then the chunks are linked.
    """
    n = len(a)
    size = int(np.sqrt(n)) + 1
    chunks = -(-n // size)
    pad = chunks * size - n
    steps = [np.ascontiguousarray(np.concatenate([x, np.full(pad, fill)]).reshape(chunks, size).T) for x, fill in ((a, 1.0), (b, 0.0), (c, 0.0), (d, 1.0))]
    p, q, r, s = (x[0].copy() for x in steps)
    for a1, b1, c1, d1 in zip(*(x[1:] for x in steps)):
        p, q, r, s = a1 * p + b1 * r, a1 * q + b1 * s, c1 * p + d1 * r, c1 * q + d1 * s
        scale = 1 / np.maximum(np.maximum(p, q), np.maximum(r, s))
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    value, entry = 1.0, np.empty(chunks)
    for k, (w, x, y, z) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        entry[k] = value
        value = (w * value + x) / (y * value + z)
    out = np.empty((size, chunks))
    for k, (a1, b1, c1, d1) in enumerate(zip(*steps)):
        entry = (a1 * entry + b1) / (c1 * entry + d1)
        out[k] = entry
    return out.T.reshape(-1)[:n]


@dataclass
class ToxicField:
    """Weights of word features and tag changes, and how expected toxic words become a score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS))
    bias: float = -4.0
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    slope: float = 1.0
    offset: float = 0.0

    def odds(self, features: np.ndarray) -> np.ndarray:
        """Odds that a word is toxic, from the word alone."""
        return np.exp(np.clip(self.weights[features].sum(axis=1) + self.bias, -30, 30))

    def marginals(self, odds: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, and expected tag changes."""
        firsts, toxic, changes = np.flatnonzero(begins), np.empty(len(odds)), np.zeros((2, 2))
        cuts = np.searchsorted(firsts, np.arange(0, len(odds), BLOCK_WORDS))
        cuts = np.unique([*firsts[cuts[cuts < len(firsts)]], len(odds)]).tolist()
        for low, high in zip(cuts, cuts[1:]):
            toxic[low:high], own = self._block_marginals(odds[low:high], begins[low:high])
            changes += own
        return toxic, changes

    def _block_marginals(self, odds: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same of whole texts at once, by forward-backward."""
        (t00, t01), (t10, t11) = np.exp(self.change)
        inner = ~begins
        forward = _follow(np.where(inner, odds * t11, 0), np.where(inner, odds * t01, odds), inner * t10, np.where(inner, t00, 1.0))
        last = np.append(begins[1:], True)
        after = np.append(odds[1:], 1.0)
        backward = _follow(*(x[::-1] for x in (np.where(last, 0, after * t11), np.where(last, 1.0, t10), np.where(last, 0, after * t01), np.where(last, 1.0, t00))))[::-1]
        both = forward * backward
        before, here = forward[:-1][inner[1:]], (odds * backward)[1:][inner[1:]]
        joint = np.stack([np.full(len(before), t00), t01 * here, before * t10, before * t11 * here])
        return both / (1 + both), (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)

    def train(self, features: np.ndarray, begins: np.ndarray, toxic: np.ndarray) -> None:
        """Maximise the likelihood of the tags, with adaptive steps and a small penalty for leaving the first weights."""
        start = self.weights.copy()
        tags = toxic.astype(np.int64)
        pairs = (2 * tags[:-1] + tags[1:])[~begins[1:]]
        seen = np.bincount(pairs, minlength=4).reshape(2, 2)
        key = features @ np.array([1, 1 << 11, 1 << 22, 1 << 33][: features.shape[1]])
        _, at, kind = np.unique(key, return_index=True, return_inverse=True)
        kinds = features[at]
        flat, width = kinds.reshape(-1), features.shape[1]
        speed, bias_speed, change_speed = np.full(SLOTS, 1e-6), 1e-6, np.full((2, 2), 1e-6)
        for _ in range(ROUNDS):
            expected, changes = self.marginals(self.odds(kinds)[kind], begins)
            slope = toxic - expected
            by_kind = np.bincount(kind, weights=slope, minlength=len(kinds))
            step = np.bincount(flat, weights=np.repeat(by_kind, width), minlength=SLOTS) - 0.01 * (self.weights - start)
            speed += step**2
            self.weights += 0.7 * step / np.sqrt(speed)
            bias_speed += slope.sum() ** 2
            self.bias += 0.3 * slope.sum() / np.sqrt(bias_speed)
            turn = seen - changes - 0.01 * self.change
            change_speed += turn**2
            self.change += 0.1 * turn / np.sqrt(change_speed)

    def calibrate(self, amount: np.ndarray, label: np.ndarray) -> None:
        """Logistic fit of document labels on the logarithm of expected toxic words."""
        x = np.column_stack([self.scaled(amount), np.ones(len(amount))])
        w = np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            h = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.05 * np.eye(2)
            w += np.clip(np.linalg.solve(h, x.T @ (label - p) - 0.05 * w), -1, 1)
        self.slope, self.offset = max(float(w[0]), 0.01), float(w[1])

    @staticmethod
    def amounts(words: Words, toxic: np.ndarray) -> np.ndarray:
        """Expected toxic words of each text, among the words that are more likely toxic than not."""
        return np.bincount(words.row, weights=toxic * (toxic > 0.5), minlength=len(words.per_row))

    @staticmethod
    def scaled(amount: np.ndarray) -> np.ndarray:
        return np.log(amount + 0.05)

    def score(self, amount: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.scaled(amount) + self.offset, -30, 30)))


def _begins(words: Words) -> np.ndarray:
    out = np.ones(len(words.row), bool)
    out[1:] = words.row[1:] != words.row[:-1]
    return out


def _signatures(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Rows with words, and 12 keys of each; near copies share at least one."""
    filled = np.flatnonzero(words.per_row)
    if not len(filled):
        return filled, np.zeros((0, 12), np.uint64)
    first, hashes = (np.cumsum(words.per_row) - words.per_row)[filled], words.hashes()
    keys = np.zeros((len(filled), 12), np.uint64)
    for turn in range(12):
        for k in range(8):
            keys[:, turn] = mixed(keys[:, turn] + np.minimum.reduceat(mixed(hashes + np.uint64(8 * turn + k + 1)), first))
    return filled, keys


def unrelated(words: Words) -> np.ndarray:
    """Rows of which no two are near copies: the first of every group with like words."""
    filled, keys = _signatures(words)
    leader = np.arange(len(filled))
    for key in keys.T:
        _, at, group = np.unique(key, return_index=True, return_inverse=True)
        leader = np.minimum(leader, leader[at][group])
    return filled[leader == np.arange(len(filled))]


def _copied_documents(labelled: DataFrame) -> DataFrame:
    """``name`` of the labelled documents of which a near copy comes first.

    Copies of a toxic document would make all its words look toxic.  Only twelve
    numbers of each document are dealt out to find them.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            filled, keys = _signatures(split_words(batch.column("text"), WORD_BYTES))
            columns = [batch.column("name").take(pa.array(filled)), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["name", "keys"])

    rows = materialize(labelled.select("name", "text").mapInArrow(describe, "name long, keys array<long>"), "signatures")
    keyed = rows.select("name", F.posexplode("keys").alias("turn", "key"))
    shared = keyed.groupBy("turn", "key").agg(F.min("name").alias("first"), F.max("name").alias("last")).where("first < last")
    return spread_left_join(keyed, shared.drop("last"), ["turn", "key"]).where("first < name").select("name").distinct()


def _slot_uses(texts: DataFrame, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Slots, and how many of ``texts`` have each: those in ``slots``, or all that ``MIN_TOXIC`` texts have.

    The last slot counts the texts with words.
    """
    spark = texts.sparkSession
    wanted = None if slots is None else spark.sparkContext.broadcast(slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(SLOTS + 1, np.int64)
        for batch in runs(batches, "text"):
            words = split_words(batch.column("text"), WORD_BYTES)
            key = np.sort((words.row[:, None] * SLOTS + word_features(words)).ravel())
            own = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
            uses[:SLOTS] += np.bincount(own % SLOTS, minlength=SLOTS)
            uses[SLOTS] += (words.per_row > 0).sum()
        used = np.flatnonzero(uses) if wanted is None else wanted.value
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(uses[used])], names=["slot", "n"])

    sums = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = sums.where((F.col("n") >= MIN_TOXIC) | (F.col("slot") == SLOTS)).toArrow() if slots is None else sums.toArrow()
    return found.column("slot").to_numpy(), found.column("n").to_numpy()


def toxic_slots(texts: DataFrame, labels: DataFrame, most: int = MAX_COUNTED) -> np.ndarray:
    """Slots of toxic words and beginnings, by how many labelled toxic and clean documents have them.

    At most ``most`` documents of each label are counted.  Their ids go to every task,
    so no text is dealt out.
    """
    name = F.xxhash64("doc_id", "text").alias("name")
    chosen = sample(labels.where("label = 1"), most).union(sample(labels.where("label = 0"), most))
    labelled = texts.join(F.broadcast(chosen), "doc_id").select(name, "label", "text")
    copies = materialize(_copied_documents(labelled), "copies")
    # No more names than documents chosen.
    single = labelled.join(F.broadcast(copies), "name", "left_anti")
    slot, toxic = _slot_uses(single.where("label = 1"))
    if SLOTS not in slot:
        return np.zeros(0, np.int64)
    slot, toxic = slot[np.argsort(slot)], toxic[np.argsort(slot)]
    held, uses = _slot_uses(single.where("label = 0"), slot)
    clean = np.zeros(len(slot), np.int64)
    clean[np.searchsorted(slot, held)] = uses
    n_bad, n_good = toxic[-1], clean[-1]
    if not n_bad or not n_good:
        return np.zeros(0, np.int64)
    share = n_bad / (n_bad + n_good)
    ratio = 2 * (toxic * np.log(toxic / ((toxic + clean) * share)) + clean * np.log(np.maximum(clean, 1) / ((toxic + clean) * (1 - share))))
    return slot[(slot < SLOTS) & (ratio >= MIN_RATIO) & (toxic / n_bad >= 12 * (clean + 0.3) / n_good)]


def train_field(texts: list, label: np.ndarray, slots: np.ndarray) -> ToxicField:
    """Train on a bounded list of labelled texts, in which words with any of ``slots`` are toxic."""
    model = ToxicField()
    kept = unrelated(split_words(pa.array(texts, pa.string()), WORD_BYTES))
    label = label[kept]
    words = split_words(pa.array([texts[k] for k in kept], pa.string()), WORD_BYTES)
    if 0 < label.sum() < len(label):
        model.weights[slots] = START_WEIGHT
        features, begins = word_features(words), _begins(words)
        toxic = (label[words.row] > 0) & (model.weights[features] > 0).any(axis=1)
        model.train(features, begins, toxic.astype(float))
        model.calibrate(model.amounts(words, model.marginals(model.odds(features), begins)[0]), label)
    return model


def _trained(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, most: int) -> ToxicField:
    """Find toxic words in many labelled documents, then train in one task on a smaller sample of them."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    slots = toxic_slots(texts, labels)
    chosen = sample(labels.where("label = 1"), most).union(sample(labels.where("label = 0"), 3 * most))
    sizes = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    left, fitting = MAX_BYTES, []
    # No more rows than the sample has.
    for doc_id, size in sizes.orderBy(F.xxhash64("doc_id"), "doc_id", "size").collect():
        if size <= left:
            left -= size
            fitting.append((doc_id,))
    held = docs.sparkSession.createDataFrame(fitting, sizes.select("doc_id").schema).distinct()
    labelled = texts.join(F.broadcast(chosen.join(held, "doc_id")), "doc_id").select("text", F.col("label").cast("double"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((text or "", label) for batch in batches for text, label in zip(*(c.to_pylist() for c in batch.columns)))
        model = train_field([text for text, _ in rows], np.array([label for _, label in rows], float), slots)
        model.weights = model.weights.astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    models = labelled.repartition(1).mapInArrow(train, "model binary").collect()
    return pickle.loads(models[0][0]) if models else ToxicField()


def tag_texts(texts: pa.Array, model: ToxicField) -> tuple[np.ndarray, list[list[dict]]]:
    """Score and toxic character spans of each text."""
    words = split_words(texts, WORD_BYTES)
    toxic = model.marginals(model.odds(word_features(words)), _begins(words))[0]
    spans: list[list[dict]] = [[] for _ in words.per_row]
    hits = np.flatnonzero(toxic > 0.5)
    if len(hits):
        offsets = utf8_bytes(texts)[1]
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        for k in hits:
            row = words.row[k]
            zero = chars[offsets[row]]
            spans[row].append({"start": int(chars[words.starts[k]] - zero), "end": int(chars[words.ends[k]] - zero)})
    return model.score(model.amounts(words, toxic)), spans


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = MAX_LABELLED
) -> DataFrame:
    """Toxicity of each text, learned from ``labels`` (``doc_id``, ``label`` 0 or 1).

    Columns ``id_col``, ``score`` (0 to 1) and ``spans`` (toxic words as character
    offsets), one row per row of ``docs``.  Only the text enters a score.  Toxic words are found in
    up to ``MAX_COUNTED`` labelled documents of each kind; at most ``most`` toxic and three times as many
    clean ones, with up to ``MAX_BYTES`` bytes in all, train the field.  Null and empty texts
    have no toxic words.  With one label only, the field stays untrained and
    finds next to nothing.
    """
    model = docs.sparkSession.sparkContext.broadcast(_trained(docs, labels, id_col, text_col, most))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            score, spans = tag_texts(batch.column("text"), model.value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array(spans, pa.list_(span))], names=["id", "score", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(tag, f"id {kind}, score double, spans array<struct<start: long, end: long>>").withColumnRenamed("id", id_col)


def without_toxic_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without those whose toxicity reaches ``threshold``, all columns unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(_trained(docs, labels, id_col, text_col, MAX_LABELLED))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, text_col):
            yield batch.filter(pa.array(tag_texts(batch.column(text_col), model.value)[0] < threshold))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs, training_labels(labels, "toxic", 3, 1))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "spans",
    )
