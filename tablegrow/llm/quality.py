"""Quality scores of texts from their statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each text.  Ridge weights come from normal equations summed over partitions, and
an isotonic fit turns the linear score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.llm.labels import fold, sample, training_labels
from tablegrow.llm.text_arrays import byte_table, runs, split_words, utf8_bytes
from tablegrow.sources.storage import materialize

WORD_BYTES = byte_table([(0x20, 0x20), (0x09, 0x0D)])
FEATURES = 256
RIDGE = 1.0
KERNEL_WIDTH = 3.0
#: Most labelled documents that the weights are learned from.
MAX_LABELLED = 50_000


def _classes() -> np.ndarray:
    """Byte classes whose shares describe a text: one row of 0/1 per class."""
    of = np.zeros((9, 256), np.uint8)
    for k, members in enumerate([range(65, 91), range(97, 123), range(48, 58), b" \t", b"\n\r", b".,;:?'\"()-", b"!", b"|#$%&*<>{}[]=+_~^@/\\`"]):
        of[k, list(members)] = 1
    of[8, 0xC0:] = 1
    return of


CLASSES = _classes()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Length, byte classes and word repetition of each text; empty texts are all zero."""
    data, offsets = utf8_bytes(texts)
    size = np.diff(offsets)
    at_least_1 = np.maximum(size, 1)
    out = [np.log1p(size)]
    for of in CLASSES:
        total = np.concatenate([[0], np.cumsum(of[data], dtype=np.int64)])
        out.append((total[offsets[1:]] - total[offsets[:-1]]) / at_least_1)
    words = split_words(texts, WORD_BYTES)
    n, hashes = np.maximum(words.per_row, 1), words.hashes()
    keyed = np.sort((words.row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keyed), bool)
    new[1:] = keyed[1:] != keyed[:-1]
    distinct = np.bincount((keyed[new] >> np.uint64(40)).astype(np.int64), minlength=len(n))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
    repeats = np.bincount(words.row[again], minlength=len(n))
    length = np.bincount(words.row, weights=words.ends - words.starts, minlength=len(n)) / n
    out += [np.log1p(words.per_row), distinct / n, repeats / n, np.log1p(length)]
    return np.stack(out, axis=1)


def _statistics(rows: DataFrame) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            own = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(own), pa.list_(pa.float64()))], names=["id", "stats"])

    return rows.mapInArrow(describe, f"id {rows.schema['id'].dataType.simpleString()}, stats array<double>")


class FourierRidge:
    """A ridge regression on random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(11)
        self.mean, self.spread = mean, spread
        self.directions = random.normal(0, 1 / KERNEL_WIDTH, (len(mean), FEATURES))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(z @ self.directions + self.phases)
        return np.concatenate([waves, np.ones((len(z), 1))], axis=1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def fit(labelled: DataFrame) -> FourierRidge:
    """Fit on ``stats`` and ``label``; each partition sends only its sums."""
    width = len(CLASSES) + 5
    moments = labelled.select(*[f(F.get("stats", F.lit(i))) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    mean, spread = np.array(moments[::2], float), np.array(moments[1::2], float)
    model = FourierRidge(np.nan_to_num(mean), np.where(np.nan_to_num(spread) > 1e-9, np.nan_to_num(spread), 1.0))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x, y = model.features(_matrix(batch.column("stats"))), np.asarray(batch.column("label"), float)
                total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = labelled.select("stats", "label").coalesce(8).mapInArrow(sums, "sums binary").collect()
    total = sum((np.frombuffer(p[0]).reshape(FEATURES + 1, FEATURES + 2) for p in parts), np.zeros((FEATURES + 1, FEATURES + 2)))
    penalty = RIDGE * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-6
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = MAX_LABELLED
) -> DataFrame:
    """Probability that each text has label 1, learned from ``labels`` (``doc_id``, ``label``).

    Columns ``id_col`` and ``score``, one row per row of ``docs``.  Only the text's
    statistics enter a score.  At most ``most`` labelled documents are used.
    Null and empty texts are scored alike; without any label every score is 0.5.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stats = materialize(_statistics(rows), "statistics")
    labelled = materialize(stats.join(sample(labels, most).withColumnRenamed("doc_id", "id"), "id"), "labelled")
    kind = rows.schema["id"].dataType.simpleString()
    if labelled.isEmpty():
        return stats.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    model = fit(labelled)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kept = [batch.column(c) for c in batch.schema.names if c != "stats"]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(model.score(_matrix(batch.column("stats"))))], names=[*[c for c in batch.schema.names if c != "stats"], "raw"])

    known = labelled.select("id", F.col("label").cast("double").alias("label"), "stats").mapInArrow(raw, f"id {kind}, label double, raw double")
    steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(known)
    at, value = np.array(steps.boundaries.toArray()), np.array(steps.predictions.toArray())

    def calibrated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in raw(batches):
            # The small linear part keeps the order of texts on one step.
            line = np.asarray(batch.column("raw"))
            score = np.clip(0.98 * np.interp(line, at, value) + 0.02 * np.clip(line, 0, 1), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], names=["id", "score"])

    return stats.mapInArrow(calibrated, f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(docs, training_labels(labels, "quality", 5, 0))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
