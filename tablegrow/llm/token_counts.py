"""Token counts of whole texts, without keeping the ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.llm.bpe import encoder, read_tokenizer
from tablegrow.llm.text_arrays import runs


def count_tokens(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 length and token count of every text: columns ``id_col``, ``n_bytes``, ``n_tokens``.

    Texts are encoded in batches of about equal bytes and cut at spaces no token
    crosses; only lengths leave the task.  Null and empty texts have 0 tokens;
    repeated rows stay; other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(spec.value).count
        for batch in runs(batches, "text"):
            texts = batch.column("text")
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = np.fromiter((count(t) if t else 0 for t in texts.to_pylist()), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), n_bytes, pa.array(n_tokens)], names=["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
