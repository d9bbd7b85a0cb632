"""Issue gapless sequential keys to rows arriving on a stream, across micro-batches and restarts.

Each micro-batch is numbered without gaps (the same distributed numbering as
batch jobs) and offset by the last key already issued.  The keyed rows are
appended to the sink exactly once per stream and batch.  Keys are issued from
one chain per sink, so the next batch, a replay after a restart, or another
stream into the same sink continues it: no gap and no repeat.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegrow.functions.keys import format_key
from tablegrow.operators.ordering import number_rows_counted, source_order
from tablegrow.sources.sinks import append_once, committed_runs, finish_run, record_run, unfinished_run
from tablegrow.sources.storage import FileSystem

ISSUED_DIR = "_issued"
STREAM_ID = "rekey-stream-id"


def issue_ordinals(spark: SparkSession, sink: str, n: int, run_id: str) -> int:
    """Issue ``n`` key ordinals of ``sink`` to a run; return the last one issued before them.

    Issues form one chain of small records named after their first ordinal, so two
    streams never get the same one.  A run that stopped after its issue gets the
    same ordinals again: the records are read from the newest back to the run's
    own stream, whose batches come one after another.
    """
    fs, folder = FileSystem(spark, sink), f"{sink}/{ISSUED_DIR}"
    fs.mkdirs(folder)
    stream = run_id.rpartition("-")[0]
    while True:
        last = 0
        for place, name in enumerate(reversed(fs.records(folder))):
            record = json.loads(fs.read_text(f"{folder}/{name}"))
            if place == 0:
                last = record["last"]
            if record["run_id"] == run_id:
                return int(name) - 1
            if record["run_id"].rpartition("-")[0] == stream:
                break
        if fs.create_new(f"{folder}/{last + 1:020d}", json.dumps({"last": last + n, "run_id": run_id})):
            return last


def rekey_batch(
    batch: DataFrame, batch_id: int, sink: str, key: str, base: int, width: int | None, stream_id: str = "stream"
) -> None:
    """Key one micro-batch after the last issued key and append it to ``sink`` once.

    ``stream_id`` tells the batches of several streams into one sink apart.
    """
    spark = batch.sparkSession
    run_id = f"{stream_id}-{batch_id}"
    if run_id in committed_runs(spark, sink, run_id):
        return
    if unfinished_run(spark, sink, run_id) is not None:
        finish_run(spark, sink, run_id)
        return
    numbered, m = number_rows_counted(batch, source_order(batch, key), "__tg_k")
    if m == 0:
        record_run(spark, sink, run_id, {"rows": 0})
        return
    last = issue_ordinals(spark, sink, m, run_id)
    ordinal = F.col("__tg_k") + F.lit(last)
    keyed = numbered.select(
        format_key(F.lit(base).cast("long") + ordinal, width).alias("new_key"),
        F.col(key).alias("old_key"),
        *[F.col(f"`{c}`") for c in batch.columns if c != key],
    )
    append_once(keyed, sink, run_id, {"first_k": last + 1, "last_k": last + m, "rows": m})


def rekey_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    key: str = "kyk_cst_kanren_no",
    base: int = 20000136,
    width: int | None = 11,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keying the Parquet files appended to ``source_dir``; new_key = base + k, k = 1, 2, ...

    A micro-batch takes all files that have arrived, since its fixed cost is the same for one
    file and for many; ``max_files_per_trigger`` sets a limit.
    """
    fs = FileSystem(spark, checkpoint)
    fs.mkdirs(checkpoint)
    # The stream's name lives in its checkpoint: a restart keeps it, a new checkpoint is a new stream.
    fs.create_new(f"{checkpoint}/{STREAM_ID}", uuid.uuid4().hex)
    stream_id = fs.read_text(f"{checkpoint}/{STREAM_ID}")
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: rekey_batch(batch, batch_id, sink, key, base, width, stream_id)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
