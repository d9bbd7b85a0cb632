"""Serve amplification requests from a stream, exactly once per request id.

Requests arrive as files in a folder.  Each micro-batch is handled in
``foreachBatch``: its requests are de-duplicated, validated against the
dictionary and the table as it is at that moment, and applied in
``requested_at`` order through the same per-request commits as a batch run.
A request id that is already committed (delivered twice, or replayed after a
restart) is not applied again; rejected requests go to a quarantine folder,
also once per id.  The stream's own checkpoint keeps the progress through
the source files, so a restart neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablegrow.plans.request_run import (
    KeyMaxima,
    LogEntry,
    apply_pending,
    pending_requests,
    quarantine_rejected,
    run_start,
)
from tablegrow.plans.requests import STORED_OWNER, STORED_TABLE
from tablegrow.sources.sinks import committed_rows, committed_runs
from tablegrow.sources.tables import read_table


def serve_requests(
    spark: SparkSession,
    source_dir: str,
    table: str,
    dictionary: str,
    checkpoint: str,
    quarantine: str,
    run_name: str = "amplify",
    order_first: str | None = None,
    stored: tuple[str, str] = (STORED_OWNER, STORED_TABLE),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over request files in ``source_dir``; returns the running query.

    With ``available_now`` the query processes what is there and stops.
    """
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    d = read_table(spark, dictionary)
    started = run_start(spark, table, run_name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = batch.dropDuplicates(["request_id"])
        checked = pending_requests(requests, d, read_table(spark, table), stored)
        # Requests committed before (delivered twice, or replayed after a restart) are
        # skipped; only this batch's markers are read.
        run_id = lambda r: f"{run_name}-{int(r['request_id'])}"
        done = committed_runs(spark, table, run_ids=[run_id(r) for r in checked])
        rows = [r for r in checked if run_id(r) not in done]
        # Maxima are read anew in each batch: others may append to the table meanwhile.
        entries, _ = apply_pending(spark, table, rows, d, run_name, started, order_first, KeyMaxima())
        # A request rejected just before a stop is committed but may not be in quarantine yet.
        before = [LogEntry(int(i["request_id"]), i["status"], i.get("reason")) for i in done.values() if "status" in i]
        quarantine_rejected(requests, [*before, *entries], quarantine, run_name)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def served_rows(spark: SparkSession, table: str, run_name: str = "amplify") -> DataFrame:
    """The rows the served requests appended, with their request_id, read from the commits in one scan."""
    data = read_table(spark, table)
    runs = {k: v for k, v in committed_runs(spark, table).items() if k.startswith(f"{run_name}-")}
    return committed_rows(spark, table, runs, data.schema)
