"""Several writers amplifying the same table at once, each deriving its key base.

Independent writers that each read the greatest key and write above it would
hand out the same keys.  Here a writer first reserves its block of keys: it
computes the next free key (the greater of the table's greatest key and the
end of every existing reservation, plus one) and creates a reservation file
named after that key.  Creating a file that already exists fails, so of two
writers that saw the same state exactly one wins; the other lists again and
retries above the winner.  Reservations therefore form one gapless chain and
blocks never overlap, whatever the timing.  Rows are then appended with the
exactly-once commit of :func:`tablegrow.sources.sinks.append_once`.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.functions.keys import key_fits_width
from tablegrow.operators.cloning import amplify
from tablegrow.operators.columns import KeySpec, derive_bases, resolve_columns
from tablegrow.operators.ordering import source_order
from tablegrow.plans.dictionary import DefaultsLookup
from tablegrow.plans.request_run import pending_requests, run_start
from tablegrow.plans.requests import STORED_OWNER, STORED_TABLE
from tablegrow.sources.sinks import (
    COMMITS_DIR,
    append_once,
    committed_rows,
    committed_runs,
    finish_run,
    record_run,
    unfinished_run,
)
from tablegrow.sources.storage import FileSystem
from tablegrow.sources.tables import read_table

RESERVATIONS_DIR = "_reservations"


def reserve_keys(spark: SparkSession, table: str, column: str, n: int, writer: str) -> int:
    """Reserve ``n`` keys of ``column`` above everything written or reserved; return the base (first key - 1)."""
    fs = FileSystem(spark, table)
    folder = f"{table}/{RESERVATIONS_DIR}/{column}"
    fs.mkdirs(folder)
    # Keys written by writers that reserve are all inside reservations, so the
    # table's greatest key is read once; retries only list the reservations.
    data_max = derive_bases(read_table(spark, table), [column])[column]
    while True:
        # Blocks form one chain, so the one that starts last also ends last.
        newest = max(fs.records(folder), key=int, default=None)
        ends = [json.loads(fs.read_text(f"{folder}/{newest}"))["end"]] if newest else []
        start = max([data_max, *ends]) + 1
        record = {"start": start, "end": start + n - 1, "writer": writer, "column": column}
        if fs.create_new(f"{folder}/{start:020d}", json.dumps(record)):
            return start - 1


def apply_concurrently(
    spark: SparkSession,
    table: str,
    requests: DataFrame,
    dictionary: DataFrame,
    writers: int = 4,
    run_name: str = "concurrent",
    order_first: str | None = None,
    stored: tuple[str, str] = (STORED_OWNER, STORED_TABLE),
) -> DataFrame:
    """Apply every accepted request from ``writers`` threads at once; return the new rows with request_id.

    Every writer derives its base through a reservation (a given key_base is
    not used, since independent writers could not share it safely).  Which
    source rows a request copies depends on which other writers committed
    before it read the table.
    """
    started = run_start(spark, table, run_name)
    rows = [r for r in pending_requests(requests, dictionary, read_table(spark, table), stored)
            if r["status"] == "accepted" and r["n_rows"] > 0]
    done = committed_runs(spark, table, run_ids=[f"{run_name}-{int(r['request_id'])}" for r in rows])
    lookup = DefaultsLookup.for_requests(dictionary, rows)

    def work(req):
        rid = int(req["request_id"])
        run_id = f"{run_name}-{rid}"
        if run_id in done:
            return run_id
        if unfinished_run(spark, table, run_id) is not None:
            # Its rows lie ready under the keys reserved before the stop.
            finish_run(spark, table, run_id)
            return run_id
        current = read_table(spark, table)
        keys = resolve_columns(current, req["extend_cols"], "key column")
        resets = resolve_columns(current, req["default_cols"], "default column")
        n, width = int(req["n_rows"]), req["key_width"]
        bases = {c: reserve_keys(spark, table, c, n, f"{run_id}.{uuid.uuid4().hex}") for c in keys}
        if any(not key_fits_width(b + j, width) for b in bases.values() for j in (1, n)):
            record_run(spark, table, run_id, {"request_id": rid, "status": "rejected", "reason": "overflow"})
            return run_id
        defaults = lookup.values(current, req["t_owner"], req["t_table"], resets, started)
        new = amplify(current, n, source_order(current, order_first or keys[0]),
                      {c: KeySpec(b, width) for c, b in bases.items()}, defaults)
        append_once(new, table, run_id, {"request_id": rid, "bases": bases, "rows": n})
        return run_id

    with ThreadPoolExecutor(max_workers=writers) as pool:
        finished = [r for r in pool.map(work, rows) if r]
    data = read_table(spark, table)
    commits = committed_runs(spark, table, run_ids=finished)
    return committed_rows(spark, table, commits, data.schema)


def key_reservations(spark: SparkSession, table: str) -> DataFrame:
    """Every key block reserved on ``table``, per column and writer, and whether it was used.

    A block is ``committed`` when the writer's run committed rows whose base for
    that column is the block's base, and ``abandoned`` otherwise: the writer
    stopped after reserving, failed its width check, or retried under a new
    reservation.  Abandoned blocks are the gaps that concurrent runs leave in
    the key sequence.  Both kinds of records are small JSON files read by
    Spark's JSON source; the table's rows are not scanned.
    """
    fs = FileSystem(spark, table)
    out_schema = (
        "column_name string, key_start long, key_end long, n_keys long, writer string, run_id string, status string"
    )
    root = f"{table}/{RESERVATIONS_DIR}"
    if not fs.exists(root) or not any(fs.list(f"{root}/{c}") for c in fs.list(root)):
        return spark.createDataFrame([], out_schema)
    reserved = (
        spark.read.schema("start long, end long, writer string, column string")
        .json(f"{root}/*/*")
        .select(
            # Records name their column; for records without it, the folder above the file does.
            F.coalesce(F.col("column"), F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)).alias(
                "column_name"
            ),
            F.col("start").alias("key_start"),
            F.col("end").alias("key_end"),
            "writer",
            # A writer id is the run id, a dot and a random suffix.
            F.regexp_extract("writer", r"^(.*)\.[^.]*$", 1).alias("run_id"),
        )
    )
    commits_dir = f"{table}/{COMMITS_DIR}"
    if fs.exists(commits_dir) and fs.list(commits_dir):
        commits = (
            spark.read.schema("bases map<string, long>")
            .json(f"{commits_dir}/*")
            .select(
                F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("c_run_id"),
                F.explode("bases").alias("c_column", "c_base"),
            )
        )
    else:
        commits = spark.createDataFrame([], "c_run_id string, c_column string, c_base long")
    # One commit row per (run, key column): a left join keeps every reservation.
    matched = reserved.join(
        commits,
        (reserved["run_id"] == commits["c_run_id"])
        & (reserved["column_name"] == commits["c_column"])
        & (reserved["key_start"] - 1 == commits["c_base"]),
        "left",
    )
    return matched.select(
        "column_name",
        "key_start",
        "key_end",
        (F.col("key_end") - F.col("key_start") + 1).alias("n_keys"),
        "writer",
        "run_id",
        F.when(F.col("c_run_id").isNotNull(), F.lit("committed")).otherwise(F.lit("abandoned")).alias("status"),
    )
