"""Applying a queue of amplification requests to a table, exactly once per request.

Requests apply one after another in ``requested_at`` order, then
``request_id``: each sees the table as the earlier ones left it, because a
derived key base is the greatest key at that moment.  The loop runs on the
driver over the request queue, a small control table; every request is a
distributed job over the data.

Each request commits through :func:`tablegrow.sources.sinks.append_once` under
its own run id, and the commit marker records what it did.  A rerun after a
stop therefore skips finished requests, finishes a half-moved one, and reports
the same log.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablegrow.functions.keys import key_fits_width, key_text
from tablegrow.operators.cloning import amplify
from tablegrow.operators.columns import KeySpec, derive_bases, resolve_columns
from tablegrow.operators.ordering import source_order, top_k
from tablegrow.plans.dictionary import DefaultsLookup
from tablegrow.plans.requests import STORED_OWNER, STORED_TABLE, checked_request_rows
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

LOG_SCHEMA = (
    "request_id bigint, status string, reason string, rows_added bigint, base bigint, "
    "first_key string, last_key string"
)


@dataclass
class LogEntry:
    request_id: int
    status: str
    reason: str | None = None
    rows_added: int = 0
    base: int | None = None
    first_key: str | None = None
    last_key: str | None = None


def run_start(spark: SparkSession, table: str, run_name: str) -> dt.datetime:
    """The start time of a run, fixed at its first attempt so that SYSDATE defaults survive a restart."""
    fs = FileSystem(spark, table)
    marker = f"{table}/{COMMITS_DIR}/{run_name}.start"
    fs.mkdirs(f"{table}/{COMMITS_DIR}")
    now = dt.datetime.now().replace(microsecond=0)
    if not fs.create_new(marker, json.dumps({"start": now.isoformat()})):
        return dt.datetime.fromisoformat(json.loads(fs.read_text(marker))["start"])
    return now


def _committed_rows(spark: SparkSession, table: str, schema, info: dict) -> DataFrame | None:
    files = info.get("files") or []
    if not files:
        return None
    return spark.read.schema(schema).parquet(*[f"{table}/{f}" for f in files])


class KeyMaxima:
    """Greatest integer key per column of the table as the run has left it so far.

    A column's maximum is read from the data the first time a request derives
    a base from it; afterwards every append updates it from what was written
    (new keys ``base + 1 .. base + n``, reset literals), so later requests need
    no scan of the whole table for it.
    """

    def __init__(self):
        self._max: dict[str, int] = {}

    def bases(self, current: DataFrame, columns: list[str]) -> dict[str, int]:
        missing = [c for c in columns if c not in self._max]
        if missing:
            self._max.update(derive_bases(current, missing))
        return {c: self._max[c] for c in columns}

    def forget(self) -> None:
        """Read the maxima from the data again when next asked."""
        self._max.clear()

    def appended(self, keys: dict[str, int], n: int, resets: dict[str, object]) -> None:
        for c, base in keys.items():
            if c in self._max and n > 0:
                self._max[c] = max(self._max[c], base + n)
        for c, value in resets.items():
            if c not in self._max:
                continue
            text = None if value is None else str(value).strip()
            if text is None:
                continue
            if text.lstrip("+-").isdigit() and text.isascii():
                self._max[c] = max(self._max[c], int(text))
            else:
                del self._max[c]


class FirstRows:
    """Rows that the next requests copy: the first ``most`` rows of the table and all rows added since.

    The table is read once per order, the first time a request needs it; later requests
    read only those first rows and the files that the run has added.  A table of at most
    ``most`` rows is read as it is.
    """

    def __init__(self, most: int):
        self._most = most
        self._first: dict[str, DataFrame | None] = {}
        self._added: dict[str, list[str]] = {}

    def rows(self, current: DataFrame, order: list[str], n: int) -> DataFrame:
        """Rows of ``current`` among which are its first ``n`` in ``order``, or all if it has no more."""
        if n > self._most:
            return current
        by = order[0]
        if by not in self._first:
            self._first[by] = top_k(current, order, self._most) if current.count() > self._most else None
            self._added[by] = []
        first, added = self._first[by], self._added[by]
        if first is None:
            return current
        return first.unionByName(current.sparkSession.read.schema(current.schema).parquet(*added)) if added else first

    def appended(self, files: list[str]) -> None:
        for added in self._added.values():
            added.extend(files)

    def forget(self) -> None:
        """Read the table again when next asked."""
        self._first.clear()
        self._added.clear()


def apply_request(
    spark: SparkSession,
    table: str,
    request,
    dictionary: DataFrame,
    run_name: str,
    started: dt.datetime,
    order_first: str | None = None,
    committed: dict | None = None,
    maxima: KeyMaxima | None = None,
    defaults_lookup: DefaultsLookup | None = None,
    first_rows: FirstRows | None = None,
) -> tuple[LogEntry, DataFrame | None]:
    """Apply one accepted request to ``table``; return its log entry and its new rows.

    ``request`` is a row with the request's fields and its resolved dictionary
    table (``t_owner``, ``t_table``).  A request committed earlier is not
    applied again: its entry and rows are read back from the commit.
    """
    rid = int(request["request_id"])
    run_id = f"{run_name}-{rid}"
    if committed is None:
        committed = committed_runs(spark, table, run_id)
    maxima = maxima or KeyMaxima()
    first_rows = first_rows or FirstRows(0)
    lookup = defaults_lookup or DefaultsLookup.for_requests(dictionary, [request])
    done = committed.get(run_id)
    if done is None and unfinished_run(spark, table, run_id) is not None:
        # All its rows were written before a stop: finish it as it was planned.
        finish_run(spark, table, run_id)
        done = committed_runs(spark, table, run_id)[run_id]
        maxima.forget()
        first_rows.forget()
    current = read_table(spark, table)
    if done is not None:
        entry = LogEntry(**{k: done.get(k) for k in LogEntry.__dataclass_fields__})
        return entry, _committed_rows(spark, table, current.schema, done)

    n = int(request["n_rows"])
    width = request["key_width"]
    keys = resolve_columns(current, request["extend_cols"], "key column")
    resets = resolve_columns(current, request["default_cols"], "default column")
    if request["key_base"] is not None:
        bases = {c: int(request["key_base"]) for c in keys}
    else:
        bases = maxima.bases(current, keys)
    base = bases[keys[0]]
    if n > 0 and any(not key_fits_width(bases[c] + j, width) for c in keys for j in (1, n)):
        entry = LogEntry(rid, "rejected", "overflow")
        record_run(spark, table, run_id, asdict(entry))
        return entry, None
    if n == 0:
        entry = LogEntry(rid, "accepted", None, 0, base)
        record_run(spark, table, run_id, asdict(entry))
        return entry, None
    if width is not None and not all(isinstance(current.schema[c].dataType, StringType) for c in keys):
        # A key of fixed width is a text, which only a text column can hold.
        entry = LogEntry(rid, "rejected", "key_type")
        record_run(spark, table, run_id, asdict(entry))
        return entry, None
    defaults = lookup.values(current, request["t_owner"], request["t_table"], resets, started)
    specs = {c: KeySpec(bases[c], width) for c in keys}
    order = source_order(current, order_first or keys[0])
    entry = LogEntry(rid, "accepted", None, n, base, key_text(base + 1, width), key_text(base + n, width))
    append_once(amplify(first_rows.rows(current, order, n), n, order, specs, defaults), table, run_id, asdict(entry))
    done = committed_runs(spark, table, run_id)[run_id]
    maxima.appended(bases, n, lookup.literals(request["t_owner"], request["t_table"], resets))
    first_rows.appended([f"{table}/{name}" for name in done["files"]])
    return entry, _committed_rows(spark, table, current.schema, done)


def pending_requests(
    requests: DataFrame, dictionary: DataFrame, data: DataFrame, stored: tuple[str, str] = (STORED_OWNER, STORED_TABLE)
) -> list:
    """Requests with their check result and resolved table, in the order they apply.

    The queue is a bounded control table, so it is fetched to the driver.
    """
    checked = checked_request_rows(requests, dictionary, data, stored)
    order = [F.col("requested_at").asc_nulls_last(), F.col("request_id").asc_nulls_last()]
    return checked.orderBy(*order).collect()


def apply_pending(
    spark: SparkSession,
    table: str,
    rows: list,
    dictionary: DataFrame,
    run_name: str,
    started: dt.datetime,
    order_first: str | None = None,
    maxima: KeyMaxima | None = None,
) -> tuple[list[LogEntry], list[str]]:
    """Apply checked requests in the given order; return their log entries and the run ids that added rows."""
    accepted = [r for r in rows if r["status"] == "accepted"]
    # Only the markers of these requests are read, not the folder's whole commit history.
    committed = committed_runs(spark, table, run_ids=[f"{run_name}-{int(r['request_id'])}" for r in accepted])
    maxima = maxima or KeyMaxima()
    lookup = DefaultsLookup.for_requests(dictionary, accepted)
    first_rows = FirstRows(max([int(r["n_rows"]) for r in accepted if f"{run_name}-{int(r['request_id'])}" not in committed], default=0))
    entries: list[LogEntry] = []
    added: list[str] = []
    for req in rows:
        if req["status"] != "accepted":
            entries.append(LogEntry(int(req["request_id"]), req["status"], req["reason"]))
            continue
        entry, new = apply_request(
            spark, table, req, dictionary, run_name, started, order_first, committed, maxima, lookup, first_rows
        )
        entries.append(entry)
        if new is not None:
            added.append(f"{run_name}-{entry.request_id}")
    return entries, added


def quarantine_rejected(requests: DataFrame, entries: list[LogEntry], quarantine: str, run_name: str) -> None:
    """Append the rejected requests with their reasons to ``quarantine``, each request id once."""
    spark = requests.sparkSession
    reasons = {e.request_id: e.reason for e in entries if e.status == "rejected"}
    if not reasons:
        return
    told = spark.createDataFrame(list(reasons.items()), "request_id long, reason string")
    rows = requests.join(told, "request_id").select(*requests.columns, "reason")
    if any(not name.startswith("_") for name in FileSystem(spark, quarantine).records(quarantine)):
        rows = rows.join(spark.read.parquet(quarantine).select("request_id"), "request_id", "left_anti").select(*rows.columns)
    if not rows.isEmpty():
        # One file, which appears as a whole: after a stop, either all of its requests are there or none.
        append_once(rows.coalesce(1), quarantine, f"{run_name}-rejected-{uuid.uuid4().hex}")


def log_frame(spark: SparkSession, entries: list[LogEntry]) -> DataFrame:
    return spark.createDataFrame([tuple(asdict(e).values()) for e in entries], LOG_SCHEMA)


def run_requests(
    spark: SparkSession,
    table: str,
    requests: DataFrame,
    dictionary: DataFrame,
    run_name: str = "amplify",
    quarantine: str | None = None,
    order_first: str | None = None,
    stored: tuple[str, str] = (STORED_OWNER, STORED_TABLE),
) -> tuple[DataFrame, DataFrame]:
    """Apply every accepted request in order; return (new rows with request_id, run log).

    ``stored`` is the (owner, table) under which the dictionary describes ``table``.
    Rejected requests are appended with their reason to ``quarantine`` when
    given.  The log has one row per request: status, reason, rows added, the
    key base used and the first and last new key.
    """
    started = run_start(spark, table, run_name)
    data = read_table(spark, table)
    rows = pending_requests(requests, dictionary, data, stored)
    entries, added = apply_pending(spark, table, rows, dictionary, run_name, started, order_first)
    log = log_frame(spark, entries)
    if quarantine is not None:
        quarantine_rejected(requests, entries, quarantine, run_name)
    return committed_rows(spark, table, committed_runs(spark, table, run_ids=added), data.schema), log
