"""Appending rows to a table by column name, once or exactly once per run id.

A Parquet folder is both the source and the target of a clone, so every append
compares names and types with the stored schema first: a folder append would
otherwise accept any schema, and a text key could land in a numeric key column.
Columns the new rows lack are NULL in a folder; a catalog table fills in its own
defaults.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegrow.sources.storage import FileSystem
from tablegrow.sources.tables import is_path

COMMITS_DIR = "_commits"
PENDING_DIR = "_pending"
PLAN = "plan"
_RUN_ID = re.compile(r"^[A-Za-z0-9_.-]+$")
# Files added by a run are named after it.
_RUN_FILE = r"^of-(.+)--part-"


def _case_sensitive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def _stored_schema(spark: SparkSession, target: str) -> StructType | None:
    if is_path(target):
        fs = FileSystem(spark, target)
        if not fs.exists(target) or not any(
            not n.startswith(("_", ".")) for n in fs.list(target)
        ):
            return None
        return spark.read.parquet(target).schema
    if spark.catalog.tableExists(target):
        return spark.table(target).schema
    return None


def align_to_schema(
    df: DataFrame, schema: StructType, case_sensitive: bool = False, fill_missing: bool = True
) -> DataFrame:
    """Select ``df``'s columns in the order of ``schema``, matching by name.

    Raises on a column the schema lacks and on a type that differs; a schema
    column missing from ``df`` becomes NULL of its type, or is left out without
    ``fill_missing``.
    """
    norm = (lambda s: s) if case_sensitive else (lambda s: s.lower())
    have = {norm(f.name): f for f in df.schema.fields}
    want = {norm(f.name) for f in schema.fields}
    extra = [f.name for f in df.schema.fields if norm(f.name) not in want]
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")
    cols = []
    for field in schema.fields:
        src = have.get(norm(field.name))
        if src is None:
            if fill_missing:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if src.dataType != field.dataType:
            raise TypeError(
                f"column {field.name}: new rows are {src.dataType.simpleString()}, "
                f"the table holds {field.dataType.simpleString()}"
            )
        cols.append(F.col(f"`{src.name}`").alias(field.name))
    return df.select(*cols)


def append_rows(df: DataFrame, target: str) -> DataFrame:
    """Append ``df`` to a Parquet folder or catalog table, matching columns by name.

    Returns the rows handed to the table: for a folder with NULL in the columns
    ``df`` lacks, for a catalog table without them, since the table's declared
    defaults apply there.  The rows should not depend lazily on the target itself:
    materialize them first when they were derived from it, so the append cannot
    see its own output.
    """
    spark = df.sparkSession
    schema = _stored_schema(spark, target)
    rows = df if schema is None else align_to_schema(df, schema, _case_sensitive(spark), fill_missing=is_path(target))
    if is_path(target):
        rows.write.mode("append").parquet(target)
    elif schema is None:
        rows.write.saveAsTable(target)
    else:
        view = f"tablegrow_append_{uuid.uuid4().hex}"
        rows.createOrReplaceTempView(view)
        try:
            spark.sql(f"INSERT INTO {target} BY NAME SELECT * FROM {view}")
        finally:
            spark.catalog.dropTempView(view)
    if not is_path(target):
        spark.catalog.refreshTable(target)
    return rows


def committed_runs(
    spark: SparkSession, target: str, run_id: str | None = None, run_ids: Iterable[str] | None = None
) -> dict[str, dict]:
    """Run ids committed to a folder by :func:`append_once`, with what each recorded.

    With ``run_id`` only that run is read (an empty dict if it is not committed);
    with ``run_ids`` only those runs, so the cost follows the runs asked about
    rather than the whole commit history of the folder.
    """
    fs = FileSystem(spark, target)
    if run_id is not None:
        run_ids = [run_id]
    names = fs.records(f"{target}/{COMMITS_DIR}") if run_ids is None else list(dict.fromkeys(run_ids))
    out = {}
    for name in names:
        path = f"{target}/{COMMITS_DIR}/{name}"
        if run_ids is not None and not fs.exists(path):
            continue
        out[name] = json.loads(fs.read_text(path) or "{}")
    return out


def unfinished_run(spark: SparkSession, target: str, run_id: str) -> dict | None:
    """What a run recorded that wrote all its rows but stopped before its commit, else None."""
    fs = FileSystem(spark, target)
    plan = f"{target}/{PENDING_DIR}/{run_id}/{PLAN}"
    if fs.exists(f"{target}/{COMMITS_DIR}/{run_id}") or not fs.exists(plan):
        return None
    return json.loads(fs.read_text(plan))


def finish_run(spark: SparkSession, target: str, run_id: str) -> bool:
    """Move a written run's files into ``target`` and commit it; True when this call committed it."""
    fs = FileSystem(spark, target)
    own = f"{target}/{PENDING_DIR}/{run_id}"
    record = json.loads(fs.read_text(f"{own}/{PLAN}"))
    for name in record["files"]:
        source = f"{own}/{record['attempt']}/{name.removeprefix(f'of-{run_id}--')}"
        if not fs.exists(f"{target}/{name}") and not fs.rename(source, f"{target}/{name}"):
            if not fs.exists(f"{target}/{name}"):
                raise OSError(f"could not move {name} into {target}")
    fs.mkdirs(f"{target}/{COMMITS_DIR}")
    return fs.create_new(f"{target}/{COMMITS_DIR}/{run_id}", json.dumps(record))


def append_once(df: DataFrame, target: str, run_id: str, info: dict | None = None) -> bool:
    """Append ``df`` to the Parquet folder ``target`` exactly once per ``run_id``.

    The rows are first written completely into a hidden folder named after the
    run.  Then a plan is stored there with ``info`` and the full list of files,
    the files are moved into ``target`` one by one, and the commit marker
    ``target/_commits/<run_id>`` is created last.  A rerun finds the marker and
    adds nothing.  After a stop between the plan and the marker it finishes the
    stored plan, whatever rows and ``info`` it is called with.  Returns True when
    this call committed the run.
    """
    if not _RUN_ID.match(run_id):
        raise ValueError(f"run id must be letters, digits, '.', '_' or '-': {run_id!r}")
    spark = df.sparkSession
    fs = FileSystem(spark, target)
    if fs.exists(f"{target}/{COMMITS_DIR}/{run_id}"):
        return False
    own = f"{target}/{PENDING_DIR}/{run_id}"
    if not fs.exists(f"{own}/{PLAN}"):
        schema = _stored_schema(spark, target)
        rows = df if schema is None else align_to_schema(df, schema, _case_sensitive(spark))
        attempt = uuid.uuid4().hex
        rows.write.mode("errorifexists").parquet(f"{own}/{attempt}")
        files = [f"of-{run_id}--{name}" for name in fs.records(f"{own}/{attempt}") if not name.startswith("_")]
        fs.create_new(f"{own}/{PLAN}", json.dumps({**(info or {}), "files": files, "attempt": attempt}, default=str))
    return finish_run(spark, target, run_id)


def record_run(spark: SparkSession, target: str, run_id: str, info: dict | None = None) -> bool:
    """Commit ``run_id`` on ``target`` without adding rows (a run that had nothing to append)."""
    fs = FileSystem(spark, target)
    fs.mkdirs(f"{target}/{COMMITS_DIR}")
    record = dict(info or {})
    record["files"] = []
    return fs.create_new(f"{target}/{COMMITS_DIR}/{run_id}", json.dumps(record, default=str))


def committed_rows(
    spark: SparkSession, target: str, runs: dict[str, dict], schema: StructType, tag: str = "request_id"
) -> DataFrame:
    """Rows appended by the given committed runs, with each run's ``tag`` value as a first column.

    The table is scanned once; a file's name says which run added it, so other
    files are skipped and each row takes its run's tag through a small join.
    """
    columns = [F.col(f"`{f.name}`") for f in schema.fields]
    added = [(run_id, info.get(tag)) for run_id, info in runs.items() if info.get("files")]
    if not added:
        return spark.createDataFrame([], schema).select(F.lit(None).cast("long").alias(tag), *columns)
    name = F.col("_metadata.file_name")
    rows = spark.read.schema(schema).parquet(target).where(name.startswith("of-"))
    named = rows.select(*columns, F.regexp_extract(name, _RUN_FILE, 1).alias("__tg_run"))
    tags = spark.createDataFrame(added, "__tg_run string, __tg_tag long")
    return named.join(tags, "__tg_run").select(F.col("__tg_tag").alias(tag), *columns)
