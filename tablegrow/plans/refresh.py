"""Copies of a table that follow their source: only copies of changed and added rows are written again.

The copies are stored as a first full set and one small set of changes per refresh.  A
change replaces the stored row with the same key, or marks it as gone.  So a refresh
never rewrites rows that stayed the same, and readers take the latest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.operators.columns import replace_columns
from tablegrow.operators.ordering import number_rows_counted
from tablegrow.sources.sinks import append_once, committed_runs, finish_run, unfinished_run
from tablegrow.sources.storage import materialize

#: Columns of the stored table beside those of its source.
BATCH, GONE, COPY, OLD_KEY = "tg_batch", "tg_gone", "copy", "old_key"


def _run_id(batch: int) -> str:
    return f"batch-{batch}"


def _next_batch(spark: SparkSession, target: str) -> int:
    """The number of the next set of changes, after finishing one whose writer stopped before its commit."""
    batch = len(committed_runs(spark, target))
    if unfinished_run(spark, target, _run_id(batch)) is not None:
        finish_run(spark, target, _run_id(batch))
        return batch + 1
    return batch


def store_copies(source: DataFrame, target: str, key: str, base: int, copies: int = 3) -> None:
    """Store ``copies`` copies of ``source`` in the new folder ``target``.

    Copy c of the row at position p by ascending ``key`` gets the key
    ``base + (c - 1) * m + p``, m being the number of source rows.
    """
    placed, m = number_rows_counted(source, [key], "__tg_rn")
    copied = placed.withColumn(COPY, F.explode(F.sequence(F.lit(1), F.lit(copies)))).withColumn(OLD_KEY, F.col(key))
    new_key = F.lit(base) + (F.col(COPY).cast("long") - 1) * F.lit(m) + F.col("__tg_rn")
    rows = replace_columns(copied, {key: new_key.cast(source.schema[key].dataType)})
    append_once(rows.select(F.lit(0).alias(BATCH), F.lit(False).alias(GONE), COPY, OLD_KEY, *source.columns), target, _run_id(0))


def _latest(stored: DataFrame, key: str) -> DataFrame:
    """The latest row of every key, those marked as gone included."""
    changed = stored.where(F.col(BATCH) > 0).groupBy(key).agg(F.max(BATCH).alias("__tg_last"))
    return stored.join(changed, key, "left").where(F.col(BATCH) == F.coalesce("__tg_last", F.lit(0))).select(*stored.columns)


def stored_copies(spark: SparkSession, target: str, key: str) -> DataFrame:
    """The copies as of the last refresh: ``copy``, ``old_key`` and the source's columns."""
    return _latest(spark.read.parquet(target), key).where(~F.col(GONE)).drop(BATCH, GONE)


def refresh_copies(source: DataFrame, target: str, key: str, base: int, copies: int = 3) -> DataFrame:
    """Bring the copies in ``target`` up to date with ``source``, whose ``key`` is unique and never NULL.

    Copies of rows that are still there keep their keys, copies of rows that are gone are
    deleted, and copies of added rows get the keys after the greatest one ever given (at
    least ``base``), by copy and then by source key.  Returns every copy with its
    ``change``: 'same', 'changed' or 'added'.  A second refresh writes nothing.
    """
    spark = source.sparkSession
    batch = _next_batch(spark, target)
    stored = spark.read.parquet(target)
    greatest = max(base, stored.agg(F.max(key)).first()[0] or 0)
    others = [c for c in source.columns if c != key]
    row = F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("__tg_row"))
    # One row per source row: the keys of its copies, and the values that they hold.
    held = (
        _latest(stored, key).where(~F.col(GONE)).groupBy(OLD_KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct(COPY, key))).alias("__tg_keys"), F.first(row).alias("__tg_held"))
    )
    now = source.select(F.col(key).alias(OLD_KEY), row.alias("__tg_now"))
    change = (
        F.when(F.col("__tg_now").isNull(), "gone").when(F.col("__tg_held").isNull(), "added")
        .when(F.col("__tg_now").eqNullSafe(F.col("__tg_held")), "same").otherwise("changed")
    )
    compared = materialize(now.join(held, OLD_KEY, "full").withColumn("change", change), "compared")
    added, n = number_rows_counted(compared.where("change = 'added'"), [OLD_KEY], "__tg_rn")
    both = compared.where("change <> 'added'").withColumn("__tg_rn", F.lit(None).cast("long")).unionByName(added)
    copied = both.withColumn(COPY, F.explode(F.sequence(F.lit(1), F.lit(copies))))
    fresh = F.lit(greatest) + (F.col(COPY).cast("long") - 1) * F.lit(n) + F.col("__tg_rn")
    new_key = F.coalesce(F.element_at("__tg_keys", F.col(COPY)), fresh)
    values = F.coalesce("__tg_now", "__tg_held")
    kind = source.schema[key].dataType
    result = copied.select(
        "change", COPY, OLD_KEY, *[new_key.cast(kind).alias(c) if c == key else values.getField(c).alias(c) for c in source.columns]
    )
    written = result.where("change <> 'same'")
    if not written.isEmpty():
        append_once(written.select(F.lit(batch).alias(BATCH), (F.col("change") == "gone").alias(GONE), *result.columns[1:]), target, _run_id(batch))
    return result.where("change <> 'gone'")
