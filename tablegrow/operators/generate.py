"""Row generators: counters, iterated series and per-row series.

Every generator starts from Spark's ``Range``, which splits the numbers evenly
across tasks; nothing builds a whole series in one array.  Per-row series (one
counter per request row) are cut into chunks of at most ``CHUNK_ROWS`` numbers;
the chunks are spread over tasks and each is expanded where it lands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest piece of one row's series that a single task expands at once.
CHUNK_ROWS = 1_000_000
# Generated rows each task of a per-row series aims for.
ROWS_PER_TASK = 8_000_000


def _check_count(n: int) -> None:
    if n < 0:
        raise ValueError("a row count cannot be negative")


def series_rows(spark: SparkSession, n: int, name: str = "r", num_partitions: int | None = None) -> DataFrame:
    """Rows ``1..n`` in one long column; ``n = 0`` gives no rows."""
    _check_count(n)
    return spark.range(1, n + 1, numPartitions=num_partitions).select(F.col("id").alias(name))


def series_iterate(
    spark: SparkSession, n: int, rule: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Cells ``r = 0..n-1`` of an iterated model with ``v = rule(r)``, by default ``r + 1``.

    The model starts from one seed cell (0, 0); iteration r sets cell r, so the
    seed is overwritten and there are n cells, not n + 1.  Since the rule reads
    no other cell, every cell is computed independently.
    """
    _check_count(n)
    r = F.col("id")
    v = rule(r) if rule else r + 1
    return spark.range(0, n).select(r.alias("r"), v.cast("long").alias("v"))


def series_cube(spark: SparkSession, dims: int, cap: int | None = None) -> DataFrame:
    """Rows ``1..min(2**dims, cap)``: the row count of a cube of ``dims`` constants under a cap."""
    if dims < 0:
        raise ValueError("dims cannot be negative")
    size = 2**dims if cap is None else min(2**dims, cap)
    return series_rows(spark, max(size, 0))


def expand_counts(
    df: DataFrame,
    count: Column,
    name: str = "r",
    start: int = 1,
    chunk_rows: int = CHUNK_ROWS,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per input row and ``r`` in ``start .. start + count - 1``.

    A NULL, zero or negative count gives no rows for that input row.  Long
    series are cut into chunks that are spread over tasks (round-robin) before
    they are expanded, so one row's huge count never lands in a single task.
    """
    spark = df.sparkSession
    cnt = F.greatest(F.coalesce(count.cast("long"), F.lit(0)), F.lit(0))
    lo, hi, ck = "__tg_lo", "__tg_hi", "__tg_chunk"
    with_count = df.withColumn("__tg_n", cnt).where(F.col("__tg_n") > 0)
    chunks = with_count.select(
        "*",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__tg_n") - 1) / chunk_rows).cast("long"))).alias(ck),
    )
    chunks = chunks.withColumn(lo, F.col(ck) * chunk_rows).withColumn(
        hi, F.least(F.col(lo) + chunk_rows, F.col("__tg_n")) - 1
    )
    if num_partitions is None:
        # One small aggregate sizes the expansion: enough tasks for the total row count.
        total = with_count.agg(F.sum("__tg_n")).first()[0] or 0
        num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_TASK))
    spread = chunks.repartition(num_partitions)
    out = spread.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.explode(F.sequence(F.col(lo), F.col(hi))).alias(name),
    )
    return out.withColumn(name, F.col(name) + F.lit(start)) if start else out
