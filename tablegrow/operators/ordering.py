"""Sorting, limits, first rows and gapless table-wide numbering.

Ascending order here always puts NULL last, as the databases these tables
come from do; Spark's default would put NULL first and clone different rows.  NaN sorts after every number, which Spark already does.

Numbering a whole table without gaps is the hard part at scale.  A window
``row_number()`` with no partition runs in a single task, and
``monotonically_increasing_id()`` leaves gaps between partitions.  Instead the
rows are range-partitioned and sorted by the order plus a random tiebreak (so a
run of equal or identical rows, however large, is split across tasks), each row
records its partition and position inside it, and that table is written once to
the checkpoint folder.  One small aggregate gives the row count per partition;
its running sum, one row per partition, is broadcast and added to the positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegrow.sources.storage import materialize

# Helper column names, chosen so they cannot clash with table columns.
TIE = "__tg_tie"
PART = "__tg_part"
POS = "__tg_pos"
OFFSET = "__tg_offset"

# Up to this many first rows are taken with an in-memory top-k per task and
# numbered in one task; beyond it the distributed numbering is used.
SMALL_TOP_K = 10_000
# Spark's top-k merges k rows from every task in one task; above this many
# merged rows the input is first cut down to a sampled prefix of the order.
MAX_MERGED_ROWS = 1_000_000

# Stored size of the rows that one task sorts; in memory they take several times as much.
SORT_BYTES = 32 << 20

# Spark gives inputs without statistics a size beyond this.
UNKNOWN_BYTES = 1 << 60

# Seed of the random tiebreak; any value works, a fixed one keeps plans stable.
TIE_SEED = 20000136

OrderItem = str | int | Column


def order_columns(df: DataFrame, order_by: Sequence[OrderItem]) -> list[Column]:
    """Ascending, NULLs-last sort columns; ints are 1-based column positions."""
    cols = []
    for item in order_by:
        if isinstance(item, bool):
            raise TypeError("order item must be a name, a 1-based position or a Column")
        if isinstance(item, int):
            if not 1 <= item <= len(df.columns):
                raise IndexError(f"no column at position {item}")
            item = df.columns[item - 1]
        col = F.col(f"`{item}`") if isinstance(item, str) else item
        cols.append(col.asc_nulls_last())
    if not cols:
        raise ValueError("an order needs at least one column")
    return cols


def resolved_order(df: DataFrame, order_by: Sequence[OrderItem]) -> list[OrderItem]:
    """Names and positions in ``order_by`` as ``df`` spells its columns; expressions stay.

    Letter case counts only when ``spark.sql.caseSensitive`` says so.
    """
    exact = df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    known = {c if exact else c.lower(): c for c in df.columns}
    out: list[OrderItem] = []
    for item in order_by:
        if isinstance(item, int) and not isinstance(item, bool) and 1 <= item <= len(df.columns):
            item = df.columns[item - 1]
        elif isinstance(item, str):
            item = known.get(item if exact else item.lower(), item)
        out.append(item)
    return out


def input_bytes(df: DataFrame) -> int:
    """The stored size of the tables behind ``df``, without those of unknown size; no job runs."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(s for s in sizes if s < UNKNOWN_BYTES)


def input_splits(df: DataFrame) -> int:
    """About how many tasks read the tables behind ``df``, from their sizes; no job runs.

    Inputs of unknown size count as one task's share.
    """
    per_task = int(df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    return max(1, -(-input_bytes(df) // per_task))


def source_order(df: DataFrame, first: str | None = None) -> list[str]:
    """``first`` and then every other column in table order: a total order up to identical rows."""
    cols = list(df.columns)
    if first is None:
        return cols
    match = [c for c in cols if c.lower() == first.lower()]
    if not match:
        raise ValueError(f"unknown column {first!r}")
    return [match[0]] + [c for c in cols if c != match[0]]


def sort_rows(df: DataFrame, order_by: Sequence[OrderItem]) -> DataFrame:
    """Sort ascending by the given columns (names or 1-based positions), NULL last."""
    return df.orderBy(*order_columns(df, order_by))


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Keep at most ``n`` rows, in no set order."""
    if n < 0:
        raise ValueError("a limit cannot be negative")
    return df.limit(n)


def _check_name(df: DataFrame, name: str) -> None:
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")


def _numbered_stage(df: DataFrame, order_by: Sequence[OrderItem]) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Write ``df`` sorted with partition and in-partition position; return it and per-partition counts."""
    keys = order_columns(df, order_by)
    tied = df.withColumn(TIE, F.rand(TIE_SEED))
    order = [*keys, F.col(TIE).asc()]
    parts = -(-input_bytes(df) // SORT_BYTES)
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        # Large tables: each task sorts few enough rows to hold them in memory.
        ranged = tied.repartitionByRange(parts, *order)
    else:
        # The session's partition count; adaptive execution merges ranges that come out small.
        ranged = tied.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    part = F.spark_partition_id()
    staged = ordered.select(
        *[F.col(f"`{c}`") for c in df.columns],
        part.alias(PART),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(POS),
    )
    stage = materialize(staged, "numbered")
    counts = sorted((r[0], r[1]) for r in stage.groupBy(PART).count().collect())
    offsets, running = [], 0
    for part_id, count in counts:
        offsets.append((part_id, running, count))
        running += count
    return stage, offsets


def number_rows_counted(
    df: DataFrame, order_by: Sequence[OrderItem], name: str = "rn", *, below: int | None = None
) -> tuple[DataFrame, int]:
    """Number all rows 1..m without gap in the given order; return the rows and m.

    With ``below``, rows numbered above it are dropped early (whole partitions
    are skipped by the join).  The result reads the rows written to the
    checkpoint folder, so it is the same however often it is evaluated.
    """
    _check_name(df, name)
    spark = df.sparkSession
    stage, offsets = _numbered_stage(df, order_by)
    total = offsets[-1][1] + offsets[-1][2] if offsets else 0
    if below is not None:
        offsets = [o for o in offsets if o[1] < below]
    table = spark.createDataFrame([(p, o) for p, o, _ in offsets], f"{PART} int, {OFFSET} long")
    # One row per sort partition: bounded by the partition count, so safe to broadcast.
    joined = stage.join(F.broadcast(table), PART)
    out = joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col(OFFSET) + F.col(POS) + F.lit(1)).alias(name),
    )
    if below is not None:
        out = out.where(F.col(name) <= below)
    return out, total


def number_rows(df: DataFrame, order_by: Sequence[OrderItem], name: str = "rn") -> DataFrame:
    """Add a gapless, table-wide, 1-based ordinal in ascending, NULLs-last order.

    Rows tied on the whole order get distinct numbers in no set order.  The
    result does not depend on how the input is partitioned.
    """
    return number_rows_counted(df, order_by, name)[0]


# Rows sampled to place the cut in front of a large top-k; the sample is sorted in one task.
CUT_SAMPLE_ROWS = 20_000


def _not_after(cols: Sequence[str], values: Sequence) -> Column:
    """Rows whose order tuple (ascending, NULL last) is at most ``values``."""
    cond = None
    for c, v in reversed(list(zip(cols, values))):
        col = F.col(f"`{c}`")
        if v is None:
            lt, eq = col.isNotNull(), col.isNull()
        else:
            lit = F.lit(v)
            lt, eq = col.isNotNull() & (col < lit), col.isNotNull() & (col == lit)
        cond = (lt | eq) if cond is None else (lt | (eq & cond))
    return cond


def _prefix_cut(df: DataFrame, order_by: Sequence[OrderItem], k: int) -> tuple[Column | None, int]:
    """A filter keeping a prefix of the order that holds at least k rows, and the row count m.

    The cut is the order tuple found a little past position k / m in a sorted
    sample of about ``CUT_SAMPLE_ROWS`` rows.  ``None`` when no cut applies: k
    covers the table, or the order has expressions or complex types.
    """
    m = df.count()
    if m <= k or not all(isinstance(c, (str, int)) and not isinstance(c, bool) for c in order_by):
        return None, m
    names = [df.columns[c - 1] if isinstance(c, int) else c for c in order_by]
    types = {f.name: f.dataType for f in df.schema.fields}
    if any(types[n].typeName() in ("array", "map", "struct", "binary", "variant") for n in names):
        return None, m
    fraction = min(1.0, CUT_SAMPLE_ROWS / m)
    position = int(k * fraction * 1.1) + 50
    sample = df.select(*[F.col(f"`{n}`") for n in names]).sample(fraction=fraction, seed=TIE_SEED)
    row = sample.orderBy(*order_columns(sample, names)).offset(position).limit(1).collect()
    if not row:
        return None, m
    return _not_after(names, list(row[0])), m


def first_rows_counted(
    df: DataFrame, order_by: Sequence[OrderItem], k: int, name: str = "rn"
) -> tuple[DataFrame, int]:
    """The first ``k`` rows in ascending, NULLs-last order numbered 1..k, and how many there are.

    Small ``k`` uses Spark's top-k: each task keeps k rows and one task merges
    and numbers at most k per task.  When k is large, or k rows from every task
    would be too many for that one task, every row behind a cut estimated from
    a sample is dropped first (a streaming filter) and only the rest is ranked,
    by top-k or by numbering across the cluster.  If the cut kept fewer than k
    rows the whole input is ranked instead, so the result is always exact.
    Either way the rows are read back from files written once, so appending
    them to the source table cannot change them.
    """
    if k < 0:
        raise ValueError("k cannot be negative")
    _check_name(df, name)
    order_by = resolved_order(df, order_by)
    if k <= SMALL_TOP_K and k * input_splits(df) <= MAX_MERGED_ROWS:
        return _top_k_numbered(df, order_by, k, name)
    cut, m = _prefix_cut(df, order_by, k)
    if cut is not None:
        candidates = df.where(cut)
        if k <= SMALL_TOP_K:
            out, count = _top_k_numbered(candidates, order_by, k, name)
            if count >= k:
                return out, k
        else:
            out, total = number_rows_counted(candidates, order_by, name, below=k)
            if total >= k:
                return out, k
    if k <= SMALL_TOP_K and m <= k:
        # The whole input is at most k rows, so the top-k merge is small.
        return _top_k_numbered(df, order_by, k, name)
    out, total = number_rows_counted(df, order_by, name, below=k)
    return out, min(k, total)


def _top_k_numbered(df: DataFrame, order_by: Sequence[OrderItem], k: int, name: str) -> tuple[DataFrame, int]:
    """Spark's top-k, numbered in the one task that merges it, written once and read back."""
    top = df.orderBy(*order_columns(df, order_by)).limit(k)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order_columns(top, order_by))).cast("long"))
    out = materialize(numbered, "first")
    return out, out.count()


def first_rows(df: DataFrame, order_by: Sequence[OrderItem], k: int, name: str | None = "rn") -> DataFrame:
    """The first ``k`` rows in ascending, NULLs-last order, numbered 1..k in ``name`` (see :func:`first_rows_counted`)."""
    label = name or "__tg_rn"
    out, _ = first_rows_counted(df, order_by, k, label)
    return out if name else out.drop(label)


def top_k(df: DataFrame, order_by: Sequence[OrderItem], k: int) -> DataFrame:
    """The first ``k`` rows in ascending, NULLs-last order, columns unchanged."""
    return first_rows(df, order_by, k, name=None)
