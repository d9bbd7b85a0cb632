"""Clone and amplify: copy rows of a table under fresh sequential keys.

``clone_rows`` copies the first ``min(n, m)`` of ``m`` rows in a given order;
copy ``j`` gets key ``base + j`` and keeps its other values.  ``amplify`` makes
exactly ``n`` rows even when ``n > m``: row ``j`` copies source row
``(j - 1) mod m + 1``.  Both return only the new rows, in the input's column
order; appending them is the caller's choice (see ``tablegrow.sources.sinks``).
The rows are read from files written once in the checkpoint folder, with keys
from literals, so appending them to their own source cannot change them.

Fan-out strategy for ``n > m``:

* few copies per source row (``ceil(n / m)`` up to ``MAX_COPIES_PER_ROW``): each
  numbered source row is exploded into its copies where it lies, with no
  shuffle of the output; a small source is spread over more tasks first when the
  copies would make tasks too large;
* many copies (a small source made very large): the output positions come from
  ``spark.range(1, n + 1)``, split evenly across tasks, and are equi-joined to
  the numbered source on ``(j - 1) mod m + 1``.  Spark broadcasts the source when
  its stored size is under the broadcast threshold and shuffles both sides
  otherwise; each source row matches the same number of positions, so no key
  is skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegrow.operators.columns import (
    KeySpec,
    derive_bases,
    key_values,
    replace_columns,
    reset_columns,
    resolve_columns,
    resolve_keys,
)
from tablegrow.operators.ordering import first_rows_counted, input_bytes, input_splits, number_rows_counted

J = "__tg_j"
SRC = "__tg_src"
COPY = "__tg_copy"
RN = "__tg_rn"

# Explode at most this many copies per source row in place; beyond it, join positions.
MAX_COPIES_PER_ROW = 64
# Output rows per task the fan-out aims for.
ROWS_PER_TASK = 4_000_000
# A source up to this stored size is spread over more tasks before it is copied; a larger one is read by many tasks anyway.
SPREAD_BYTES = 64 << 20


def _plan(df: DataFrame, keys, defaults) -> tuple[dict[str, KeySpec], dict[str, Any]]:
    specs = resolve_keys(df, keys)
    if not specs:
        raise ValueError("at least one key column is needed")
    reset = {}
    if defaults:
        names = resolve_columns(df, list(defaults), "default column")
        reset = {col: defaults[given] for given, col in zip(defaults, names)}
        both = set(reset) & set(specs)
        if both:
            raise ValueError(f"columns both regenerated and reset: {sorted(both)}")
    return specs, reset


def _bases(df: DataFrame, specs: Mapping[str, KeySpec]) -> dict[str, int]:
    bases = derive_bases(df, [c for c, s in specs.items() if s.base is None])
    bases.update({c: s.base for c, s in specs.items() if s.base is not None})
    return bases


def _finish(rows: DataFrame, columns: list[str], specs, bases, reset) -> DataFrame:
    out = rows.select(*[F.col(f"`{c}`") for c in columns], F.col(J))
    out = replace_columns(out, key_values(out, specs, bases, F.col(J)))
    if reset:
        out = reset_columns(out, reset)
    return out.drop(J)


def _empty(df: DataFrame, specs, bases, reset) -> DataFrame:
    return _finish(df.limit(0).withColumn(J, F.lit(0).cast("long")), df.columns, specs, bases, reset)


def clone_rows(
    df: DataFrame,
    n: int,
    order_by: Sequence,
    keys: Mapping[str, KeySpec | int | None],
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Copy the first ``min(n, m)`` rows in ``order_by`` under keys ``base + j``.

    ``keys`` maps each regenerated column to a :class:`KeySpec` (or a bare base);
    ``defaults`` maps reset columns to their initial values.  Derived bases are
    computed over the whole input, before the first rows are taken.
    """
    if n < 0:
        raise ValueError("the row count cannot be negative")
    specs, reset = _plan(df, keys, defaults)
    bases = _bases(df, specs)
    if n == 0:
        return _empty(df, specs, bases, reset)
    picked, _ = first_rows_counted(df, order_by, n, J)
    return _finish(picked, df.columns, specs, bases, reset)


def copy_numbered(numbered: DataFrame, columns: Sequence[str], ordinals: Column, keys: Mapping[str, KeySpec]) -> DataFrame:
    """Copies of numbered rows: one for each j in a row's array ``ordinals``, under keys ``base + j``."""
    rows = numbered.withColumn(J, F.explode(ordinals))
    return _finish(rows, list(columns), keys, {c: spec.base for c, spec in keys.items()}, {})


def fan_out(numbered: DataFrame, m: int, n: int, rn: str) -> DataFrame:
    """Rows ``j = 1..n`` where row j is the numbered row ``(j - 1) mod m + 1``; adds column ``J``."""
    spark = numbered.sparkSession
    if n <= m:
        return numbered.where(F.col(rn) <= n).withColumn(J, F.col(rn))
    copies = -(-n // m)
    if copies <= MAX_COPIES_PER_ROW:
        parts = max(1, -(-n // ROWS_PER_TASK))
        src = numbered.repartition(parts) if parts > input_splits(numbered) and input_bytes(numbered) <= SPREAD_BYTES else numbered
        out = src.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(COPY))
        # Copy index times m can pass 2^31 on large tables: compute in 64 bits.
        offset = F.col(COPY).cast("long") * F.lit(m).cast("long")
        out = out.withColumn(J, F.col(rn) + offset).where(F.col(J) <= n)
        return out.drop(COPY)
    parts = max(1, -(-n // ROWS_PER_TASK))
    positions = spark.range(1, n + 1, numPartitions=parts).select(
        F.col("id").alias(J), ((F.col("id") - 1) % F.lit(m) + 1).alias(SRC)
    )
    return positions.join(numbered, positions[SRC] == numbered[rn]).drop(SRC)


def amplify(
    df: DataFrame,
    n: int,
    order_by: Sequence,
    keys: Mapping[str, KeySpec | int | None],
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Make exactly ``n`` new rows, cycling through the source in ``order_by``.

    Row ``j`` copies source row ``(j - 1) mod m + 1`` and gets keys ``base + j``.
    ``n = 0`` gives no rows; ``n > 0`` on an empty table raises.  For ``n <= m``
    the result equals :func:`clone_rows`.
    """
    if n < 0:
        raise ValueError("the row count cannot be negative")
    specs, reset = _plan(df, keys, defaults)
    bases = _bases(df, specs)
    if n == 0:
        return _empty(df, specs, bases, reset)
    # The first n rows; when the table has fewer, they are all of it, numbered 1..m.
    numbered, m = first_rows_counted(df, order_by, n, RN)
    if m == 0:
        raise ValueError("cannot make rows from an empty table")
    rows = fan_out(numbered, m, n, RN)
    return _finish(rows, df.columns, specs, bases, reset)


def amplify_by_factor_counted(
    df: DataFrame,
    factor: int,
    order_by: Sequence,
    keys: Mapping[str, KeySpec | int | None],
    defaults: Mapping[str, Any] | None = None,
) -> tuple[DataFrame, int]:
    """:func:`amplify_by_factor` that also returns the source row count m."""
    if factor < 0:
        raise ValueError("the factor cannot be negative")
    specs, reset = _plan(df, keys, defaults)
    bases = _bases(df, specs)
    numbered, m = number_rows_counted(df, order_by, RN)
    if m == 0 or factor == 0:
        return _empty(df, specs, bases, reset), m
    rows = fan_out(numbered, m, factor * m, RN)
    return _finish(rows, df.columns, specs, bases, reset), m


def amplify_by_factor(
    df: DataFrame,
    factor: int,
    order_by: Sequence,
    keys: Mapping[str, KeySpec | int | None],
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Make ``factor x m`` new rows from an ``m``-row table: every row copied ``factor`` times.

    Same rows and keys as ``amplify(df, factor * m, ...)``, without counting the
    table first: the count falls out of the numbering pass.  An empty table
    gives no rows.
    """
    return amplify_by_factor_counted(df, factor, order_by, keys, defaults)[0]
