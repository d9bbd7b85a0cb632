"""Grouping over every subset of a list of columns (a cube), with grouping flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_cube(
    df: DataFrame,
    dims: Sequence[str],
    aggs: Sequence[Column],
    flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate over all ``2**k`` grouping sets of ``dims``.

    A column outside a grouping set is NULL; ``flags`` maps a dimension to the
    name of an int column that is 1 exactly then, which tells a subtotal apart
    from a stored NULL.  Each task pre-aggregates before the shuffle, so a hot
    value costs one partial row per task, not one row per record.
    """
    flag_cols = [F.grouping(d).cast("int").alias(f) for d, f in (flags or {}).items()]
    return df.cube(*dims).agg(*flag_cols, *aggs)
