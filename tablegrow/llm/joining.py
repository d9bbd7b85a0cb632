"""A join that spreads rows of a frequent key over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_left_join(rows: DataFrame, facts: DataFrame, keys: list[str], parts: int = 16) -> DataFrame:
    """Left join of ``rows`` to ``facts``, which has one row per key, dealing each key over ``parts`` tasks.

    ``facts`` is repeated ``parts`` times, so keep only the keys that need it.  A row's
    task follows from its values, so a task that is run again deals its rows alike.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    copies = facts.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*keys, "__part"], "left").drop("__part")
