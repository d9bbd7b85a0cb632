"""Joining integers to the ranges that hold them, without expanding a range or comparing all pairs.

Blocks of 1, 256, 256 x 256, ... integers cover the number line level by level.  A range is
cut into the largest blocks that fit into it: at most 510 of each level, however long
it is.  An integer lies in one block of each level, and in exactly one of a range's
blocks if the range holds it, so the join is one on equal block numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS, BITS = 8, 8


def _at_level(blocks: Column, level: int) -> Column:
    return F.transform(blocks, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))


def range_blocks(low: Column, high: Column) -> Column:
    """The blocks that make up ``low .. high`` (both included), as an array of (level, block)."""
    # Whole blocks of a level are first .. last - 1; the next level's blocks replace those in their middle.
    first = lambda level: -F.shiftright(-low, BITS * level)
    last = lambda level: F.shiftright(high + 1, BITS * level)
    numbers = lambda start, end: F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<long>"))
    out = []
    for level in range(LEVELS):
        own = numbers(first(level), last(level))
        if level + 1 < LEVELS:
            inner_first, inner_last = first(level + 1), last(level + 1)
            edges = F.concat(
                numbers(first(level), F.shiftleft(inner_first, BITS)), numbers(F.shiftleft(inner_last, BITS), last(level))
            )
            own = F.when(inner_first < inner_last, edges).otherwise(own)
        out.append(_at_level(own, level))
    return F.concat(*out)


def join_ranges(points: DataFrame, value: str, ranges: DataFrame, low: str, high: str, on: Sequence[str] = ()) -> DataFrame:
    """Each row of ``points`` with each row of ``ranges`` whose ``low .. high`` holds its ``value``.

    ``value``, ``low`` and ``high`` are long columns; ``on`` names columns that must be
    equal too.  NULL values and empty or NULL ranges match nothing.
    """
    blocks = ranges.where(F.col(low) <= F.col(high)).select("*", F.inline(range_blocks(F.col(low), F.col(high))))
    own = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright(F.col(value), BITS * k).alias("block")) for k in range(LEVELS)])
    placed = points.where(F.col(value).isNotNull()).select("*", F.inline(own))
    return placed.join(blocks, [*on, "level", "block"]).drop("level", "block")
