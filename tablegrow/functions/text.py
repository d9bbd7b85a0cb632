"""List and quote text over whole columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = "'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_list(items: Column | str, sep: str = ", ") -> Column:
    """Join an array column in order with ``sep``.

    A NULL element becomes an empty piece, an empty array gives ``''`` and a NULL
    array gives NULL.
    """
    return F.array_join(_col(items), sep, "")


def quote_wrap(value: Column | str, escape: bool = False) -> Column:
    """Wrap each value in single quotes.

    NULL and the empty string both give ``''``.  With ``escape=True`` every
    embedded single quote is doubled, which makes the result a literal that a
    SQL parser reads back as the original value.  The result is data; never
    splice it into statement text.
    """
    v = F.coalesce(_col(value).cast("string"), F.lit(""))
    if escape:
        v = F.replace(v, F.lit(QUOTE), F.lit(QUOTE * 2))
    return F.concat(F.lit(QUOTE), v, F.lit(QUOTE))
