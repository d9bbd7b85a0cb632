"""Sequential key text: formatting integers as fixed-width keys and reading them back.

Keys are stored as text.  A formatted key of width ``w`` is a sign slot (a blank,
or ``-`` for a negative value) followed by the absolute value zero-padded to
``w`` digits, so width 11 gives 12 characters: ``20000137`` becomes
``' 00020000137'``.  This is the text of the mask ``'00000000000'`` applied to a
number, which always reserves a leading position for the sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, after leading and trailing blanks
# are trimmed.
NUMERIC_KEY_PATTERN = r"^[+-]?[0-9]+$"

# Longest decimal value a signed 64-bit integer can hold.
_LONG_DIGITS = 19


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_fits(value: Column | str, width: int) -> Column:
    """True when the integer ``value`` fits into ``width`` digits; NULL stays NULL."""
    v = _col(value)
    if width >= _LONG_DIGITS:
        return F.lit(True)
    limit = 10**width
    return (v < F.lit(limit)) & (v > F.lit(-limit))


def format_key(value: Column | str, width: int | None = 11, *, on_overflow: str = "raise") -> Column:
    """Write an integer column as a fixed-width key with a sign slot.

    ``width=None`` writes plain decimal digits (and a ``-`` for negatives) with no
    padding and no sign slot.  A value needing more than ``width`` digits raises
    (``on_overflow="raise"``) or gives NULL (``on_overflow="null"``); it is never
    cut or written as ``#`` marks, since such keys would collide.
    """
    v = _col(value).cast("long")
    if width is None:
        return v.cast("string")
    if width < 1:
        raise ValueError("key width must be at least 1")
    text = F.concat(
        F.when(v < 0, F.lit("-")).otherwise(F.lit(" ")),
        F.lpad(F.abs(v).cast("string"), width, "0"),
    )
    fits = key_fits(v, width)
    if on_overflow == "raise":
        return F.when(v.isNull(), F.lit(None).cast("string")).when(fits, text).otherwise(
            F.raise_error(F.concat(F.lit(f"key does not fit into {width} digits: "), v.cast("string")))
        )
    if on_overflow == "null":
        return F.when(fits, text)
    raise ValueError(f"unknown on_overflow mode: {on_overflow!r}")


def format_key_dynamic(value: Column | str, width: Column | str) -> Column:
    """Like :func:`format_key`, with the width taken per row from a column.

    A NULL width writes plain decimal text; a value that does not fit gives NULL.
    """
    v = _col(value).cast("long")
    w = _col(width).cast("int")
    padded = F.concat(
        F.when(v < 0, F.lit("-")).otherwise(F.lit(" ")),
        F.lpad(F.abs(v).cast("string"), w, "0"),
    )
    fits = F.length(F.abs(v).cast("string")) <= w
    return F.when(w.isNull(), v.cast("string")).when(fits, padded)


def is_numeric_key(text: Column | str) -> Column:
    """True when the key text is an optional sign and digits once blanks are trimmed."""
    return F.trim(_col(text)).rlike(NUMERIC_KEY_PATTERN)


def parse_key(text: Column | str) -> Column:
    """Integer value of a key text after trimming blanks; NULL if it is not numeric."""
    t = F.trim(_col(text).cast("string"))
    return F.when(t.rlike(NUMERIC_KEY_PATTERN), t.try_cast("long"))


def key_text(value: int | None, width: int | None) -> str | None:
    """Driver-side twin of :func:`format_key` for one value (run logs, reservations)."""
    if value is None:
        return None
    if width is None:
        return str(value)
    digits = str(abs(value))
    if len(digits) > width:
        raise ValueError(f"key {value} does not fit into {width} digits")
    return ("-" if value < 0 else " ") + digits.zfill(width)


def key_fits_width(value: int, width: int | None) -> bool:
    """True when ``value`` can be written with ``width`` digits (always, without a width)."""
    return width is None or len(str(abs(value))) <= width
