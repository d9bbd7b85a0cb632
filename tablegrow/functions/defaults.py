"""Column default texts of a column dictionary, read as initial values.

A dictionary stores each column's default as the text of an expression.  Reset
columns take that value: a quoted literal gives its text, ``NULL`` gives NULL,
``SYSDATE`` the moment the run started, and no default at all gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KIND_NONE = "none"
KIND_LITERAL = "literal"
KIND_NULL = "null"
KIND_SYSDATE = "sysdate"
KIND_EXPRESSION = "expression"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_default(text: Column | str) -> tuple[Column, Column]:
    """Return ``(kind, value)`` columns for a default text column.

    The text is trimmed of leading and trailing blanks.  ``kind`` is ``none``
    (NULL or blank), ``literal`` (starts and ends with a single quote; value is
    the text between, doubled quotes read as one), ``null`` and ``sysdate``
    (any letter case; value NULL) or ``expression`` (value is the trimmed text).
    """
    t = F.trim(_col(text))
    is_literal = (F.length(t) >= 2) & t.startswith("'") & t.endswith("'")
    kind = (
        F.when(t.isNull() | (t == ""), F.lit(KIND_NONE))
        .when(is_literal, F.lit(KIND_LITERAL))
        .when(F.upper(t) == "NULL", F.lit(KIND_NULL))
        .when(F.upper(t) == "SYSDATE", F.lit(KIND_SYSDATE))
        .otherwise(F.lit(KIND_EXPRESSION))
    )
    inner = F.replace(F.substring(t, 2, F.length(t) - 2), F.lit("''"), F.lit("'"))
    value = F.when(kind == KIND_LITERAL, inner).when(kind == KIND_EXPRESSION, t)
    return kind, value


def default_value(kind: str, value: str | None, data_type, run_start) -> Column:
    """The initial value of one column as a literal of ``data_type``.

    ``run_start`` is the timestamp that stands for ``SYSDATE`` in this run.  An
    expression default other than the known ones is not evaluated; it raises,
    since guessing would write wrong data.
    """
    if kind in (KIND_NONE, KIND_NULL):
        return F.lit(None).cast(data_type)
    if kind == KIND_LITERAL:
        return F.lit(value).cast(data_type)
    if kind == KIND_SYSDATE:
        return F.lit(run_start).cast(data_type)
    raise ValueError(f"cannot evaluate default expression {value!r}")
