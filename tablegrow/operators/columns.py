"""Column roles of a clone: regenerated keys, reset columns and carried columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tablegrow.functions.keys import format_key, is_numeric_key, parse_key


@dataclass(frozen=True)
class KeySpec:
    """How a regenerated key column is written: ``base + j``, optionally formatted.

    ``base=None`` derives the base from the greatest existing value of the
    column (read as an integer after trimming blanks; 0 for an empty table).
    ``width`` formats the key as a sign slot and ``width`` zero-padded digits;
    ``None`` keeps an integer column integral and writes plain digits into a
    text column.
    """

    base: int | None = None
    width: int | None = None


def _case_sensitive(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def resolve_columns(df: DataFrame, names: Iterable[str] | None, what: str = "column") -> list[str]:
    """Map names onto ``df``'s columns (case-insensitively unless the session says otherwise).

    ``None`` means an empty list.  A NULL or unknown name raises: a typo would
    silently copy old keys.  Repeated names are kept once, in first order.
    """
    if names is None:
        return []
    if isinstance(names, str):
        raise TypeError(f"{what} names must be a list, not a string")
    fold = (lambda s: s) if _case_sensitive(df) else (lambda s: s.lower())
    lookup = {fold(c): c for c in df.columns}
    out: list[str] = []
    for name in names:
        if name is None:
            raise ValueError(f"NULL {what} name")
        col = lookup.get(fold(name))
        if col is None:
            raise ValueError(f"unknown {what} {name!r}; the table has {df.columns}")
        if col not in out:
            out.append(col)
    return out


def carry_columns(df: DataFrame, key_cols: Sequence[str] | None, default_cols: Sequence[str] | None) -> DataFrame:
    """Project ``df`` onto the columns in neither list, in table order."""
    excluded = set(resolve_columns(df, key_cols, "key column")) | set(
        resolve_columns(df, default_cols, "default column")
    )
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in excluded])


def replace_columns(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns by expressions, keeping every column in place."""
    return df.select(
        *[(values[c].alias(c) if c in values else F.col(f"`{c}`")) for c in df.columns]
    )


def reset_columns(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Set the named columns to an initial value on every row.

    Values are Python literals or Columns and are cast to each column's type;
    NULLs are replaced too.  An unknown column name raises.
    """
    names = resolve_columns(df, list(defaults), "default column")
    types = {f.name: f.dataType for f in df.schema.fields}
    values = {}
    for given, col in zip(defaults, names):
        v = defaults[given]
        v = v if isinstance(v, Column) else F.lit(v)
        values[col] = v.cast(types[col])
    return replace_columns(df, values)


def derive_bases(df: DataFrame, key_cols: Sequence[str]) -> dict[str, int]:
    """Greatest existing integer value of each key column over the whole table (0 if none).

    Text keys are read after trimming blanks; a non-numeric text raises, since
    keys above an unreadable maximum could collide.  One aggregate computes
    every column at once.
    """
    if not key_cols:
        return {}
    aggs = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, c in enumerate(key_cols):
        col = F.col(f"`{c}`")
        if isinstance(types[c], IntegralType):
            aggs += [F.max(col.cast("long")).alias(f"m{i}"), F.lit(0).alias(f"x{i}")]
        elif isinstance(types[c], StringType):
            aggs += [
                F.max(parse_key(col)).alias(f"m{i}"),
                F.count_if(col.isNotNull() & ~is_numeric_key(col)).alias(f"x{i}"),
            ]
        else:
            raise TypeError(f"key column {c} is {types[c].simpleString()}, not an integer or text")
    row = df.agg(*aggs).first()
    bases = {}
    for i, c in enumerate(key_cols):
        if row[f"x{i}"]:
            raise ValueError(f"key column {c} holds {row[f'x{i}']} values that are not integers")
        bases[c] = int(row[f"m{i}"] or 0)
    return bases


def key_values(df: DataFrame, keys: Mapping[str, KeySpec], bases: Mapping[str, int], j: Column) -> dict[str, Column]:
    """Expressions for each regenerated key column of row number ``j``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for col, spec in keys.items():
        value = F.lit(bases[col]).cast("long") + j.cast("long")
        if spec.width is not None:
            out[col] = format_key(value, spec.width)
        elif isinstance(types[col], StringType):
            out[col] = value.cast("string")
        else:
            out[col] = value.cast(types[col])
    return out


def resolve_keys(df: DataFrame, keys: Mapping[str, KeySpec | int | None]) -> dict[str, KeySpec]:
    """Normalize a key mapping: names resolved, a bare int is a base, None derives one."""
    names = resolve_columns(df, list(keys), "key column")
    out = {}
    for given, col in zip(keys, names):
        spec = keys[given]
        if spec is None or isinstance(spec, int):
            spec = KeySpec(base=spec)
        out[col] = spec
    return out


def rekey(df: DataFrame, order_by, keys: Mapping[str, KeySpec | int | None]) -> DataFrame:
    """Replace each key column by ``base + rn``, rn the gapless position in ``order_by``."""
    from tablegrow.operators.ordering import number_rows

    specs = resolve_keys(df, keys)
    bases = derive_bases(df, [c for c, s in specs.items() if s.base is None])
    bases.update({c: s.base for c, s in specs.items() if s.base is not None})
    numbered = number_rows(df, order_by, "__tg_j")
    out = replace_columns(numbered, key_values(df, specs, bases, F.col("__tg_j")))
    return out.drop("__tg_j")
