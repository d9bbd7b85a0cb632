"""DataFrame operators for generating rows and growing tables."""

from tablegrow.operators.cloning import amplify, amplify_by_factor, clone_rows, fan_out
from tablegrow.operators.columns import (
    KeySpec,
    carry_columns,
    derive_bases,
    rekey,
    replace_columns,
    reset_columns,
    resolve_columns,
)
from tablegrow.operators.cube import group_cube
from tablegrow.operators.generate import expand_counts, series_cube, series_iterate, series_rows
from tablegrow.operators.ordering import (
    first_rows,
    limit_rows,
    number_rows,
    number_rows_counted,
    order_columns,
    sort_rows,
    source_order,
    top_k,
)

__all__ = [
    "amplify",
    "amplify_by_factor",
    "fan_out",
    "KeySpec",
    "carry_columns",
    "derive_bases",
    "rekey",
    "replace_columns",
    "reset_columns",
    "resolve_columns",
    "group_cube",
    "expand_counts",
    "series_cube",
    "series_iterate",
    "series_rows",
    "first_rows",
    "limit_rows",
    "number_rows",
    "number_rows_counted",
    "order_columns",
    "sort_rows",
    "source_order",
    "top_k",
]
