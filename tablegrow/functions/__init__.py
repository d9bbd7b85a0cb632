"""Whole-column expressions: key formatting and parsing, list and quote text."""

from tablegrow.functions.keys import format_key, key_fits, parse_key, is_numeric_key
from tablegrow.functions.text import join_list, quote_wrap
from tablegrow.functions.sql import register_sql_functions
from tablegrow.functions.defaults import parse_default, default_value

__all__ = [
    "format_key",
    "key_fits",
    "parse_key",
    "is_numeric_key",
    "join_list",
    "quote_wrap",
    "register_sql_functions",
    "parse_default",
    "default_value",
]
