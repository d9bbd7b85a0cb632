"""Make the list and quote functions callable by name from Spark SQL.

The functions are SQL functions with a SQL body, so Catalyst inlines them into
each plan like any built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOIN_LIST_DDL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION join_list(items ARRAY<STRING>) "
    "RETURNS STRING RETURN array_join(items, ', ', '')"
)
QUOTE_WRAP_DDL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION quote_wrap(value STRING) "
    "RETURNS STRING RETURN concat('''', coalesce(value, ''), '''')"
)
QUOTE_LITERAL_DDL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION quote_literal(value STRING) "
    "RETURNS STRING RETURN concat('''', replace(coalesce(value, ''), '''', ''''''), '''')"
)


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register ``join_list``, ``quote_wrap`` and ``quote_literal`` in the session."""
    for ddl in (JOIN_LIST_DDL, QUOTE_WRAP_DDL, QUOTE_LITERAL_DDL):
        spark.sql(ddl)
    return ["join_list", "quote_wrap", "quote_literal"]
