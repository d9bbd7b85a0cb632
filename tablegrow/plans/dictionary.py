"""Jobs over the column dictionary: column lists, default values and schema checks.

The dictionary has one row per column of a table under an owner (schema), with
its position, host type and default text.  A clone uses it to find the columns
it copies unchanged and the initial values of reset columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.functions.defaults import default_value, parse_default
from tablegrow.functions.text import join_list
from tablegrow.sources.tables import read_table, table_path

DICTIONARY = "tab_columns"


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, DICTIONARY))


COLUMN_DEFAULTS_SQL = """
WITH d AS (SELECT owner, table_name, column_name, trim(data_default) AS t FROM tab_columns),
     k AS (SELECT *, CASE WHEN t IS NULL OR t = '' THEN 'none'
                          WHEN length(t) >= 2 AND starts_with(t, '''') AND ends_with(t, '''') THEN 'literal'
                          WHEN upper(t) = 'NULL' THEN 'null'
                          WHEN upper(t) = 'SYSDATE' THEN 'sysdate'
                          ELSE 'expression' END AS kind FROM d)
SELECT owner, table_name, column_name, kind,
       CASE WHEN kind = 'literal' THEN replace(substr(t, 2, length(t) - 2), '''''', '''')
            WHEN kind = 'expression' THEN t END AS value
FROM k
"""


def column_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dictionary column's default text read as a kind and an initial value."""
    d = dictionary(spark, tables_dir)
    kind, value = parse_default(F.col("data_default"))
    return d.select("owner", "table_name", "column_name", kind.alias("kind"), value.alias("value"))


DICTIONARY_COLUMN_LISTS_SQL = """
SELECT owner, table_name,
       array_to_string(list(coalesce(column_name, '') ORDER BY column_id), ', ') AS cols,
       CAST(count(*) AS INTEGER) AS n_cols
FROM tab_columns GROUP BY owner, table_name
"""


def dictionary_column_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dictionary table's column names joined with ', ' in column order, names as stored."""
    d = dictionary(spark, tables_dir)
    ordered = F.array_sort(F.collect_list(F.struct("column_id", "column_name")))
    return d.groupBy("owner", "table_name").agg(
        join_list(F.transform(ordered, lambda e: e["column_name"])).alias("cols"),
        F.count(F.lit(1)).cast("int").alias("n_cols"),
    )


DICTIONARY_SCHEMA_CHECK_SQL = """
WITH d AS (SELECT lower(column_name) AS column_name, column_id, data_type FROM tab_columns
           WHERE owner = 'CARDAPP' AND table_name = 'CARD_CONTRACTS'),
     s AS (SELECT lower(column_name) AS column_name, CAST(ordinal_position AS INTEGER) AS pos
           FROM information_schema.columns WHERE table_name = 'card_contracts')
SELECT coalesce(d.column_name, s.column_name) AS column_name,
       d.column_name IS NOT NULL AS in_dictionary, s.column_name IS NOT NULL AS in_data,
       d.column_id AS dictionary_id, s.pos AS data_position, d.data_type,
       coalesce(d.column_id = s.pos, false) AS same_position
FROM d FULL OUTER JOIN s ON d.column_name = s.column_name
"""


def schema_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The stored schema of ``df`` as rows: lower-case name and 1-based position."""
    rows = [(f.name.lower(), i + 1) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, data_position int")


def dictionary_schema_check(
    spark: SparkSession, tables_dir: str, owner: str = "CARDAPP", table: str = "CARD_CONTRACTS",
    stored: str = "card_contracts",
) -> DataFrame:
    """Compare a table's dictionary columns with its stored schema, by lower-case name."""
    d = dictionary(spark, tables_dir)
    described = d.where((F.col("owner") == owner) & (F.col("table_name") == table)).select(
        F.lower("column_name").alias("column_name"), F.col("column_id").alias("dictionary_id"), "data_type"
    )
    data = read_table(spark, table_path(tables_dir, stored))
    schema = schema_frame(spark, data)
    both = described.join(schema, "column_name", "full_outer")
    return both.select(
        "column_name",
        F.col("dictionary_id").isNotNull().alias("in_dictionary"),
        F.col("data_position").isNotNull().alias("in_data"),
        "dictionary_id",
        "data_position",
        "data_type",
        F.coalesce(F.col("dictionary_id") == F.col("data_position"), F.lit(False)).alias("same_position"),
    )


def resolve_request_tables(requests: DataFrame, d: DataFrame, exact: bool = True) -> DataFrame:
    """Requests whose (owner, table_name) names exactly one dictionary table.

    With an owner the pair must match; with a NULL owner the name must exist
    under exactly one owner.  ``exact`` compares names as stored; otherwise
    case-insensitively (blanks still count).  Adds ``t_owner`` and ``t_table``,
    the dictionary's spelling, and ``n_owners``, the number of matches.
    """
    norm = (lambda c: c) if exact else F.upper
    tables = d.select(F.col("owner").alias("t_owner"), F.col("table_name").alias("t_table")).distinct()
    cond = (norm(tables["t_table"]) == norm(requests["table_name"])) & (
        requests["owner"].isNull() | (norm(tables["t_owner"]) == norm(requests["owner"]))
    )
    # No broadcast hint: a catalog can list many tables, so Spark picks the join
    # by size (runtime statistics under adaptive execution) and falls back to a
    # sort-merge join on the table name when the list is large.
    matched = requests.join(tables, cond, "left")
    counted = matched.groupBy("request_id").agg(
        F.count("t_table").alias("n_owners"),
        F.first("t_owner", ignorenulls=True).alias("t_owner"),
        F.first("t_table", ignorenulls=True).alias("t_table"),
    )
    return requests.join(counted, "request_id")


CARRY_COLUMN_LISTS_SQL = """
WITH t AS (SELECT DISTINCT owner, table_name FROM tab_columns),
     m AS (SELECT r.request_id, t.owner, t.table_name, r.extend_cols, r.default_cols
           FROM amplify_requests r JOIN t ON t.table_name = r.table_name
                AND (r.owner IS NULL OR t.owner = r.owner)),
     one AS (SELECT request_id FROM m GROUP BY request_id HAVING count(*) = 1),
     c AS (SELECT m.request_id, m.owner, m.table_name, d.column_id, d.column_name,
                  NOT coalesce(list_contains(m.extend_cols, d.column_name), false)
                  AND NOT coalesce(list_contains(m.default_cols, d.column_name), false) AS carried
           FROM m JOIN one USING (request_id)
           JOIN tab_columns d ON d.owner = m.owner AND d.table_name = m.table_name)
SELECT request_id, owner, table_name,
       coalesce(array_to_string(list(column_name ORDER BY column_id) FILTER (WHERE carried), ', '), '') AS carried_cols,
       CAST(count(*) FILTER (WHERE carried) AS INTEGER) AS n_carried
FROM c GROUP BY request_id, owner, table_name
"""


def carry_column_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request whose table resolves, the columns neither regenerated nor reset, comma-joined.

    Names compare exactly as stored; NULL lists and NULL or unknown entries
    exclude nothing.
    """
    d = dictionary(spark, tables_dir)
    requests = read_table(spark, table_path(tables_dir, "amplify_requests"))
    resolved = resolve_request_tables(requests, d).where(F.col("n_owners") == 1)
    columns = d.select(
        F.col("owner").alias("t_owner"), F.col("table_name").alias("t_table"), "column_id", "column_name"
    )
    # Spark chooses broadcast or sort-merge by the measured size of the catalog.
    cols = resolved.join(columns, ["t_owner", "t_table"])
    name = F.col("column_name")
    excluded = F.coalesce(F.array_contains(F.col("extend_cols"), name), F.lit(False)) | F.coalesce(
        F.array_contains(F.col("default_cols"), name), F.lit(False)
    )
    per_column = cols.select("request_id", "t_owner", "t_table", "column_id", "column_name", (~excluded).alias("carried"))
    kept = F.array_sort(F.collect_list(F.when(F.col("carried"), F.struct("column_id", "column_name"))))
    return per_column.groupBy("request_id", "t_owner", "t_table").agg(
        F.array_join(F.transform(kept, lambda e: e["column_name"]), ", ", "").alias("carried_cols"),
        F.count_if(F.col("carried")).cast("int").alias("n_carried"),
    ).select("request_id", F.col("t_owner").alias("owner"), F.col("t_table").alias("table_name"),
             "carried_cols", "n_carried")


class DefaultsLookup:
    """Parsed defaults of the dictionary columns a run resets, fetched to the driver once.

    ``wanted`` names the (owner, table, column) triples that can be reset; only
    their dictionary rows are fetched, so what reaches the driver is bounded by
    the requests (at most one row per entry of their default-column lists), not
    by the size of the dictionary.  Column names compare case-insensitively.
    """

    def __init__(self, d: DataFrame, wanted: Iterable[tuple[str, str, str]] = ()):
        keys = sorted({(o, t, c.upper()) for o, t, c in wanted if o is not None and t is not None and c})
        self._parsed: dict[tuple[str, str, str], tuple[str, str | None]] = {}
        if not keys:
            return
        spark = d.sparkSession
        wanted_df = spark.createDataFrame(keys, "owner string, table_name string, c string")
        kind, value = parse_default(F.col("data_default"))
        rows = (
            d.select("owner", "table_name", F.upper("column_name").alias("c"), kind.alias("kind"), value.alias("value"))
            # The wanted keys came from the driver, so their number is known and small.
            .join(F.broadcast(wanted_df), ["owner", "table_name", "c"], "left_semi")
            .collect()
        )
        self._parsed = {(r["owner"], r["table_name"], r["c"]): (r["kind"], r["value"]) for r in rows}

    @classmethod
    def for_requests(cls, d: DataFrame, requests: Iterable) -> DefaultsLookup:
        """Defaults of every default-list entry of the given checked request rows."""
        wanted = [
            (r["t_owner"], r["t_table"], c)
            for r in requests
            for c in (r["default_cols"] or [])
        ]
        return cls(d, wanted)

    def _get(self, owner: str, table: str, column: str) -> tuple[str, str | None]:
        return self._parsed.get((owner, table, column.upper()), ("none", None))

    def values(
        self, data: DataFrame, owner: str, table: str, columns: Sequence[str], run_start: dt.datetime | None = None
    ) -> dict[str, Column]:
        """Initial value of each column as a literal of its type in ``data``; ``run_start`` stands for SYSDATE."""
        types = {f.name.upper(): f.dataType for f in data.schema.fields}
        start = run_start or dt.datetime.now().replace(microsecond=0)
        out = {}
        for c in columns:
            kind, value = self._get(owner, table, c)
            out[c] = default_value(kind, value, types[c.upper()], start)
        return out

    def literals(self, owner: str, table: str, columns: Sequence[str]) -> dict[str, str | None]:
        """The literal text each column resets to (None for NULL, SYSDATE or no default)."""
        out = {}
        for c in columns:
            kind, value = self._get(owner, table, c)
            out[c] = value if kind == "literal" else None
        return out


def table_defaults(
    d: DataFrame,
    data: DataFrame,
    owner: str,
    table: str,
    columns: Sequence[str],
    run_start: dt.datetime | None = None,
) -> dict[str, Column]:
    """Initial values of ``columns`` of ``owner.table`` from the dictionary, typed like ``data``.

    Names match case-insensitively.  A column the dictionary does not list, or
    lists without a default, takes NULL.  ``run_start`` stands for SYSDATE.
    """
    return DefaultsLookup(d, [(owner, table, c) for c in columns]).values(data, owner, table, columns, run_start)
