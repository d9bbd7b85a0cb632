"""Jobs over the amplification request queue: per-request series, list text and validation.

A request names a target table, the key columns to regenerate
(``extend_cols``), the columns to reset to their dictionary default
(``default_cols``), the number of new rows, and optionally a key base and key
width.  The series jobs give every request its own counter, whatever else the
request says; validation decides which requests a run may apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablegrow.functions.keys import format_key_dynamic, is_numeric_key
from tablegrow.functions.text import join_list
from tablegrow.operators.generate import expand_counts
from tablegrow.plans.dictionary import resolve_request_tables
from tablegrow.sources.tables import read_table, table_path

REQUESTS = "amplify_requests"
# The one dictionary table that is stored as data, and where its rows live.
STORED_OWNER = "CARDAPP"
STORED_TABLE = "CARD_CONTRACTS"
STORED_DATA = "card_contracts"
# Sizes of the classic row generators: a cube of eight constants, and a row cap of 1000.
CUBE_DIMS = 8
CUBE_CAP = 1000

# Reasons a request is rejected, in the order they are checked.
REASONS = (
    "bad_count",
    "unknown_table",
    "ambiguous_table",
    "no_data",
    "bad_column",
    "no_key",
    "conflict",
    "non_numeric_key",
    "overflow",
)


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, REQUESTS))


REQUEST_SERIES_SQL = """
SELECT request_id, r FROM amplify_requests, range(1, greatest(coalesce(n_rows, 0), 0) + 1) t(r)
"""


def request_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request, the counter 1..n_rows as rows (nothing for NULL, zero or negative)."""
    req = requests_table(spark, tables_dir).select("request_id", "n_rows")
    return expand_counts(req, F.col("n_rows"), "r").select("request_id", "r")


REQUEST_ITERATED_SERIES_SQL = """
SELECT request_id, r, r + 1 AS v FROM amplify_requests, range(0, greatest(coalesce(n_rows, 0), 0)) t(r)
"""


def request_iterated_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request, the n_rows cells of the iterated model: cell r holds r + 1."""
    req = requests_table(spark, tables_dir).select("request_id", "n_rows")
    cells = expand_counts(req, F.col("n_rows"), "r", start=0)
    return cells.select("request_id", "r", (F.col("r") + 1).alias("v"))


REQUEST_SERIES_COUNTS_SQL = """
SELECT request_id, CAST(greatest(coalesce(n_rows, 0), 0) AS BIGINT) AS n FROM amplify_requests
"""


def request_series_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request, the count of non-NULL values of its iterated series (0 when it has none)."""
    req = requests_table(spark, tables_dir).select("request_id")
    cells = request_iterated_series(spark, tables_dir)
    counted = cells.groupBy("request_id").agg(F.count("v").alias("n"))
    return req.join(counted, "request_id", "left").select(
        "request_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def _capped_series(spark: SparkSession, tables_dir: str, cap: int) -> DataFrame:
    req = requests_table(spark, tables_dir).select("request_id", "n_rows")
    # least() skips NULLs, so a NULL count must stay NULL explicitly.
    capped = F.when(F.col("n_rows").isNotNull(), F.least(F.col("n_rows"), F.lit(cap)))
    return expand_counts(req, capped, "r").select("request_id", "r")


REQUEST_CUBE_SERIES_SQL = """
SELECT request_id, r FROM amplify_requests, range(1, least(greatest(coalesce(n_rows, 0), 0), 256) + 1) t(r)
"""


def request_cube_series(spark: SparkSession, tables_dir: str, dims: int = CUBE_DIMS) -> DataFrame:
    """For every request, 1..min(2^dims, n_rows): a cube of ``dims`` constants under the request's cap."""
    return _capped_series(spark, tables_dir, 2**dims)


REQUEST_CAPPED_CUBE_SERIES_SQL = """
SELECT request_id, r FROM amplify_requests, range(1, least(greatest(coalesce(n_rows, 0), 0), 1000) + 1) t(r)
"""


def request_capped_cube_series(spark: SparkSession, tables_dir: str, dims: int = 10, cap: int = CUBE_CAP) -> DataFrame:
    """For every request, 1..min(2^dims, cap, n_rows)."""
    return _capped_series(spark, tables_dir, min(2**dims, cap))


def contract_scaled_counter(spark: SparkSession, tables_dir: str, factor: int = 1000) -> DataFrame:
    """The counter 1..factor x N, N the contract table's row count; split evenly across tasks."""
    n = read_table(spark, table_path(tables_dir, STORED_DATA)).count()
    total = factor * n
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // 8_000_000))
    return spark.range(1, total + 1, numPartitions=parts).select(F.col("id").alias("r"))


REQUEST_KEY_BLOCKS_SQL = """
WITH r AS (SELECT * FROM amplify_requests
           WHERE n_rows > 0 AND key_base IS NOT NULL
             AND (key_width IS NULL OR (length(CAST(abs(key_base + n_rows) AS VARCHAR)) <= key_width
                                        AND length(CAST(abs(key_base + 1) AS VARCHAR)) <= key_width)))
SELECT request_id, j, key_base + j AS key_value,
       CASE WHEN key_width IS NULL THEN CAST(key_base + j AS VARCHAR)
            ELSE concat(CASE WHEN key_base + j < 0 THEN '-' ELSE ' ' END,
                        lpad(CAST(abs(key_base + j) AS VARCHAR), key_width, '0')) END AS key
FROM r, range(1, n_rows + 1) t(j)
"""


def request_key_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request with a key base, its block of sequential keys base + 1 .. base + n_rows.

    Keys are formatted to the request's width (plain digits without one); a
    request whose keys do not all fit gives no rows.
    """
    req = requests_table(spark, tables_dir)
    base, n, width = F.col("key_base"), F.col("n_rows"), F.col("key_width")

    def fits(v):
        return width.isNull() | (F.length(F.abs(v).cast("string")) <= width)

    ok = req.where((n > 0) & base.isNotNull() & fits(base + n) & fits(base + 1))
    rows = expand_counts(ok.select("request_id", "key_base", "key_width", "n_rows"), n, "j")
    value = F.col("key_base") + F.col("j")
    return rows.select(
        "request_id", "j", value.alias("key_value"), format_key_dynamic(value, F.col("key_width")).alias("key")
    )


REQUEST_CUBE_ROWS_SQL = """
WITH r AS (SELECT request_id, coalesce(len(extend_cols), 0) AS k FROM amplify_requests)
SELECT request_id, t.r FROM r, range(1, CASE WHEN k >= 10 THEN 1000 ELSE least(1 << k, 1000) END + 1) t(r)
"""


def request_cube_rows(spark: SparkSession, tables_dir: str, cap: int = CUBE_CAP) -> DataFrame:
    """Per request, the numbered rows of a cube with one dimension per entry of extend_cols.

    A cube of k dimensions over one row has 2^k grouping sets, repeated sets
    kept; row r stands for the set whose rolled-up dimensions are the bits of
    r - 1.  Rows stop at ``cap``.
    """
    req = requests_table(spark, tables_dir)
    k = F.coalesce(F.size("extend_cols"), F.lit(0))
    k = F.when(F.col("extend_cols").isNull(), F.lit(0)).otherwise(k)
    bits = (cap - 1).bit_length()
    sets = F.when(k >= bits, F.lit(cap)).otherwise(F.least(F.pow(F.lit(2), k).cast("long"), F.lit(cap)))
    return expand_counts(req.select("request_id", sets.alias("__tg_sets")), F.col("__tg_sets"), "r").select(
        "request_id", "r"
    )


REQUEST_LIST_TEXT_SQL = """
SELECT request_id,
       CASE WHEN extend_cols IS NULL THEN NULL
            ELSE array_to_string(list_transform(extend_cols, lambda x: coalesce(x, '')), ', ') END AS extend_text,
       CASE WHEN default_cols IS NULL THEN NULL
            ELSE array_to_string(list_transform(default_cols, lambda x: coalesce(x, '')), ', ') END AS default_text
FROM amplify_requests
"""


def request_list_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's key and default column lists as comma-joined text, entries as written."""
    req = requests_table(spark, tables_dir)
    return req.select(
        "request_id", join_list("extend_cols").alias("extend_text"), join_list("default_cols").alias("default_text")
    )


def column_key_defects(data: DataFrame) -> DataFrame:
    """Per column of ``data``: whether it holds a non-NULL value that is not an integer key.

    One pass over the table computes every column at once; text counts as an
    integer after trimming blanks, any other non-integer type never does.
    """
    if not data.columns:
        return data.sparkSession.createDataFrame([], "cu string, bad boolean")
    aggs = []
    for f in data.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            bad = c.isNotNull() & ~is_numeric_key(c)
        elif f.dataType.typeName() in ("long", "integer", "short", "byte"):
            bad = F.lit(False)
        else:
            bad = c.isNotNull()
        aggs.append(F.count_if(bad).alias(f.name))
    row = data.agg(*aggs)
    entries = [F.struct(F.lit(f.name.upper()).alias("cu"), (F.col(f"`{f.name}`") > 0).alias("bad")) for f in data.schema.fields]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.cu", "e.bad")


def request_checks(
    requests: DataFrame, d: DataFrame, data: DataFrame, stored: tuple[str, str] = (STORED_OWNER, STORED_TABLE)
) -> DataFrame:
    """Status and first failing reason of every request, against the dictionary and the stored table.

    ``stored`` is the (owner, table) of the dictionary table whose rows ``data`` holds.
    """
    return checked_request_rows(requests, d, data, stored).select("request_id", "status", "reason")


def checked_request_rows(
    requests: DataFrame, d: DataFrame, data: DataFrame, stored: tuple[str, str] = (STORED_OWNER, STORED_TABLE)
) -> DataFrame:
    """Every request with its fields, ``status``, ``reason`` and resolved table (``t_owner``, ``t_table``)."""
    upper_list = lambda c: F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")), lambda x: F.upper(x))
    resolved = resolve_request_tables(requests, d, exact=False)

    entries = resolved.select(
        "request_id", "t_owner", "t_table",
        F.explode(F.concat(upper_list("extend_cols"), upper_list("default_cols"))).alias("cu"),
    )
    cols = d.select(F.col("owner").alias("c_owner"), F.col("table_name").alias("c_table"),
                    F.upper("column_name").alias("c_name")).distinct()
    # The catalog side is joined without a hint, so its measured size decides the strategy.
    known = entries.join(
        cols,
        (cols["c_owner"] == entries["t_owner"]) & (cols["c_table"] == entries["t_table"]) & (cols["c_name"] == entries["cu"]),
        "left",
    )
    bad_columns = known.groupBy("request_id").agg(F.count_if(F.col("c_name").isNull()).alias("n_bad"))

    keyed = resolved.select("request_id", F.explode(upper_list("extend_cols")).alias("cu"))
    # Only columns some request regenerates are profiled, so the scan reads those
    # columns and not the whole width of the table.  Their names are at most the
    # table's column names, so fetching them is bounded by the schema.
    named = {r[0] for r in keyed.select("cu").distinct().collect()}
    defects = column_key_defects(data.select(*[F.col(f"`{c}`") for c in data.columns if c.upper() in named]))
    # One row per column of the stored table: bounded by its schema, so broadcast.
    non_numeric = keyed.join(F.broadcast(defects), "cu", "left").groupBy("request_id").agg(
        F.count_if(F.coalesce(F.col("bad"), F.lit(False))).alias("n_non_numeric")
    )

    r = resolved.join(bad_columns, "request_id", "left").join(non_numeric, "request_id", "left")
    n, base, width = F.col("n_rows"), F.col("key_base"), F.col("key_width")
    ext, dflt = upper_list("extend_cols"), upper_list("default_cols")
    last = base + n
    reason = (
        F.when(n.isNull() | (n < 0), F.lit("bad_count"))
        .when(F.col("n_owners") == 0, F.lit("unknown_table"))
        .when(F.col("owner").isNull() & (F.col("n_owners") >= 2), F.lit("ambiguous_table"))
        .when((F.col("t_owner") != stored[0]) | (F.col("t_table") != stored[1]), F.lit("no_data"))
        .when(F.coalesce(F.col("n_bad"), F.lit(0)) > 0, F.lit("bad_column"))
        .when(F.coalesce(F.size(F.col("extend_cols")), F.lit(0)) <= 0, F.lit("no_key"))
        .when(F.size(F.array_intersect(ext, dflt)) > 0, F.lit("conflict"))
        .when(base.isNull() & (F.coalesce(F.col("n_non_numeric"), F.lit(0)) > 0), F.lit("non_numeric_key"))
        .when(
            base.isNotNull() & width.isNotNull() & (F.length(F.abs(last).cast("string")) > width),
            F.lit("overflow"),
        )
    )
    return r.select(
        *requests.columns,
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        "t_owner",
        "t_table",
    )


def checked_requests(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validate every request; with ``quarantine``, append the rejected ones and their reasons there."""
    from tablegrow.sources.sinks import append_rows

    requests = requests_table(spark, tables_dir)
    d = read_table(spark, table_path(tables_dir, "tab_columns"))
    data = read_table(spark, table_path(tables_dir, STORED_DATA))
    checks = request_checks(requests, d, data)
    if quarantine is not None:
        rejected = checks.where(F.col("status") == "rejected").join(requests, "request_id")
        append_rows(rejected, quarantine)
    return checks
