"""Jobs over the card contract table: profiling keys before a clone, and reading its columns.

The contract table is the source and the target of every clone.  Its key
``kyk_cst_kanren_no`` is text: 11 zero-padded digits as loaded, sometimes with a
trailing blank, and the 12-character signed form that earlier clones wrote.
These jobs show what a clone would copy and which keys would collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.functions.keys import format_key, is_numeric_key, parse_key
from tablegrow.functions.text import quote_wrap
from tablegrow.operators.columns import carry_columns, reset_columns
from tablegrow.operators.cube import group_cube
from tablegrow.operators.ordering import first_rows, number_rows, source_order
from tablegrow.sources.tables import read_table, table_path

CONTRACTS = "card_contracts"
KEY = "kyk_cst_kanren_no"
# Owner and table under which the column dictionary describes the stored contract table.
CONTRACTS_OWNER = "CARDAPP"
CONTRACTS_TABLE = "CARD_CONTRACTS"
# Key base and width of the standard contract clone: new keys 20000137, 20000138, ...
CLONE_KEY_BASE = 20000136
CLONE_KEY_WIDTH = 11

CONTRACT_COLUMNS = (
    "kyk_cst_kanren_no, card_no, iko_sign, delete_sign, delete_date, insert_user_id, insert_date_time, "
    "update_user_id, update_date_time, mem_no, cst_no, mosikomi_no, kyk_kanren_cst_attr_kbn, kyk_form_kbn, "
    "kyk_sts_kbn, kyk_delete_sign, card_hakko_sign"
)
CONTRACT_ORDER = ", ".join(f"{c.strip()} NULLS LAST" for c in CONTRACT_COLUMNS.split(","))
# Integer value of a key text in DuckDB: trimmed, an optional sign and digits.
KEY_VALUE_SQL = (
    "CASE WHEN regexp_full_match(trim(kyk_cst_kanren_no), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(kyk_cst_kanren_no) AS BIGINT) END"
)


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, CONTRACTS))


def contract_order(df: DataFrame) -> list[str]:
    """Source order of a clone: the key ascending (binary, NULL last), ties by the other columns."""
    return source_order(df, KEY)


CONTRACT_KEY_PROFILE_SQL = f"""
WITH k AS (SELECT kyk_cst_kanren_no AS t, {KEY_VALUE_SQL} AS v FROM card_contracts),
     r AS (SELECT count(*) AS n FROM (SELECT v FROM k WHERE v IS NOT NULL GROUP BY v HAVING count(*) >= 2))
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE t IS NULL) AS n_null_keys,
       count(*) FILTER (WHERE t <> trim(t)) AS n_padded_keys,
       count(*) FILTER (WHERE t IS NOT NULL AND v IS NULL) AS n_non_numeric,
       max(v) AS max_key,
       count(DISTINCT v) AS n_distinct_values,
       any_value(r.n) AS n_repeated_values
FROM k, r
"""


def contract_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row describing the key: counts of NULL, padded and non-numeric keys, the maximum, repeats.

    Rows are first grouped by integer key value (pre-aggregated in every task,
    so a hot value costs nothing extra), then the groups are summed.
    """
    df = contracts(spark, tables_dir).select(KEY)
    t = F.col(KEY)
    per_value = df.groupBy(parse_key(t).alias("v")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(t.isNull()).alias("n_null"),
        F.count_if(t != F.trim(t)).alias("n_padded"),
        F.count_if(t.isNotNull() & ~is_numeric_key(t)).alias("n_non_numeric"),
    )
    v = F.col("v")
    return per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("n_null"), F.lit(0)).cast("long").alias("n_null_keys"),
        F.coalesce(F.sum("n_padded"), F.lit(0)).cast("long").alias("n_padded_keys"),
        F.coalesce(F.sum("n_non_numeric"), F.lit(0)).cast("long").alias("n_non_numeric"),
        F.max(v).alias("max_key"),
        F.count(v).alias("n_distinct_values"),
        F.count_if(v.isNotNull() & (F.col("n") >= 2)).alias("n_repeated_values"),
    )


CONTRACT_KEY_DEFECTS_SQL = f"""
WITH k AS (SELECT *, kyk_cst_kanren_no AS t, {KEY_VALUE_SQL} AS v FROM card_contracts
           WHERE kyk_cst_kanren_no IS NOT NULL),
     g AS (SELECT v, CASE WHEN v IS NULL THEN t END AS nn, list_sort(list_distinct(list(t))) AS key_texts,
                  count(*) AS n_rows, bool_or(t <> trim(t)) AS padded
           FROM k GROUP BY 1, 2),
     d AS (SELECT v, nn, count(*) AS n_distinct_rows
           FROM (SELECT DISTINCT v, CASE WHEN v IS NULL THEN t END AS nn, {CONTRACT_COLUMNS} FROM k)
           GROUP BY 1, 2)
SELECT g.v AS key_value, key_texts, n_rows, n_distinct_rows,
       CASE WHEN g.v IS NULL THEN 'non_numeric' WHEN padded THEN 'padded' ELSE 'repeated' END AS defect
FROM g JOIN d ON g.v IS NOT DISTINCT FROM d.v AND g.nn IS NOT DISTINCT FROM d.nn
WHERE g.v IS NULL OR n_rows >= 2 OR padded
"""


def contract_key_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key value that breaks uniqueness or numeric parsing, with its texts and counts.

    Numeric keys group by integer value (so ``'00020000137'`` and
    ``' 00020000137'`` meet); each non-numeric text is its own group.  Defects
    are found in the key column alone; whole rows are read and compared only for
    the keys that have one.
    """
    df = contracts(spark, tables_dir)
    t = F.col(KEY)
    v = parse_key(t)
    value, text = v.alias("key_value"), F.coalesce(F.when(v.isNull(), t), F.lit("")).alias("__tg_text")
    keyed = df.where(t.isNotNull()).select(value, text, t.alias("__tg_raw"))
    raw = F.col("__tg_raw")
    groups = keyed.groupBy("key_value", "__tg_text").agg(
        F.array_sort(F.collect_set(raw)).alias("key_texts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max((raw != F.trim(raw)).cast("int")).alias("__tg_padded"),
    )
    defect = (
        F.when(F.col("key_value").isNull(), F.lit("non_numeric"))
        .when(F.col("__tg_padded") == 1, F.lit("padded"))
        .otherwise(F.lit("repeated"))
    )
    keep = F.col("key_value").isNull() | (F.col("n_rows") >= 2) | (F.col("__tg_padded") == 1)
    found = groups.where(keep).select("key_value", "__tg_text", "key_texts", "n_rows", defect.alias("defect"))
    rows = df.where(t.isNotNull()).select(value, text, F.struct(*[F.col(c) for c in df.columns]).alias("__tg_row"))
    keys = found.select(F.col("key_value").alias("__tg_v"), F.col("__tg_text").alias("__tg_t"))
    same = F.col("key_value").eqNullSafe(F.col("__tg_v")) & (F.col("__tg_text") == F.col("__tg_t"))
    distinct = rows.join(keys, same, "left_semi").groupBy("key_value", "__tg_text").agg(
        F.count_distinct("__tg_row").alias("n_distinct_rows")
    )
    counted = distinct.select(F.col("key_value").alias("__tg_v"), F.col("__tg_text").alias("__tg_t"), "n_distinct_rows")
    return found.join(counted, same).select("key_value", "key_texts", "n_rows", "n_distinct_rows", "defect")


NUMBERED_CONTRACTS_SQL = f"""
SELECT row_number() OVER (ORDER BY {CONTRACT_ORDER}) AS rn, {CONTRACT_COLUMNS} FROM card_contracts
"""


def numbered_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract row with its gapless position in source order."""
    df = contracts(spark, tables_dir)
    return number_rows(df, contract_order(df)).select("rn", *df.columns)


def normalized_contract_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key rewritten to the 12-character signed form; raises on a non-numeric or too long key."""
    df = contracts(spark, tables_dir)
    t = F.col(KEY)
    normalized = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(is_numeric_key(t) & parse_key(t).isNull(), F.raise_error(F.concat(F.lit("key is too long: "), t)))
        .when(is_numeric_key(t), format_key(parse_key(t), CLONE_KEY_WIDTH))
        .otherwise(F.raise_error(F.concat(F.lit("key is not numeric: "), t)))
    )
    return df.select(t.alias("old_key"), *[(normalized.alias(c) if c == KEY else F.col(c)) for c in df.columns])


NORMALIZED_CONTRACT_KEYS_SQL = f"""
SELECT kyk_cst_kanren_no AS old_key,
       CASE WHEN {KEY_VALUE_SQL} IS NULL THEN NULL
            ELSE concat(CASE WHEN {KEY_VALUE_SQL} < 0 THEN '-' ELSE ' ' END,
                        lpad(CAST(abs({KEY_VALUE_SQL}) AS VARCHAR), 11, '0')) END AS kyk_cst_kanren_no,
       {CONTRACT_COLUMNS.split(", ", 1)[1]}
FROM card_contracts
"""


CONTRACT_STATUS_CUBE_SQL = """
SELECT kyk_sts_kbn, kyk_form_kbn, delete_sign,
       CAST(grouping(kyk_sts_kbn) AS INTEGER) AS g_sts,
       CAST(grouping(kyk_form_kbn) AS INTEGER) AS g_form,
       CAST(grouping(delete_sign) AS INTEGER) AS g_delete,
       count(*) AS n
FROM card_contracts GROUP BY CUBE (kyk_sts_kbn, kyk_form_kbn, delete_sign)
"""


def contract_status_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract counts over every subset of (status, form, deletion flag), values as stored."""
    df = contracts(spark, tables_dir)
    return group_cube(
        df,
        ["kyk_sts_kbn", "kyk_form_kbn", "delete_sign"],
        [F.count(F.lit(1)).alias("n")],
        flags={"kyk_sts_kbn": "g_sts", "kyk_form_kbn": "g_form", "delete_sign": "g_delete"},
    )


def contract_non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL count of every column, one row per column, from a single pass over the table."""
    df = contracts(spark, tables_dir)
    counts = df.agg(
        F.count(F.lit(1)).alias("__tg_rows"),
        *[F.count(F.col(c)).alias(f"__tg_c{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(c.lower()).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"__tg_c{i}").alias("n_non_null"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "__tg_rows").select(
        "e.column_name", "e.position", "e.n_non_null", F.col("__tg_rows").alias("n_rows")
    )


CONTRACT_NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c.strip()}' AS column_name, {i + 1} AS position, count({c.strip()}) AS n_non_null, "
    f"count(*) AS n_rows FROM card_contracts"
    for i, c in enumerate(CONTRACT_COLUMNS.split(","))
)


QUOTED_USER_IDS_SQL = """
SELECT insert_user_id,
       concat('''', coalesce(insert_user_id, ''), '''') AS quoted,
       concat('''', replace(coalesce(insert_user_id, ''), '''', ''''''), '''') AS escaped,
       count(*) AS n_rows
FROM card_contracts GROUP BY insert_user_id
"""


def quoted_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct creating user id quoted plainly and as a SQL literal, with its row count."""
    df = contracts(spark, tables_dir)
    users = df.groupBy("insert_user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return users.select(
        "insert_user_id",
        quote_wrap("insert_user_id").alias("quoted"),
        quote_wrap("insert_user_id", escape=True).alias("escaped"),
        "n_rows",
    )


FIRST_CONTRACTS_SQL = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY {CONTRACT_ORDER}) AS rn, {CONTRACT_COLUMNS}
               FROM card_contracts) WHERE rn <= 1000
"""


def first_contracts(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The first k rows in source order: what a clone of k rows would copy."""
    df = contracts(spark, tables_dir)
    return first_rows(df, contract_order(df), k, name="rn").select("rn", *df.columns)


CLONE_KEY_COLLISIONS_SQL = f"""
SELECT {KEY_VALUE_SQL} AS new_key_value, {CONTRACT_COLUMNS}
FROM card_contracts WHERE {KEY_VALUE_SQL} IN (20000137, 20000138)
"""


def clone_key_collisions(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Existing rows whose integer key equals a key the standard clone would write again."""
    df = contracts(spark, tables_dir)
    new_keys = [CLONE_KEY_BASE + j for j in range(1, n + 1)]
    v = parse_key(F.col(KEY))
    return df.select(v.alias("new_key_value"), *df.columns).where(F.col("new_key_value").isin(new_keys))


CARRIED_CONTRACT_COLUMNS_SQL = f"SELECT {CONTRACT_COLUMNS.split(', ', 1)[1].replace('delete_sign, ', '', 1)} FROM card_contracts"


def carried_contract_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns a clone copies unchanged: all but the key and the reset deletion flag."""
    return carry_columns(contracts(spark, tables_dir), ["KYK_CST_KANREN_NO"], ["DELETE_SIGN"])


def contract_deletion_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract table with its deletion columns set to their dictionary defaults."""
    from tablegrow.plans.dictionary import table_defaults

    df = contracts(spark, tables_dir)
    dictionary = read_table(spark, table_path(tables_dir, "tab_columns"))
    values = table_defaults(dictionary, df, CONTRACTS_OWNER, CONTRACTS_TABLE, ["delete_sign", "delete_date", "kyk_delete_sign"])
    return reset_columns(df, values)


CONTRACT_DELETION_RESET_SQL = f"""
SELECT {CONTRACT_COLUMNS.replace('delete_sign, delete_date', "'0' AS delete_sign, CAST(NULL AS DATE) AS delete_date").replace('kyk_delete_sign', "'0' AS kyk_delete_sign")}
FROM card_contracts
"""


CONTRACT_KEY_GAPS_SQL = f"""
WITH v AS (SELECT DISTINCT {KEY_VALUE_SQL} AS v FROM card_contracts WHERE {KEY_VALUE_SQL} IS NOT NULL),
     w AS (SELECT v, lead(v) OVER (ORDER BY v) AS nxt FROM v)
SELECT v + 1 AS gap_start, nxt - 1 AS gap_end, nxt - v - 1 AS gap_size FROM w WHERE nxt - v > 1
"""


def contract_key_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of unused integer key values between the smallest and the greatest contract key.

    An explicit key base whose block lies inside a gap collides with no
    existing key.  Distinct values are numbered across the cluster and each is
    joined to its successor by position, so no task sees more than its share.
    """
    df = contracts(spark, tables_dir)
    values = df.select(parse_key(F.col(KEY)).alias("v")).where(F.col("v").isNotNull()).distinct()
    numbered = number_rows(values, ["v"], "i")
    nxt = numbered.select((F.col("i") - 1).alias("i"), F.col("v").alias("nxt"))
    pairs = numbered.join(nxt, "i")
    return pairs.where(F.col("nxt") - F.col("v") > 1).select(
        (F.col("v") + 1).alias("gap_start"),
        (F.col("nxt") - 1).alias("gap_end"),
        (F.col("nxt") - F.col("v") - 1).alias("gap_size"),
    )
