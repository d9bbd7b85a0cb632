"""Cleaning up the contract table: taking out earlier clones, and making its key unique."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.functions.keys import format_key, key_fits, parse_key
from tablegrow.operators.joining import spread_left_join
from tablegrow.operators.ordering import number_rows_counted
from tablegrow.plans.contracts import CLONE_KEY_WIDTH, CONTRACT_COLUMNS, CONTRACT_ORDER, KEY, KEY_VALUE_SQL, contract_order, contracts
from tablegrow.sources.sinks import append_rows
from tablegrow.sources.storage import materialize

#: The text of a key that a clone run generated: a sign slot and 11 digits.
GENERATED_KEY = r"\A[ -][0-9]{11}\z"
#: Up to this many fresh keys are sent to every task.
BROADCAST_KEYS = 2_000_000
OTHER_COLUMNS = CONTRACT_COLUMNS.split(", ", 1)[1]

CONTRACTS_WITHOUT_CLONES_SQL = f"""
WITH c AS (SELECT *, coalesce(regexp_full_match(kyk_cst_kanren_no, '[ -][0-9]{{11}}'), false) AS generated FROM card_contracts)
SELECT {CONTRACT_COLUMNS} FROM c
WHERE NOT generated OR NOT EXISTS (
    SELECT 1 FROM c s WHERE NOT s.generated AND {" AND ".join(f"s.{n} IS NOT DISTINCT FROM c.{n}" for n in OTHER_COLUMNS.split(", "))})
"""


def contracts_without_clones(spark: SparkSession, tables_dir: str, removed: str | None = None) -> DataFrame:
    """The contract table without the copies that earlier clone runs stored under generated keys.

    A copy is a row with a generated key that equals, in all other columns, a row
    without one (NULL equals NULL).  The copies are appended to the table ``removed``, if
    given.  A generated row whose source is gone or has changed stays; so do all rows
    without a generated key.  A second run removes nothing more.
    """
    rows = contracts(spark, tables_dir)
    others = [c for c in rows.columns if c != KEY]
    marked = rows.withColumn("__tg_generated", F.coalesce(F.col(KEY).rlike(GENERATED_KEY), F.lit(False)))
    generated, loaded = marked.where("__tg_generated"), marked.where("NOT __tg_generated")
    # Only rows with the hash of a generated row can be its source; the join compares all columns.
    likeness = F.xxhash64(*others).alias("__tg_hash")
    hashes = materialize(generated.select(likeness).distinct(), "hashes")
    like = loaded.select(*others, likeness).join(hashes, "__tg_hash", "left_semi")
    sources = like.select(*others).distinct().withColumn("__tg_source", F.lit(True))
    found = materialize(spread_left_join(generated, sources, others, parts=4, null_safe=True), "generated")
    if removed is not None:
        append_rows(found.where("__tg_source").select(*rows.columns), removed)
    return loaded.select(*rows.columns).union(found.where("__tg_source IS NULL").select(*rows.columns))


CONTRACT_KEYS_REPAIRED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM card_contracts),
     v AS (SELECT *, {KEY_VALUE_SQL} AS value, row_number() OVER (ORDER BY {CONTRACT_ORDER}) AS rn FROM d),
     u AS (SELECT * REPLACE (CASE WHEN abs(value) < 100000000000 THEN value END AS value) FROM v),
     f AS (SELECT *, value IS NOT NULL AND row_number() OVER (PARTITION BY value ORDER BY rn) = 1 AS first FROM u),
     k AS (SELECT *, CASE WHEN first THEN value
                          ELSE (SELECT coalesce(max(value), 0) FROM u) + row_number() OVER (PARTITION BY first ORDER BY rn) END AS key FROM f)
SELECT kyk_cst_kanren_no AS old_key, NOT first AS rekeyed,
       concat(CASE WHEN key < 0 THEN '-' ELSE ' ' END, lpad(CAST(abs(key) AS VARCHAR), 11, '0')) AS kyk_cst_kanren_no,
       {OTHER_COLUMNS}
FROM k
"""


def contract_keys_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract table with every row once and a unique key in each.

    Of the rows that share a key value, the first in source order keeps it; all others,
    and those whose key is missing or unusable, get keys above the greatest one, in source
    order.  ``old_key`` is the key as stored; ``rekeyed`` marks fresh keys.  A second run
    changes no key.
    """
    rows = contracts(spark, tables_dir)
    value = parse_key(KEY)
    usable = rows.distinct().withColumn("__tg_value", F.when(key_fits(value, CLONE_KEY_WIDTH), value))
    numbered, _ = number_rows_counted(usable, contract_order(rows), "__tg_rn")
    # One row per key value, found by its number: a value that very many rows share is no hot key in this join.
    keepers = numbered.where("__tg_value IS NOT NULL").groupBy("__tg_value").agg(F.min("__tg_rn").alias("__tg_rn")).select("__tg_rn")
    others = numbered.select("__tg_rn").join(keepers, "__tg_rn", "left_anti")
    fresh, n = number_rows_counted(others, ["__tg_rn"], "__tg_i")
    base = numbered.agg(F.max("__tg_value")).first()[0] or 0
    # Two integers for each row that needs a key: while they are few, the whole rows stay where they are.
    both = numbered.join(F.broadcast(fresh) if n <= BROADCAST_KEYS else fresh, "__tg_rn", "left")
    both = both.withColumn("__tg_key", F.coalesce(F.lit(base) + F.col("__tg_i"), F.col("__tg_value")))
    return both.select(
        F.col(KEY).alias("old_key"),
        F.col("__tg_i").isNotNull().alias("rekeyed"),
        format_key("__tg_key", CLONE_KEY_WIDTH).alias(KEY),
        *[F.col(f"`{c}`") for c in rows.columns if c != KEY],
    )
