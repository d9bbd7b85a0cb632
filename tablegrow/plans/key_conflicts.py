"""Finding key conflicts of amplification requests before any of them runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.functions.keys import parse_key
from tablegrow.operators.ranges import join_ranges
from tablegrow.plans.dictionary import dictionary
from tablegrow.plans.requests import STORED_DATA, checked_request_rows, requests_table
from tablegrow.sources.tables import read_table, table_path


def key_conflicts(requests: DataFrame, d: DataFrame, data: DataFrame) -> DataFrame:
    """Per accepted request with a key base and each of its key columns: the keys that are taken.

    A request claims the integers ``key_base + 1 .. key_base + n_rows``.
    ``n_stored_rows`` counts the rows of ``data`` whose value in that column is claimed;
    ``other_requests`` lists the requests that claim some of the same integers there.
    Claimed ranges are never expanded, however many rows a request asks for.
    """
    checked = checked_request_rows(requests, d, data).where("status = 'accepted' AND key_base IS NOT NULL AND n_rows > 0")
    claims = checked.select(
        "request_id",
        F.explode(F.array_distinct(F.transform("extend_cols", lambda c: F.lower(c)))).alias("column_name"),
        (F.col("key_base") + 1).alias("low"),
        (F.col("key_base") + F.col("n_rows")).alias("high"),
    )
    # Only claimed columns are read; their names are bounded by the table's schema.
    named = {r[0] for r in claims.select("column_name").distinct().collect()}
    values = [F.struct(F.lit(c.lower()).alias("column_name"), parse_key(F.col(f"`{c}`")).alias("key")) for c in data.columns if c.lower() in named]
    found = claims.select("request_id", "column_name").withColumn("n", F.lit(0).cast("long")).limit(0)
    if values:
        stored = data.select(F.inline(F.array(*values)))
        held = join_ranges(stored, "key", claims, "low", "high", ["column_name"])
        found = held.groupBy("request_id", "column_name").agg(F.count(F.lit(1)).alias("n"))
    # Two ranges overlap if one of them holds the other's first integer.
    starts = claims.select("column_name", F.col("request_id").alias("other"), F.col("low").alias("start"))
    held = join_ranges(starts, "start", claims, "low", "high", ["column_name"]).where("request_id <> other")
    both = held.select("column_name", "request_id", "other").union(held.select("column_name", "other", "request_id"))
    others = both.groupBy("request_id", "column_name").agg(F.array_sort(F.collect_set("other")).alias("others"))
    keys = ["request_id", "column_name"]
    return claims.select(*keys).join(found, keys, "left").join(others, keys, "left").select(
        *keys,
        F.coalesce("n", F.lit(0)).cast("long").alias("n_stored_rows"),
        F.coalesce("others", F.array().cast("array<long>")).alias("other_requests"),
    )


def request_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which requests with an explicit key base would repeat stored keys or each other's keys."""
    data = read_table(spark, table_path(tables_dir, STORED_DATA))
    return key_conflicts(requests_table(spark, tables_dir), dictionary(spark, tables_dir), data)
