"""Compare a DataFrame with a DuckDB statement over Parquet tables, ignoring row order."""

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return "None"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    return repr(v)


def same_result(df, con, sql):
    """(equal, message) for a Spark DataFrame against a DuckDB statement."""
    rel = con.sql(sql)
    if list(df.columns) != list(rel.columns):
        return False, f"columns {df.columns} != {rel.columns}"
    got = sorted(tuple(_norm(x) for x in r) for r in df.collect())
    exp = sorted(tuple(_norm(x) for x in r) for r in rel.fetchall())
    if len(got) != len(exp):
        return False, f"{len(got)} rows != {len(exp)} rows"
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    return not diff, f"first difference {diff[:1]}"
