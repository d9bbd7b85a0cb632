import math
import random

import pytest
from pyspark.sql import functions as F

from tablegrow.operators import ordering
from tablegrow.operators.ordering import first_rows, number_rows, sort_rows, source_order, top_k


def _sort_key(row):
    # Ascending with NULL last and NaN after all numbers.
    out = []
    for v in row:
        if v is None:
            out.append((2, 0))
        elif isinstance(v, float) and math.isnan(v):
            out.append((1, 0))
        else:
            out.append((0, v))
    return out


def _odd_rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = rnd.choice([None, "x", "y", " y", "y ", "z"])
        b = rnd.choice([None, float("nan"), 1.5, -2.0, 3.25])
        rows.append((a, b, i % 7))
    # A hot group of identical rows holding a third of the table.
    rows += [("hot", 1.0, 1)] * (n // 2)
    return rows


def test_number_rows_matches_brute_force(spark):
    rows = _odd_rows()
    df = spark.createDataFrame(rows, "a string, b double, c int").repartition(5)
    got = number_rows(df, ["a", "b", "c"]).collect()
    assert sorted(r["rn"] for r in got) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=_sort_key)
    by_rn = sorted(got, key=lambda r: r["rn"])
    assert [repr(tuple(r)[:3]) for r in by_rn] == [repr(t) for t in expected]


def test_number_rows_independent_of_partitioning(spark):
    rows = [(i, f"k{i % 13}") for i in range(500)]
    a = spark.createDataFrame(rows, "i int, k string").repartition(1)
    b = spark.createDataFrame(list(reversed(rows)), "i int, k string").repartition(9)
    ra = {r["i"]: r["rn"] for r in number_rows(a, ["k", "i"]).collect()}
    rb = {r["i"]: r["rn"] for r in number_rows(b, ["k", "i"]).collect()}
    assert ra == rb


def test_number_rows_splits_hot_group_across_partitions(spark):
    df = spark.createDataFrame([(1, "same")] * 3000 + [(i, "other") for i in range(3000)], "i int, s string")
    out, total = ordering.number_rows_counted(df, ["s", "i"], "rn")
    assert total == 6000
    # Small data would be coalesced into one partition; keep the sort partitions as planned.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stage, offsets = ordering._numbered_stage(df, ["s", "i"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    biggest = max(count for _, _, count in offsets)
    assert biggest < 3000, "identical rows must not all land in one sort partition"


def test_number_rows_empty_and_name_clash(spark):
    empty = spark.createDataFrame([], "a int")
    assert number_rows(empty, ["a"]).count() == 0
    with pytest.raises(ValueError):
        number_rows(spark.createDataFrame([(1, 2)], "a int, rn int"), ["a"])


def test_number_rows_plan_has_no_single_partition_exchange(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 10)
    plan = number_rows(df, ["v", "id"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("k", [0, 1, 7, 50, 400])
def test_first_rows_small_and_large_paths_agree(spark, monkeypatch, k):
    rows = [(i % 17, None if i % 11 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, i int")
    small = first_rows(df, ["g", "i"], k).collect()
    monkeypatch.setattr(ordering, "SMALL_TOP_K", -1)
    large = first_rows(df, ["g", "i"], k).collect()
    expected = sorted(rows, key=_sort_key)[:k]
    for got in (small, large):
        assert [tuple(r)[:2] for r in sorted(got, key=lambda r: r["rn"])] == expected


def test_sort_rows_by_position_puts_nulls_last(spark):
    df = spark.createDataFrame([(None, 1), (2.0, 2), (float("nan"), 3), (-1.0, 4)], "a double, b int")
    got = [tuple(r) for r in sort_rows(df, [1, 2]).collect()]
    assert [g[1] for g in got] == [4, 2, 3, 1]


def test_top_k_keeps_columns(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    assert [tuple(r) for r in top_k(df, ["k"], 2).orderBy("k").collect()] == [(1, "a"), (2, "b")]


def test_source_order_puts_first_column_first(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, KEY int, c int")
    assert source_order(df, "key") == ["KEY", "a", "c"]
    with pytest.raises(ValueError):
        source_order(df, "nope")


@pytest.mark.parametrize("k", [5, 150, 299, 300, 1000])
@pytest.mark.parametrize("ranking", ["numbering", "top-k"])
def test_large_first_rows_with_cut_is_exact(spark, monkeypatch, k, ranking):
    if ranking == "numbering":
        monkeypatch.setattr(ordering, "SMALL_TOP_K", -1)
    else:
        monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", 0)
    monkeypatch.setattr(ordering, "CUT_SAMPLE_ROWS", 40)
    rows = [(None if i % 9 == 0 else ("hot" if i % 3 == 0 else f"s{i % 23}"), float(i % 5) if i % 7 else None, i % 4)
            for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b double, c int").repartition(3)
    got, count = ordering.first_rows_counted(df, ["a", "b", "c"], k, "rn")
    expected = sorted(rows, key=_sort_key)[:k]
    assert count == len(expected)
    assert [tuple(r)[:3] for r in sorted(got.collect(), key=lambda r: r["rn"])] == expected


def test_large_first_rows_falls_back_when_cut_is_too_tight(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_TOP_K", -1)
    monkeypatch.setattr(ordering, "_prefix_cut", lambda df, order_by, k: (F.col("i") < 3, 100))
    df = spark.createDataFrame([(i,) for i in range(100)], "i int")
    got, count = ordering.first_rows_counted(df, ["i"], 10, "rn")
    assert count == 10
    assert sorted(r["i"] for r in got.collect()) == list(range(10))


@pytest.mark.parametrize("k", [10_000, 10_001])
def test_top_k_takes_names_in_any_letter_case(spark, k):
    rows = top_k(spark.range(20_000).withColumnRenamed("id", "k"), ["K"], k)
    assert (rows.count(), rows.agg({"k": "max"}).first()[0]) == (k, k - 1)


def test_a_large_table_is_sorted_in_small_shares(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "numbers")
    spark.range(0, 50_000, 1, 4).select((F.col("id") * 7919 % 50_000).alias("k")).write.parquet(path)
    monkeypatch.setattr(ordering, "SORT_BYTES", 10_000)
    table = spark.read.parquet(path)
    numbered = number_rows(table, ["k"])
    assert len(numbered.inputFiles()) >= ordering.input_bytes(table) // 10_000 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (numbered.count(), numbered.where("rn = k + 1").count()) == (50_000, 50_000)
