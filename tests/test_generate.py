import pytest
from pyspark.sql import functions as F

from tablegrow.operators.generate import expand_counts, series_cube, series_iterate, series_rows


def test_series_sizes(spark):
    assert [r[0] for r in series_rows(spark, 10).collect()] == list(range(1, 11))
    it = series_iterate(spark, 10)
    assert [tuple(r) for r in it.collect()] == [(r, r + 1) for r in range(10)]
    assert it.agg(F.count("v")).first()[0] == 10
    assert series_cube(spark, 8, 1000).count() == 256
    assert series_cube(spark, 10, 1000).count() == 1000
    assert series_rows(spark, 0).count() == 0
    with pytest.raises(ValueError):
        series_rows(spark, -1)


def test_expand_counts_brute_force_with_small_chunks(spark):
    counts = [(1, 5), (2, None), (3, 0), (4, -2), (5, 23), (6, 1), (5, 3)]
    df = spark.createDataFrame(counts, "id int, n int")
    got = sorted(tuple(r) for r in expand_counts(df, F.col("n"), "r", chunk_rows=4).select("id", "n", "r").collect())
    expected = sorted((i, n, r) for i, n in counts if n and n > 0 for r in range(1, n + 1))
    assert got == expected


def test_expand_counts_from_zero(spark):
    df = spark.createDataFrame([(1, 3)], "id int, n int")
    assert [r["r"] for r in expand_counts(df, F.col("n"), "r", start=0).collect()] == [0, 1, 2]
