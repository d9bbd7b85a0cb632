from concurrent.futures import ThreadPoolExecutor

from tablegrow.plans.concurrent import key_reservations, reserve_keys
from tablegrow.sources.sinks import append_once
from tablegrow.sources.storage import FileSystem


def test_reservations_never_overlap(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.createDataFrame([(" 00000000010",), ("00000000007",)], "k string").write.parquet(table)
    sizes = [3, 1, 5, 2, 4, 1, 7, 2]
    with ThreadPoolExecutor(max_workers=8) as pool:
        bases = list(pool.map(lambda n: (reserve_keys(spark, table, "k", n, f"w{n}"), n), sizes))
    blocks = sorted((b + 1, b + n) for b, n in bases)
    assert blocks[0][0] == 11
    for (_, end), (start, _) in zip(blocks, blocks[1:]):
        assert start == end + 1
    assert blocks[-1][1] == 10 + sum(sizes)


def test_key_reservations_mark_committed_and_abandoned_blocks(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.createDataFrame([(5, "a"), (9, "b")], "k long, v string").write.parquet(table)
    assert key_reservations(spark, table).count() == 0

    base = reserve_keys(spark, table, "k", 2, "run.1.aaaa")
    new = spark.createDataFrame([(base + 1, "x"), (base + 2, "y")], "k long, v string")
    assert append_once(new, table, "run.1", {"request_id": 1, "bases": {"k": base}, "rows": 2})
    # A second writer that reserves and then stops before it appends.
    stopped = reserve_keys(spark, table, "k", 3, "run.2.bbbb")

    rows = sorted(tuple(r) for r in key_reservations(spark, table).collect())
    assert rows == [
        ("k", 10, 11, 2, "run.1.aaaa", "run.1", "committed"),
        ("k", 12, 14, 3, "run.2.bbbb", "run.2", "abandoned"),
    ]
    assert stopped == 11
    # A column name that a file URI would percent-encode comes back as written.
    spaced = str(tmp_path / "s")
    spark.createDataFrame([(1,)], "`key no` long").write.parquet(spaced)
    reserve_keys(spark, spaced, "key no", 4, "run.3.cccc")
    assert [tuple(r) for r in key_reservations(spark, spaced).collect()] == [
        ("key no", 2, 5, 4, "run.3.cccc", "run.3", "abandoned")
    ]
    assert list(key_reservations(spark, table).columns) == [
        "column_name", "key_start", "key_end", "n_keys", "writer", "run_id", "status"
    ]


def test_records_are_never_read_half_written(spark, tmp_path):
    fs, path = FileSystem(spark, str(tmp_path)), str(tmp_path / "record")
    with ThreadPoolExecutor(max_workers=8) as pool:
        won = list(pool.map(lambda i: fs.create_new(path, f"text {i}"), range(16)))
    assert won.count(True) == 1 and fs.read_text(path) == f"text {won.index(True)}"
    assert fs.records(str(tmp_path)) == ["record"]
