import uuid

import pytest

from tablegrow.sources.sinks import append_once, append_rows, committed_rows, committed_runs, unfinished_run
from tablegrow.sources.storage import FileSystem, materialize, release_scratch, scratch_path


def test_append_by_name_fills_missing_and_checks_types(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", 1.0)], "k long, s string, d double").write.parquet(target)
    append_rows(spark.createDataFrame([("b", 2)], "S string, k long"), target)
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [(1, "a", 1.0), (2, "b", None)]
    with pytest.raises(TypeError):
        append_rows(spark.createDataFrame([(" 00000000003",)], "k string"), target)
    with pytest.raises(ValueError):
        append_rows(spark.createDataFrame([(3, 1)], "k long, extra int"), target)


def test_self_append_twice_keeps_old_rows(spark, tmp_path):
    target = str(tmp_path / "self")
    spark.createDataFrame([(1,), (2,)], "k long").write.parquet(target)
    for _ in range(2):
        current = spark.read.parquet(target)
        top = current.agg({"k": "max"}).first()[0]
        new = spark.createDataFrame([(top + 1,)], "k long")
        append_rows(new, target)
    assert sorted(r[0] for r in spark.read.parquet(target).collect()) == [1, 2, 3, 4]


def test_append_once_skips_committed_run(spark, tmp_path):
    target = str(tmp_path / "once")
    rows = spark.createDataFrame([(i,) for i in range(5)], "k long")
    assert append_once(rows, target, "run-1") is True
    assert append_once(rows, target, "run-1") is False
    assert spark.read.parquet(target).count() == 5
    assert "run-1" in committed_runs(spark, target)


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_append_once_finishes_a_run_stopped_after_any_move(spark, tmp_path, monkeypatch, moves):
    target = str(tmp_path / "stopped")
    spark.createDataFrame([(100,)], "k long").write.parquet(target)
    rows = spark.createDataFrame([(1,), (2,), (3,)], "k long").repartitionByRange(3, "k")
    done, rename = [], FileSystem.rename

    def stopping(self, src, dst):
        if len(done) == moves:
            raise KeyboardInterrupt
        done.append(dst)
        return rename(self, src, dst)

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "rename", stopping)
        try:
            append_once(rows, target, "run-7", {"request_id": 7})
        except KeyboardInterrupt:
            assert unfinished_run(spark, target, "run-7")["request_id"] == 7
    other = spark.createDataFrame([(9,), (9,)], "k long")
    append_once(other, target, "run-7", {"request_id": 8})
    assert sorted(r[0] for r in spark.read.parquet(target).collect()) == [1, 2, 3, 100]
    assert append_once(other, target, "run-7") is False
    runs = committed_runs(spark, target)
    assert sorted(tuple(r) for r in committed_rows(spark, target, runs, other.schema).collect()) == [(7, 1), (7, 2), (7, 3)]


def test_run_ids_that_begin_alike_do_not_mix(spark, tmp_path):
    target = str(tmp_path / "alike")
    assert append_once(spark.createDataFrame([(1,)], "k long"), target, "run.1")
    assert append_once(spark.createDataFrame([(2,)], "k long"), target, "run")
    assert sorted(r[0] for r in spark.read.parquet(target).collect()) == [1, 2]


def test_catalog_defaults_apply_to_missing_columns(spark):
    name = f"defaults_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (k BIGINT, s STRING DEFAULT 'x') USING parquet")
    try:
        append_rows(spark.createDataFrame([(1,)], "k long"), name)
        assert [tuple(r) for r in spark.table(name).collect()] == [(1, "x")]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_scratch_paths_are_unique_under_checkpoint_dir(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert not FileSystem(spark, a).exists(a)


def test_release_scratch_removes_only_written_stages(spark, tmp_path):
    keep = str(tmp_path / "keep")
    spark.range(3).write.parquet(keep)
    release_scratch(spark)
    staged = materialize(spark.range(5), "probe")
    path = staged.inputFiles()[0].rsplit("/", 1)[0]
    assert release_scratch(spark) == 1
    fs = FileSystem(spark, path)
    assert not fs.exists(path)
    assert fs.exists(keep)


def test_append_to_catalog_table_by_name(spark):
    from tablegrow.sources.tables import read_table

    name = f"items_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "a")], "k long, s string").write.saveAsTable(name)
    try:
        current = read_table(spark, name)
        new = spark.createDataFrame([("b", 2)], "s string, k long")
        append_rows(new, name)
        assert sorted(tuple(r) for r in read_table(spark, name).collect()) == [(1, "a"), (2, "b")]
        assert current.count() == 2
        with pytest.raises(TypeError):
            append_rows(spark.createDataFrame([("x",)], "k string"), name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_committed_rows_tag_each_row_with_its_run(spark, tmp_path):
    target = str(tmp_path / "t")
    schema = "k long, v string"
    append_once(spark.createDataFrame([(1, "a"), (2, None)], schema).repartition(2), target, "run-7", {"request_id": 7})
    append_once(spark.createDataFrame([(3, "c")], schema), target, "run-9", {"request_id": 9})
    append_once(spark.createDataFrame([], schema), target, "run-11", {"request_id": 11})
    runs = committed_runs(spark, target)
    stored = spark.read.parquet(target).schema
    rows = sorted(tuple(r) for r in committed_rows(spark, target, runs, stored).collect())
    assert rows == [(7, 1, "a"), (7, 2, None), (9, 3, "c")]
    only = committed_runs(spark, target, run_ids=["run-9", "run-404"])
    assert list(only) == ["run-9"]
    empty = committed_rows(spark, target, {}, stored)
    assert empty.columns == ["request_id", "k", "v"] and empty.count() == 0
