import datetime as dt

from tablegrow.plans.request_run import run_requests
from tablegrow.sources.sinks import committed_runs
from tablegrow.streaming import rekey_stream, serve_requests, served_rows
from tablegrow.streaming.rekey_stream import issue_ordinals
from tests.test_request_run import DATA_SCHEMA, DICT, DICT_SCHEMA, REQ_SCHEMA, T, _req


def _append_file(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_rekey_stream_continues_keys_after_restart(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    schema = "k string, v int"
    _append_file(spark, [("a", 1), ("a", 1), (None, 2)], source, schema)
    _append_file(spark, [("b", 3)], source, schema)
    rekey_stream(spark, source, sink, ckpt, key="k", base=100, width=4).awaitTermination()
    first = {r["new_key"] for r in spark.read.parquet(sink).collect()}
    assert first == {" 0101", " 0102", " 0103", " 0104"}

    # More files arrive; a new query on the same checkpoint picks up where the last one stopped.
    _append_file(spark, [("c", 4), ("d", 5)], source, schema)
    rekey_stream(spark, source, sink, ckpt, key="k", base=100, width=4).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    assert sorted(r["new_key"] for r in rows) == [" 01%02d" % i for i in range(1, 7)]
    late = {r["old_key"]: r["new_key"] for r in rows if r["old_key"] in ("c", "d")}
    assert set(late.values()) == {" 0105", " 0106"}
    assert rows[0].asDict().keys() == {"new_key", "old_key", "v"}


def _tables(spark, tmp_path, name):
    table = str(tmp_path / name)
    rows = [("001", "a", "1", T), ("003", "b", "1", T), (" 002", "c", None, T), (None, "d", "1", T)]
    spark.createDataFrame(rows, DATA_SCHEMA).write.parquet(table)
    return table


QUEUE = [
    _req(1, 2, day=1),
    _req(2, 3, dflt=("flag",), day=2),
    _req(3, 1, ext=(), day=3),
    _req(4, 5, day=4),
]


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_stream_serves_each_request_once_like_a_batch_run(spark, tmp_path):
    d = spark.createDataFrame(DICT, DICT_SCHEMA)
    batch_table = _tables(spark, tmp_path, "batch")
    batch, _ = run_requests(spark, batch_table, spark.createDataFrame(QUEUE, REQ_SCHEMA), d,
                            order_first="k", stored=("APP", "ITEMS"))

    d_path = str(tmp_path / "dict")
    d.write.parquet(d_path)
    table, source = _tables(spark, tmp_path, "served"), str(tmp_path / "requests")
    for chunk in (QUEUE[:2], QUEUE[2:], QUEUE[:1]):  # the first request is delivered twice
        _append_file(spark, chunk, source, REQ_SCHEMA)
    query = serve_requests(spark, source, table, d_path, str(tmp_path / "ckpt"), str(tmp_path / "quarantine"),
                           order_first="k", stored=("APP", "ITEMS"), max_files_per_trigger=1)
    query.awaitTermination()
    assert _rows(served_rows(spark, table)) == _rows(batch)
    assert spark.read.parquet(table).count() == 4 + 2 + 3 + 5
    assert [r["reason"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == ["no_key"]


def test_request_run_resumed_after_a_stop_equals_an_uninterrupted_run(spark, tmp_path):
    d = spark.createDataFrame(DICT, DICT_SCHEMA)
    queue = spark.createDataFrame(QUEUE, REQ_SCHEMA)
    whole = _tables(spark, tmp_path, "whole")
    expected, expected_log = run_requests(spark, whole, queue, d, order_first="k", stored=("APP", "ITEMS"))

    resumed = _tables(spark, tmp_path, "resumed")
    # The first attempt stops after two requests: only they had been applied.
    run_requests(spark, resumed, spark.createDataFrame(QUEUE[:2], REQ_SCHEMA), d, order_first="k",
                 stored=("APP", "ITEMS"))
    got, log = run_requests(spark, resumed, queue, d, order_first="k", stored=("APP", "ITEMS"))
    assert _rows(got) == _rows(expected)
    assert sorted(tuple(r) for r in log.collect()) == sorted(tuple(r) for r in expected_log.collect())
    assert spark.read.parquet(resumed).count() == spark.read.parquet(whole).count()


def test_two_streams_into_one_sink_lose_and_repeat_nothing(spark, tmp_path):
    source, sink = str(tmp_path / "src"), str(tmp_path / "sink")
    _append_file(spark, [("a", 1), ("b", 2)], source, "k string, v int")
    for name in ("one", "two"):
        rekey_stream(spark, source, sink, str(tmp_path / name), key="k", base=0, width=3).awaitTermination()
    assert sorted(r["new_key"] for r in spark.read.parquet(sink).collect()) == [" 001", " 002", " 003", " 004"]


def test_a_run_gets_the_ordinals_it_was_issued_again(spark, tmp_path):
    sink = str(tmp_path / "sink")
    assert issue_ordinals(spark, sink, 3, "a-0") == 0
    assert issue_ordinals(spark, sink, 2, "b-0") == 3
    assert issue_ordinals(spark, sink, 3, "a-0") == 0
    assert issue_ordinals(spark, sink, 1, "a-1") == 5


def test_rekey_stream_takes_a_backlog_of_files_in_one_batch(spark, tmp_path):
    source, sink = str(tmp_path / "src"), str(tmp_path / "sink")
    for i in range(4):
        _append_file(spark, [(str(i), i)], source, "k string, v int")
    rekey_stream(spark, source, sink, str(tmp_path / "ckpt"), key="k", base=0, width=3).awaitTermination()
    assert sorted(r["new_key"] for r in spark.read.parquet(sink).collect()) == [" 001", " 002", " 003", " 004"]
    assert len(committed_runs(spark, sink)) == 1
