import datetime as dt

import pytest
from pyspark.sql import functions as F
from tablegrow.plans.request_run import run_requests
from tablegrow.plans.requests import request_checks
from tablegrow.sources.storage import FileSystem, materialize

T = dt.datetime(2026, 3, 1)
DATA_SCHEMA = "k string, code string, flag string, stamp timestamp_ntz"
# Made-up dictionary and data for the test: one stored table and one listed without data.
DICT = [
    ("APP", "ITEMS", "K", 1, "CHAR", 12, "N", None),
    ("APP", "ITEMS", "CODE", 2, "CHAR", 3, "Y", None),
    ("APP", "ITEMS", "FLAG", 3, "CHAR", 1, "Y", "'0' "),
    ("APP", "ITEMS", "STAMP", 4, "DATE", 7, "Y", "SYSDATE"),
    ("BK", "ITEMS", "K", 1, "CHAR", 12, "N", None),
    ("APP", "OTHER", "ID", 1, "CHAR", 12, "N", None),
]
DICT_SCHEMA = (
    "owner string, table_name string, column_name string, column_id int, data_type string, "
    "data_length int, nullable string, data_default string"
)
REQ_SCHEMA = (
    "request_id long, owner string, table_name string, extend_cols array<string>, default_cols array<string>, "
    "n_rows long, key_base long, key_width int, requested_by string, requested_at timestamp_ntz"
)


def _req(rid, n, base=None, width=3, ext=("K",), dflt=(), owner="APP", table="ITEMS", day=1):
    return (rid, owner, table, None if ext is None else list(ext), None if dflt is None else list(dflt), n, base,
            width, "U", dt.datetime(2026, 3, day))


def _setup(spark, tmp_path):
    table = str(tmp_path / "items")
    rows = [("001", "a", "1", T), ("003", "b", "1", T), (" 002", "c", None, T), (None, "d", "1", T)]
    spark.createDataFrame(rows, DATA_SCHEMA).write.parquet(table)
    d = spark.createDataFrame(DICT, DICT_SCHEMA)
    reqs = spark.createDataFrame(
        [
            _req(1, 2, day=1),                                   # derived base 3: keys 004, 005
            _req(2, 3, base=None, dflt=("flag", "STAMP"), day=2),  # sees request 1: keys 006..008
            _req(3, None, day=3),                                # bad_count
            _req(4, 1, owner=None, day=4),                       # ambiguous_table
            _req(5, 1, table="OTHER", ext=("ID",), day=5),       # no_data
            _req(6, 1, ext=("K", None), day=6),                  # bad_column
            _req(7, 1, ext=(), day=7),                           # no_key
            _req(8, 1, dflt=("k",), day=8),                      # conflict
            _req(9, 1, ext=("CODE",), day=9),                    # non_numeric_key
            _req(10, 5, base=997, day=10),                       # overflow (1002 needs 4 digits)
            _req(11, 994, day=11),                               # overflows at its turn: 8 + 994 = 1002
            _req(12, 0, day=12),                                 # accepted, adds nothing
            _req(13, 1, table="NOPE", day=13),                   # unknown_table
        ],
        REQ_SCHEMA,
    )
    return table, d, reqs


def test_checks_give_first_failing_reason(spark, tmp_path):
    table, d, reqs = _setup(spark, tmp_path)
    checks = request_checks(reqs, d, spark.read.parquet(table), stored=("APP", "ITEMS"))
    got = {r[0]: (r[1], r[2]) for r in checks.collect()}
    assert got == {
        1: ("accepted", None), 2: ("accepted", None), 3: ("rejected", "bad_count"),
        4: ("rejected", "ambiguous_table"), 5: ("rejected", "no_data"), 6: ("rejected", "bad_column"),
        7: ("rejected", "no_key"), 8: ("rejected", "conflict"), 9: ("rejected", "non_numeric_key"),
        10: ("rejected", "overflow"), 11: ("accepted", None), 12: ("accepted", None),
        13: ("rejected", "unknown_table"),
    }


def _run(spark, table, d, reqs):
    return run_requests(spark, table, reqs, d, run_name="t", order_first="k", stored=("APP", "ITEMS"))


def test_requests_apply_in_order_and_once(spark, tmp_path):
    table, d, reqs = _setup(spark, tmp_path)
    new, log = _run(spark, table, d, reqs)
    rows = sorted((r["request_id"], r["k"], r["code"], r["flag"]) for r in new.collect())
    # Source order: ' 002' (blank first), '001', '003', NULL last.  Request 2 sees the
    # rows of request 1, whose keys ' 004' and ' 005' also sort before the digits.
    assert rows == [
        (1, " 004", "c", None), (1, " 005", "a", "1"),
        (2, " 006", "c", "0"), (2, " 007", "c", "0"), (2, " 008", "a", "0"),
    ]
    stamps = {r["stamp"] for r in new.where(F.col("request_id") == 2).collect()}
    assert len(stamps) == 1 and stamps != {T}
    entries = {r["request_id"]: tuple(r)[1:] for r in log.collect()}
    assert entries[1] == ("accepted", None, 2, 3, " 004", " 005")
    assert entries[2] == ("accepted", None, 3, 5, " 006", " 008")
    assert entries[11] == ("rejected", "overflow", 0, None, None, None)
    assert entries[12] == ("accepted", None, 0, 8, None, None)
    assert spark.read.parquet(table).count() == 9

    # A rerun finds every request committed: nothing is appended twice, the log is the same.
    again, log2 = _run(spark, table, d, reqs)
    assert spark.read.parquet(table).count() == 9
    assert sorted(tuple(r) for r in log2.collect()) == sorted(tuple(r) for r in log.collect())
    assert sorted(r["k"] for r in again.collect()) == [r[1] for r in rows]


def test_a_request_stopped_between_file_moves_keeps_its_keys(spark, tmp_path, monkeypatch):
    table, d, reqs = _setup(spark, tmp_path)
    reqs = reqs.where("request_id IN (1, 2, 3)")
    whole, log = run_requests(spark, table, reqs, d, quarantine=str(tmp_path / "q1"), stored=("APP", "ITEMS"))
    expected = sorted((r["request_id"], r["k"]) for r in whole.collect())
    lines = sorted(tuple(r) for r in log.collect())
    for moves in range(2):
        folder = tmp_path / f"stop{moves}"
        folder.mkdir()
        table, d, _ = _setup(spark, folder)
        done, rename = [], FileSystem.rename

        def stopping(self, src, dst):
            if len(done) == moves:
                raise KeyboardInterrupt
            done.append(dst)
            return rename(self, src, dst)

        with monkeypatch.context() as patch:
            patch.setattr(FileSystem, "rename", stopping)
            try:
                run_requests(spark, table, reqs, d, quarantine=str(folder / "q"), stored=("APP", "ITEMS"))
            except KeyboardInterrupt:
                pass
        for _ in range(2):
            rows, log = run_requests(spark, table, reqs, d, quarantine=str(folder / "q"), stored=("APP", "ITEMS"))
            assert sorted((r["request_id"], r["k"]) for r in rows.collect()) == expected
            assert sorted(tuple(r) for r in log.collect()) == lines
        assert [r["request_id"] for r in spark.read.parquet(str(folder / "q")).collect()] == [3]


def test_requests_that_cannot_be_written_do_not_stop_the_queue(spark, tmp_path):
    table, d, _ = _setup(spark, tmp_path)
    reqs = spark.createDataFrame(
        [_req(1, 10, base=-1005, day=1), _req(2, 1, base=5, ext=("STAMP",), day=2), _req(3, 1, day=3)], REQ_SCHEMA
    )
    rows, log = run_requests(spark, table, reqs, d, stored=("APP", "ITEMS"))
    assert [(r["request_id"], r["k"]) for r in rows.collect()] == [(3, " 004")]
    assert {r["request_id"]: r["status"] for r in log.collect()} == {1: "rejected", 2: "rejected", 3: "accepted"}


def test_later_requests_copy_what_earlier_ones_added(spark, tmp_path):
    _, d, _ = _setup(spark, tmp_path)
    table, quarantine = str(tmp_path / "many"), str(tmp_path / "quarantine")
    rows = [(f"{k:03d}", f"c{k}", None, T) for k in range(10, 40)]
    spark.createDataFrame(rows, DATA_SCHEMA).repartition(3).write.parquet(table)
    counts = {1: 4, 2: 7, 3: 1, 4: 7, 5: 5}
    bad = [_req(8, None, day=8), _req(9, 1, ext=(), day=9)]
    reqs = spark.createDataFrame([*(_req(rid, n, day=rid) for rid, n in counts.items()), *bad], REQ_SCHEMA)
    run = lambda: run_requests(spark, table, reqs, d, quarantine=quarantine, order_first="k", stored=("APP", "ITEMS"))
    new, _ = run()
    held, expected, greatest = [r[:2] for r in rows], [], 39
    for rid, n in counts.items():
        copied = [(f" {greatest + j:03d}", code) for j, (_, code) in enumerate(sorted(held)[:n], 1)]
        expected += [(rid, *row) for row in copied]
        held, greatest = held + copied, greatest + n
    assert sorted(tuple(r) for r in new.select("request_id", "k", "code").collect()) == sorted(expected)

    run()
    assert spark.read.parquet(table).count() == len(held)
    stored = spark.read.parquet(quarantine)
    assert sorted((r["request_id"], r["reason"]) for r in stored.collect()) == [(8, "bad_count"), (9, "no_key")]
    assert len(stored.inputFiles()) == 1


def _grown(rows, rounds, text):
    """The grown table by definition: every round copies the sorted table under the next keys."""
    base, rows = max((int(k) for k, _ in rows if k is not None), default=0), list(rows)
    for _ in range(rounds):
        rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        rows += [(f" {base + j:011d}" if text else base + j, v) for j, (_, v) in enumerate(rows, start=1)]
        base += len(rows) // 2
    return sorted(rows, key=repr)
