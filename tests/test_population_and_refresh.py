"""Contracts with entities of their own, and copies that follow their source."""

import os
from collections import Counter

import pytest

from tablegrow.plans import refresh
from tests.conftest import rows_of

FORMS = {"card_no": r"\d{16}", "mem_no": r"\d{12}", "cst_no": r"\d{10}", "mosikomi_no": r"A\d{12}"}


def test_copies_follow_their_source(spark, tmp_path):
    target = f"{tmp_path}/copies"
    make = lambda rows: spark.createDataFrame(rows, "id long, name string, price double")
    nan = float("nan")
    refresh.store_copies(make([(1, "a", 1.0), (2, None, nan), (3, "c", None), (4, "d", 4.0)]), target, "id", 100, copies=2)
    stored = lambda: rows_of(refresh.stored_copies(spark, target, "id").select("copy", "old_key", "id", "name"))
    assert stored()[:4] == [(1, 1, 101, "a"), (1, 2, 102, None), (1, 3, 103, "c"), (1, 4, 104, "d")]

    newer = make([(2, None, nan), (3, None, None), (4, "d", 4.0), (9, None, None), (5, "e", 5.0)])
    changes = refresh.refresh_copies(newer, target, "id", 100, copies=2)
    expected = {
        ("same", 1, 2, 102), ("same", 2, 2, 106), ("changed", 1, 3, 103), ("changed", 2, 3, 107), ("same", 1, 4, 104), ("same", 2, 4, 108),
        ("added", 1, 5, 109), ("added", 1, 9, 110), ("added", 2, 5, 111), ("added", 2, 9, 112),
    }
    assert {tuple(r) for r in changes.select("change", "copy", "old_key", "id").collect()} == expected
    after = stored()
    assert [r[:3] for r in after] == sorted(r[1:] for r in expected)
    # Two copies each of one changed, one deleted and two added rows.
    written = spark.read.parquet(target).where("tg_batch = 1")
    assert Counter(r["old_key"] for r in written.collect()) == {1: 2, 3: 2, 5: 2, 9: 2}

    again = refresh.refresh_copies(newer, target, "id", 100, copies=2)
    assert {r["change"] for r in again.collect()} == {"same"} and stored() == after
    assert spark.read.parquet(target).where("tg_batch > 1").isEmpty()

    # A row that comes back is a new one; its old keys are not given again.
    back = refresh.refresh_copies(make([(1, "a", 1.0)]), target, "id", 100, copies=2)
    assert rows_of(back.select("change", "copy", "id")) == [("added", 1, 113), ("added", 2, 114)]
    assert stored() == [(1, 1, 113, "a"), (2, 1, 114, "a")]
    gone = refresh.refresh_copies(make([]), target, "id", 100, copies=2)
    assert gone.isEmpty() and stored() == []
