import datetime as dt

import pytest

from tablegrow.operators import cloning as amp
from tablegrow.operators import ordering
from tablegrow.operators.cloning import amplify, amplify_by_factor, clone_rows
from tablegrow.operators.columns import KeySpec, carry_columns, rekey, reset_columns

SCHEMA = (
    "kyk_cst_kanren_no string, card_no string, delete_sign string, delete_date date, "
    "insert_date_time timestamp_ntz, tags array<string>"
)
T = dt.datetime(2020, 1, 1, 9, 30)
# Seed rows out of key order, with one NULL key; other values differ by row.
SEED = [
    ("00020000136", "C", "0", None, T, ["c"]),
    (None, "D", "0", None, T, None),
    ("00020000134", "A", "0", None, T, ["a", None]),
    ("00020000135", "B", "1", dt.date(2020, 1, 31), T, []),
]
KEY = "kyk_cst_kanren_no"
REF = {KEY: KeySpec(20000136, 11)}


def seed(spark, rows=SEED):
    return spark.createDataFrame(rows, SCHEMA)


def ordered(df):
    return [tuple(r) for r in df.orderBy(KEY).collect()]


def test_clone_two_rows_under_the_standard_keys(spark):
    got = ordered(clone_rows(seed(spark), 2, [KEY], REF))
    assert [(r[0], r[1]) for r in got] == [(" 00020000137", "A"), (" 00020000138", "B")]
    assert got[1][2:] == ("1", dt.date(2020, 1, 31), T, [])


def test_clone_with_derived_base_and_reset(spark):
    got = ordered(clone_rows(seed(spark), 2, [KEY], {KEY: KeySpec(None, 11)}, {"DELETE_SIGN": "0"}))
    assert [(r[0], r[1], r[2]) for r in got] == [(" 00020000137", "A", "0"), (" 00020000138", "B", "0")]


def test_clone_more_than_the_table_copies_all_once(spark):
    got = ordered(clone_rows(seed(spark), 6, [KEY], REF))
    assert [r[1] for r in got] == ["A", "B", "C", "D"]
    assert [r[0] for r in got] == [" 000200001%d" % i for i in range(37, 41)]


@pytest.mark.parametrize("force_join", [False, True])
def test_amplify_cycles_through_the_source(spark, monkeypatch, force_join):
    if force_join:
        monkeypatch.setattr(amp, "MAX_COPIES_PER_ROW", 0)
    got = ordered(amplify(seed(spark), 6, [KEY], REF))
    assert [r[1] for r in got] == ["A", "B", "C", "D", "A", "B"]
    assert [r[0] for r in got] == [" 000200001%d" % i for i in range(37, 43)]
    assert got[4][5] == ["a", None]


@pytest.mark.parametrize("small", [True, False])
def test_amplify_equals_clone_when_n_fits(spark, monkeypatch, small):
    if not small:
        monkeypatch.setattr(ordering, "SMALL_TOP_K", 0)
    assert ordered(amplify(seed(spark), 3, [KEY], REF)) == ordered(clone_rows(seed(spark), 3, [KEY], REF))


def test_zero_rows_and_empty_table(spark):
    empty = seed(spark, [])
    assert amplify(seed(spark), 0, [KEY], REF).count() == 0
    assert clone_rows(empty, 2, [KEY], REF).count() == 0
    assert amplify_by_factor(empty, 3, [KEY], REF).count() == 0
    with pytest.raises(ValueError):
        amplify(empty, 6, [KEY], REF).collect()
    with pytest.raises(ValueError):
        amplify(seed(spark), -1, [KEY], REF)


def test_amplify_by_factor_brute_force(spark):
    rows = [(i % 5, f"v{i}") for i in range(37)] + [(2, "v2")] * 5
    df = spark.createDataFrame(rows, "k long, v string")
    got = amplify_by_factor(df, 3, ["k", "v"], {"k": None}).collect()
    m = len(rows)
    base = max(r[0] for r in rows)
    src = sorted(rows)
    expected = sorted((base + j, src[(j - 1) % m][1]) for j in range(1, 3 * m + 1))
    assert sorted(tuple(r) for r in got) == expected


def test_key_roles_conflict_and_unknown_names(spark):
    with pytest.raises(ValueError):
        clone_rows(seed(spark), 2, [KEY], REF, {KEY: "x"})
    with pytest.raises(ValueError):
        clone_rows(seed(spark), 2, [KEY], {"nope": 1})
    with pytest.raises(ValueError):
        carry_columns(seed(spark), [KEY], [None])


def test_non_numeric_key_raises_for_derived_base(spark):
    rows = [("A12", "x", "0", None, T, None)]
    with pytest.raises(ValueError):
        clone_rows(seed(spark, rows), 1, [KEY], {KEY: None})


def test_carry_and_reset_columns(spark):
    df = seed(spark)
    assert carry_columns(df, ["KYK_CST_KANREN_NO"], ["delete_sign", "DELETE_SIGN"]).columns == [
        "card_no", "delete_date", "insert_date_time", "tags",
    ]
    assert carry_columns(df, [], None).columns == df.columns
    reset = reset_columns(df, {"delete_date": "2021-02-03", "delete_sign": None})
    assert {(r[2], r[3]) for r in reset.collect()} == {(None, dt.date(2021, 2, 3))}
    assert reset.schema == df.schema


def test_rekey_replaces_key_in_order(spark):
    df = spark.createDataFrame([(10, 3.0), (11, 1.0), (12, None), (13, 1.0)], "k long, p double")
    got = sorted(tuple(r) for r in rekey(df, ["p", "k"], {"k": KeySpec(100)}).collect())
    assert got == [(101, 1.0), (102, 1.0), (103, 3.0), (104, None)]


def test_fan_out_positions_beyond_32_bits(spark, monkeypatch):
    # Three numbered rows standing in for the first rows of a table of m rows;
    # keep them in one task instead of spreading m-sized output over many.
    monkeypatch.setattr(amp, "ROWS_PER_TASK", 10**12)
    m = 3_000_000_000
    numbered = spark.createDataFrame([(1,), (2,), (3,)], "rn long")
    got = sorted(r[amp.J] for r in amp.fan_out(numbered, m, 3 * m, "rn").collect())
    assert got == sorted(rn + c * m for rn in (1, 2, 3) for c in range(3))


def test_only_a_small_source_is_spread_before_it_is_copied(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(amp, "ROWS_PER_TASK", 10)
    spark.range(1, 101).write.parquet(str(tmp_path / "numbered"))
    numbered = spark.read.parquet(str(tmp_path / "numbered"))
    plan = lambda: amp.fan_out(numbered, 100, 300, "id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan()
    monkeypatch.setattr(amp, "SPREAD_BYTES", 0)
    assert "Exchange" not in plan()
