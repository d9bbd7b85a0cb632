import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablegrow.functions import (
    format_key,
    is_numeric_key,
    join_list,
    parse_default,
    parse_key,
    quote_wrap,
    register_sql_functions,
)
from tablegrow.functions.keys import format_key_dynamic, key_text


def one(spark, expr, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_format_key_sign_slot_and_padding(spark):
    got = one(spark, format_key("v", 11), "v long", [20000137, 0, -5, 99999999999, None])
    assert got == [" 00020000137", " 00000000000", "-00000000005", " 99999999999", None]


def test_format_key_overflow_raises(spark):
    df = spark.createDataFrame([(100000000000,)], "v long")
    with pytest.raises(PySparkException):
        df.select(format_key("v", 11)).collect()


def test_format_key_overflow_can_give_null(spark):
    got = one(spark, format_key("v", 3, on_overflow="null"), "v long", [999, 1000, -1000])
    assert got == [" 999", None, None]


def test_format_key_without_width_is_plain_text(spark):
    assert one(spark, format_key("v", None), "v long", [7, -7]) == ["7", "-7"]


def test_format_key_dynamic_width(spark):
    df = spark.createDataFrame([(5, 3), (5, None), (1234, 3)], "v long, w int")
    got = [r[0] for r in df.select(format_key_dynamic("v", "w")).collect()]
    assert got == [" 005", "5", None]


def test_key_text_matches_column_format(spark):
    values = [20000137, 0, -5, 99999999999]
    assert [key_text(v, 11) for v in values] == one(spark, format_key("v", 11), "v long", values)
    assert key_text(12, None) == "12"


def test_parse_key_trims_blanks_and_rejects_text(spark):
    values = [" 00020000137", "00012345678 ", "-5", "+7", "A12", "", None, "1 2"]
    assert one(spark, parse_key("t"), "t string", values) == [20000137, 12345678, -5, 7, None, None, None, None]
    assert one(spark, is_numeric_key("t"), "t string", values) == [True, True, True, True, False, False, None, False]


def test_join_list_null_handling(spark):
    df = spark.createDataFrame(
        [(["A", "B"],), (["A", None, "B"],), ([None, "A"],), ([],), ([None],), ([" ", "A"],), (None,)],
        "a array<string>",
    )
    got = [r[0] for r in df.select(join_list("a")).collect()]
    assert got == ["A, B", "A, , B", ", A", "", "", " , A", None]


def test_quote_wrap_plain_and_escaped(spark):
    values = ["abc", "O'B", None, "", "x" * 499]
    plain = one(spark, quote_wrap("v"), "v string", values)
    escaped = one(spark, quote_wrap("v", escape=True), "v string", values)
    assert plain[:4] == ["'abc'", "'O'B'", "''", "''"]
    assert len(plain[4]) == 501
    assert escaped[1] == "'O''B'"


def test_parse_default_kinds(spark):
    texts = ["'0'", "'0' ", "NULL", "null", "SYSDATE", "sysdate ", None, "  ", "'it''s'", "SEQ.NEXTVAL", "'"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kind, value = parse_default(F.col("t"))
    got = [tuple(r) for r in df.select(kind, value).collect()]
    assert got == [
        ("literal", "0"),
        ("literal", "0"),
        ("null", None),
        ("null", None),
        ("sysdate", None),
        ("sysdate", None),
        ("none", None),
        ("none", None),
        ("literal", "it's"),
        ("expression", "SEQ.NEXTVAL"),
        ("expression", "'"),
    ]


def test_sql_functions_are_inlined(spark):
    register_sql_functions(spark)
    df = spark.sql(
        "SELECT quote_wrap(join_list(array('B1', NULL))) AS a, quote_wrap(NULL) AS b, quote_literal(\"O'B\") AS c"
    )
    assert tuple(df.first()) == ("'B1, '", "''", "'O''B'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_defaults_lookup_fetches_only_wanted_columns(spark):
    from tablegrow.plans.dictionary import DefaultsLookup

    d = spark.createDataFrame(
        [
            ("APP", "T", "STATUS", "'0'"),
            ("APP", "T", "NOTE", "NULL"),
            ("APP", "T", "OTHER", "'x'"),
            ("APP", "U", "STATUS", "'9'"),
        ],
        "owner string, table_name string, column_name string, data_default string",
    )
    rows = [
        {"t_owner": "APP", "t_table": "T", "default_cols": ["status", None, "missing"]},
        {"t_owner": "APP", "t_table": "U", "default_cols": None},
    ]
    lookup = DefaultsLookup.for_requests(d, rows)
    # Only the one listed column that the dictionary knows is fetched, matched case-insensitively.
    assert lookup._parsed == {("APP", "T", "STATUS"): ("literal", "0")}
    assert lookup.literals("APP", "T", ["Status", "missing"]) == {"Status": "0", "missing": None}
    assert DefaultsLookup(d)._parsed == {}
