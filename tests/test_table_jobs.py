"""Jobs that append to the tables they read, or write tables beside them, on copies of two data sets."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablegrow.operators import ordering
from tablegrow.operators.ranges import join_ranges
from tablegrow.plans import contract_repair, key_conflicts, mixtures, order_tables
from tablegrow.sources.storage import materialize
from tests.conftest import rows_of
from tests.sql_compare import duckdb_over, same_result

ORDER_TABLES = ("customer", "orders", "lineitem")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duckdb_over(folder)


@pytest.fixture
def copy(spark, source, tmp_path):
    """Copies named tables into a folder of tables that a job may append to."""

    def make(*names):
        for name in names:
            spark.read.parquet(f"{source[0]}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return make


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def check(df, con, sql):
    ok, message = same_result(df, con, sql)
    assert ok, message


def test_order_tables_grow_together(spark, source, copy):
    folder = copy(*ORDER_TABLES)
    check(order_tables.order_tables_amplified(spark, folder), source[1], order_tables.ORDER_TABLES_AMPLIFIED_SQL)
    joined = lambda c, o, l: l.join(o, l.l_orderkey == o.o_orderkey).join(c, c.c_custkey == o.o_custkey).drop(
        "c_custkey", "o_custkey", "o_orderkey", "l_orderkey"
    )
    before = Counter(rows_of(joined(*(table(spark, source[0], t) for t in ORDER_TABLES))))
    after = Counter(rows_of(joined(*(table(spark, folder, t) for t in ORDER_TABLES))))
    assert after == Counter({row: 4 * n for row, n in before.items()})


def test_subset_is_complete(spark, source, tmp_path):
    check(order_tables.linked_subset(spark, source[0], str(tmp_path)), source[1], order_tables.LINKED_SUBSET_SQL)
    lines, parts = table(spark, tmp_path, "lineitem"), table(spark, tmp_path, "part")
    dangling = lines.where("l_partkey IS NOT NULL").join(parts, lines.l_partkey == parts.p_partkey, "left_anti")
    assert dangling.isEmpty() and not lines.isEmpty()


def test_repaired_keys_are_unique_and_stay(spark, source, tmp_path):
    repaired = contract_repair.contract_keys_repaired(spark, source[0])
    check(repaired, source[1], contract_repair.CONTRACT_KEYS_REPAIRED_SQL)
    assert repaired.select("kyk_cst_kanren_no").distinct().count() == repaired.count()
    repaired.drop("old_key", "rekeyed").write.parquet(f"{tmp_path}/card_contracts.parquet")
    again = contract_repair.contract_keys_repaired(spark, str(tmp_path))
    assert again.where("rekeyed OR old_key <> kyk_cst_kanren_no").isEmpty() and again.count() == repaired.count()


def test_whole_rows_are_written_once_to_repair_keys(spark, source, monkeypatch):
    written = []
    for module in (ordering, contract_repair):
        monkeypatch.setattr(module, "materialize", lambda df, label: written.append(len(df.columns)) or materialize(df, label))
    contract_repair.contract_keys_repaired(spark, source[0])
    assert sum(n > 10 for n in written) == 1
    # The same rows when there are too many fresh keys to send them to every task.
    monkeypatch.setattr(contract_repair, "BROADCAST_KEYS", 0)
    check(contract_repair.contract_keys_repaired(spark, source[0]), source[1], contract_repair.CONTRACT_KEYS_REPAIRED_SQL)


def duckdb_over_folder(folder):
    import duckdb

    con = duckdb.connect()
    con.sql(f"CREATE VIEW card_contracts AS SELECT * FROM read_parquet('{folder}/card_contracts.parquet/*.parquet')")
    return con


def test_contracts_follow_the_wanted_shares(spark, source, copy):
    folder = copy("card_contracts")
    before = table(spark, folder, "card_contracts").count()
    check(mixtures.contracts_to_shares(spark, folder), source[1], mixtures.CONTRACTS_TO_SHARES_SQL)
    assert table(spark, folder, "card_contracts").count() == 2 * before


def test_shares_sum_to_the_total():
    assert mixtures.shares_of(7, {"a": 40, "b": 30, "c": 20, "d": 10}) == {"a": 3, "b": 2, "c": 1, "d": 1}
    for total in range(60):
        assert sum(mixtures.shares_of(total, mixtures.STATUS_PERCENT).values()) == total


def test_orders_are_drawn_by_value(spark, source, copy):
    folder = copy("orders")
    orders = table(spark, source[0], "orders")
    new = mixtures.orders_cloned_by_value(spark, folder)
    drawn = {r["old_key"] for r in new.collect()}
    prices = {r[0]: r[1] for r in orders.where("o_totalprice > 0 AND o_totalprice < double('inf')").select("o_orderkey", "o_totalprice").collect()}
    n = len(prices) // 10
    assert len(drawn) == n == new.count() and drawn <= set(prices)
    assert drawn == {r["old_key"] for r in mixtures.sample_by_weight(orders.repartition(7), "o_totalprice", n, F.col("o_orderkey"), "__tg_rn")
                     .select(F.col("o_orderkey").alias("old_key")).collect()}
    factor = mixtures.inclusion_factor(orders.where(F.col("o_orderkey").isin(*prices)) if len(prices) < 2000 else orders.where("o_totalprice > 0 AND o_totalprice < double('inf')"), "o_totalprice", n)
    assert abs(sum(min(1, factor * p) for p in prices.values()) - n) < 1e-6 * n
    ranked = sorted(prices, key=prices.get)
    for k in range(5):
        group = ranked[k * len(ranked) // 5 : (k + 1) * len(ranked) // 5]
        expected = sum(min(1, factor * prices[o]) for o in group)
        assert abs(len(drawn.intersection(group)) - expected) <= 0.1 * expected + 5 * expected**0.5 + 1


def test_event_history_goes_on(spark, source, copy):
    folder = copy("events")
    new = mixtures.event_history_extended(spark, folder)
    check(new, source[1], mixtures.EVENT_HISTORY_SQL)
    assert table(spark, folder, "events").count() == 4 * table(spark, source[0], "events").count()


def test_ranges_hold_the_same_integers_as_by_comparison(spark):
    draw = random.Random(5)
    ends = [0, 1, 255, 256, 257, 65535, 65536, -1, -256, 10**9, 2**40]
    points = [*ends, *(draw.randint(-(10**6), 10**6) for _ in range(80)), None]
    ranges = []
    for k in range(60):
        low = draw.choice([*ends, draw.randint(-(10**6), 10**6)])
        ranges.append((k, low, low + draw.choice([-1, 0, 1, 255, 256, 70_000, 10**12])))
    got = join_ranges(
        spark.createDataFrame([(p,) for p in points], "v long"), "v", spark.createDataFrame(ranges, "k int, low long, high long"), "low", "high"
    )
    expected = [(k, p) for k, low, high in ranges for p in points if p is not None and low <= p <= high]
    assert sorted(tuple(r) for r in got.select("k", "v").collect()) == sorted(expected)


def test_key_conflicts_equal_a_comparison_of_all_pairs(spark):
    # Requests, dictionary and contracts are made up for the test.
    t = dt.datetime(2024, 1, 1)
    claims = {1: (0, 10), 2: (10, 5), 3: (9, 1), 4: (10**9, 10**9), 5: (None, 3), 6: (2 * 10**9 - 1, 7), 7: (3, 0), 8: (4, 2)}
    requests = spark.createDataFrame(
        [(k, "O", "T", ["ID", "id"] if k < 8 else ["other"], None, n, base, None, "u", t) for k, (base, n) in claims.items()],
        "request_id long, owner string, table_name string, extend_cols array<string>, default_cols array<string>, n_rows long, "
        "key_base long, key_width int, requested_by string, requested_at timestamp_ntz",
    )
    d = spark.createDataFrame([("CARDAPP", "CARD_CONTRACTS", c) for c in ("ID", "OTHER")], "owner string, table_name string, column_name string")
    requests = requests.withColumns({"owner": F.lit("CARDAPP"), "table_name": F.lit("CARD_CONTRACTS")})
    keys = ["1", " 0005", "5 ", "11", "x", None, "1500000000", "2000000003"]
    data = spark.createDataFrame([(k, 5) for k in keys], "id string, other long")
    got = {(r[0], r[1]): (r[2], r[3]) for r in key_conflicts.key_conflicts(requests, d, data).collect()}
    assert got == {
        (1, "id"): (3, [3]), (2, "id"): (1, []), (3, "id"): (0, [1]), (4, "id"): (1, [6]), (6, "id"): (1, [4]), (8, "other"): (8, []),
    }
