"""One operator at a time over the order, customer, part, lineitem and embeddings tables.

Each job shows one operator on a familiar table and is paired with the SQL that
states its result; the tests compare the two.  The SQL constants use DuckDB's
dialect over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.functions.keys import format_key
from tablegrow.functions.sql import register_sql_functions
from tablegrow.functions.text import join_list, quote_wrap
from tablegrow.operators.cloning import amplify, amplify_by_factor
from tablegrow.operators.columns import KeySpec, carry_columns, rekey, reset_columns
from tablegrow.operators.cube import group_cube
from tablegrow.operators.ordering import first_rows, limit_rows, number_rows, sort_rows, top_k
from tablegrow.sources.tables import read_table, table_path, table_scan

# Key base and width of the standard contract clone: new keys 20000137, 20000138, ...
CLONE_KEY_BASE = 20000136
CLONE_KEY_WIDTH = 11

ORDER_COLUMNS = "o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority"
LINEITEM_ORDER = (
    "l_orderkey NULLS LAST, l_partkey NULLS LAST, l_suppkey NULLS LAST, l_linenumber NULLS LAST, "
    "l_quantity NULLS LAST, l_extendedprice NULLS LAST, l_discount NULLS LAST, l_tax NULLS LAST, "
    "l_returnflag NULLS LAST, l_linestatus NULLS LAST, l_shipdate NULLS LAST"
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name))


ORDER_DATES_SQL = "SELECT o_orderkey, o_orderdate FROM orders"


def order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan two columns of orders; only they are read from the files."""
    return table_scan(spark, table_path(tables_dir, "orders"), ["o_orderkey", "o_orderdate"])


NEXT_ORDER_KEYS_SQL = "SELECT o_orderkey + 1 AS next_key, CAST(1 AS INTEGER) AS c FROM orders"


def next_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sum and a literal per order: the projection of the clone statement."""
    orders = _table(spark, tables_dir, "orders")
    return orders.select((F.col("o_orderkey") + 1).alias("next_key"), F.lit(1).cast("int").alias("c"))


FINISHED_ORDERS_SQL = "SELECT * FROM orders WHERE o_orderstatus = 'F'"


def finished_orders(spark: SparkSession, tables_dir: str, status: str = "F") -> DataFrame:
    """Orders whose status equals a bound value exactly; the filter reaches the Parquet scan."""
    orders = _table(spark, tables_dir, "orders")
    return orders.where(F.col("o_orderstatus") == F.lit(status))


ORDERS_CARRIED_COLUMNS_SQL = "SELECT o_custkey, o_totalprice, o_orderdate, o_orderpriority FROM orders"


def orders_carried_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without the regenerated key and the reset status column."""
    return carry_columns(_table(spark, tables_dir, "orders"), ["o_orderkey"], ["o_orderstatus"])


ORDERS_STATUS_RESET_SQL = (
    "SELECT o_orderkey, o_custkey, 'O' AS o_orderstatus, o_totalprice, o_orderdate, o_orderpriority "
    "FROM orders"
)


def orders_status_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its status set to the initial value 'O'."""
    return reset_columns(_table(spark, tables_dir, "orders"), {"o_orderstatus": "O"})


ORDERS_REKEYED_BY_PRICE_SQL = f"""
SELECT 20000136 + row_number() OVER (ORDER BY o_totalprice NULLS LAST, o_orderkey NULLS LAST) AS o_orderkey,
       {ORDER_COLUMNS}
FROM orders
"""


def orders_rekeyed_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace o_orderkey by 20000136 + position in (o_totalprice, o_orderkey) order."""
    orders = _table(spark, tables_dir, "orders")
    return rekey(orders, ["o_totalprice", "o_orderkey"], {"o_orderkey": KeySpec(CLONE_KEY_BASE)})


OPEN_ORDER_COUNT_SQL = "SELECT count(nullif(o_orderstatus, 'F')) AS n FROM orders"


def open_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of non-NULL statuses with 'F' read as NULL: a global count that skips NULLs."""
    orders = _table(spark, tables_dir, "orders")
    status = F.col("o_orderstatus")
    return orders.agg(F.count(F.when(status != F.lit("F"), status)).alias("n"))


ORDER_STATUS_PRIORITY_CUBE_SQL = """
SELECT o_orderstatus, o_orderpriority, count(*) AS n
FROM orders GROUP BY CUBE (o_orderstatus, o_orderpriority)
"""


def order_status_priority_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order counts over every subset of (status, priority), total included."""
    orders = _table(spark, tables_dir, "orders")
    return group_cube(orders, ["o_orderstatus", "o_orderpriority"], [F.count(F.lit(1)).alias("n")])


ORDERS_NUMBERED_BY_PRICE_SQL = """
SELECT o_orderkey, row_number() OVER (ORDER BY o_totalprice NULLS LAST, o_orderkey NULLS LAST) AS rn
FROM orders
"""


def orders_numbered_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless ordinal of every order by (o_totalprice, o_orderkey)."""
    orders = _table(spark, tables_dir, "orders").select("o_orderkey", "o_totalprice")
    return number_rows(orders, ["o_totalprice", "o_orderkey"]).select("o_orderkey", "rn")


CUSTOMERS_BY_BALANCE_SQL = "SELECT c_acctbal, c_custkey FROM customer ORDER BY 1 NULLS LAST, 2 NULLS LAST"


def customers_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers sorted by columns named by position: 1 (balance), then 2 (key)."""
    customers = _table(spark, tables_dir, "customer").select("c_acctbal", "c_custkey")
    return sort_rows(customers, [1, 2])


LIMITED_ORDER_COUNT_SQL = "SELECT count(*) AS n FROM (SELECT * FROM orders LIMIT 1000)"


def limited_order_count(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """How many rows an unordered limit keeps."""
    return limit_rows(_table(spark, tables_dir, "orders"), n).agg(F.count(F.lit(1)).alias("n"))


CHEAPEST_ORDERS_SQL = "SELECT * FROM orders ORDER BY o_totalprice NULLS LAST, o_orderkey NULLS LAST LIMIT 100"


def cheapest_orders(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k orders first in (o_totalprice, o_orderkey) order."""
    return top_k(_table(spark, tables_dir, "orders"), ["o_totalprice", "o_orderkey"], k)


FORMATTED_ORDER_KEYS_SQL = """
SELECT CASE WHEN o_orderkey IS NULL THEN NULL
            ELSE concat(CASE WHEN o_orderkey < 0 THEN '-' ELSE ' ' END,
                        lpad(CAST(abs(o_orderkey) AS VARCHAR), 11, '0')) END AS k
FROM orders
"""


def formatted_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order key as a 12-character key: sign slot and 11 zero-padded digits."""
    orders = _table(spark, tables_dir, "orders")
    return orders.select(format_key("o_orderkey", CLONE_KEY_WIDTH).alias("k"))


PART_NAME_WORDS_SQL = "SELECT p_partkey, array_to_string(string_split(p_name, ' '), ', ') AS s FROM part"


def part_name_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of each part name (split at every blank) joined with ', '."""
    parts = _table(spark, tables_dir, "part")
    return parts.select("p_partkey", join_list(F.split(F.col("p_name"), " ", -1)).alias("s"))


QUOTED_CUSTOMER_NAMES_SQL = "SELECT c_custkey, concat('''', coalesce(c_name, ''), '''') AS s FROM customer"


def quoted_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer name in single quotes, embedded quotes left as they are."""
    customers = _table(spark, tables_dir, "customer")
    return customers.select("c_custkey", quote_wrap("c_name").alias("s"))


CUSTOMER_NAME_LITERALS_SQL = (
    "SELECT c_custkey, concat('''', replace(coalesce(c_name, ''), '''', ''''''), '''') AS s FROM customer"
)


def customer_name_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer name as a SQL string literal: quoted, embedded quotes doubled."""
    customers = _table(spark, tables_dir, "customer")
    return customers.select("c_custkey", quote_wrap("c_name", escape=True).alias("s"))


QUOTED_PART_BRAND_TYPES_SQL = (
    "SELECT p_partkey, concat('''', coalesce(p_brand, ''), ', ', coalesce(p_type, ''), '''') AS s FROM part"
)


def quoted_part_brand_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand and type of each part joined and quoted by the SQL functions of the session."""
    register_sql_functions(spark)
    parts = _table(spark, tables_dir, "part")
    return spark.sql(
        "SELECT p_partkey, quote_wrap(join_list(array(p_brand, p_type))) AS s FROM {parts}", parts=parts
    )


ORDERS_AMPLIFIED_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (ORDER BY o_orderkey NULLS LAST) AS rn FROM orders),
     m AS (SELECT count(*) AS m FROM orders)
SELECT 20000136 + t.j AS o_orderkey, {ORDER_COLUMNS}
FROM range(1, 40001) t(j), m, s
WHERE s.rn = (t.j - 1) % m.m + 1
"""


def orders_amplified(spark: SparkSession, tables_dir: str, n: int = 40000) -> DataFrame:
    """Exactly n rows cycled from orders under integer keys 20000136 + j."""
    orders = _table(spark, tables_dir, "orders")
    return amplify(orders, n, ["o_orderkey"], {"o_orderkey": KeySpec(CLONE_KEY_BASE)})


LINEITEM_NUMBERED_SQL = f"SELECT *, row_number() OVER (ORDER BY {LINEITEM_ORDER}) AS rn FROM lineitem"


def lineitem_numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless ordinal of every lineitem row, ordered by all its columns (no unique key)."""
    lineitem = _table(spark, tables_dir, "lineitem")
    return number_rows(lineitem, lineitem.columns)


LINEITEM_TRIPLED_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (ORDER BY {LINEITEM_ORDER}) AS rn FROM lineitem),
     m AS (SELECT count(*) AS m, coalesce(max(l_orderkey), 0) AS base FROM lineitem)
SELECT m.base + s.rn + c.c * m.m AS l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity,
       l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate
FROM s, m, (VALUES (0), (1), (2)) c(c)
"""


def lineitem_tripled(spark: SparkSession, tables_dir: str, factor: int = 3) -> DataFrame:
    """factor x m copies of lineitem under new l_orderkey values above the greatest one."""
    lineitem = _table(spark, tables_dir, "lineitem")
    return amplify_by_factor(lineitem, factor, lineitem.columns, {"l_orderkey": None})


LINEITEM_FIRST_MILLION_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {LINEITEM_ORDER}) AS rn FROM lineitem)
WHERE rn <= 1000000
"""


def lineitem_first_million(spark: SparkSession, tables_dir: str, k: int = 1_000_000) -> DataFrame:
    """The first k lineitem rows by all columns, numbered; too many for a one-task top-k."""
    lineitem = _table(spark, tables_dir, "lineitem")
    return first_rows(lineitem, lineitem.columns, k, name="rn")


LINEITEM_FLAG_CUBE_SQL = """
SELECT l_returnflag, l_linestatus,
       CAST(grouping(l_returnflag) AS INTEGER) AS g_flag,
       CAST(grouping(l_linestatus) AS INTEGER) AS g_status,
       count(*) AS n, sum(l_quantity) AS qty
FROM lineitem GROUP BY CUBE (l_returnflag, l_linestatus)
"""


def lineitem_flag_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and quantities over every subset of (return flag, line status)."""
    lineitem = _table(spark, tables_dir, "lineitem")
    return group_cube(
        lineitem,
        ["l_returnflag", "l_linestatus"],
        [F.count(F.lit(1)).alias("n"), F.sum("l_quantity").alias("qty")],
        flags={"l_returnflag": "g_flag", "l_linestatus": "g_status"},
    )


EMBEDDINGS_DOUBLED_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY vec_id NULLS LAST) AS rn FROM embeddings),
     m AS (SELECT count(*) AS m, coalesce(max(vec_id), 0) AS base FROM embeddings)
SELECT m.base + s.rn + c.c * m.m AS vec_id, s.embedding, s.label
FROM s, m, (VALUES (0), (1)) c(c)
"""


def embeddings_doubled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two copies of every embedding under new vec_id values; arrays pass through untouched."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return amplify_by_factor(embeddings, 2, ["vec_id"], {"vec_id": None})


ORDERS_REKEYED_BY_DATE_SQL = f"""
SELECT concat(' ', lpad(CAST(20000136 + row_number() OVER (ORDER BY o_orderdate NULLS LAST, o_orderkey NULLS LAST)
                             AS VARCHAR), 11, '0')) AS o_orderkey,
       {ORDER_COLUMNS}, o_orderkey AS old_key
FROM orders
"""


def orders_rekeyed_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order under a formatted sequential key in date order; the old key is kept."""
    orders = _table(spark, tables_dir, "orders").withColumn("old_key", F.col("o_orderkey"))
    return rekey(
        orders,
        ["o_orderdate", "old_key"],
        {"o_orderkey": KeySpec(CLONE_KEY_BASE, CLONE_KEY_WIDTH)},
    )
