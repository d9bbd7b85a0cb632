"""Copying tables that refer to each other: customers, their orders and the orders' lines.

A copied row gets a fresh key, and every reference to it must follow.  So parents are
numbered first, and a child row takes its parent's number through a join on the old key.
New keys are a base plus a number, which gives any number of copies from one join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.operators.joining import spread_left_join
from tablegrow.operators.ordering import number_rows, number_rows_counted
from tablegrow.sources.sinks import append_rows
from tablegrow.sources.storage import materialize
from tablegrow.sources.tables import read_table, table_path

COPY, PLACE, PARENT = "__tg_copy", "__tg_place", "__tg_parent"
#: Key base of subset tables: new keys 20000137, 20000138, ...
SUBSET_KEY_BASE = 20000136
SUBSET_SEGMENT = "BUILDING"


@dataclass(frozen=True)
class Places:
    """The number of each parent row by its old key, how many there are, and the base of their new keys."""

    rows: DataFrame
    count: int
    base: int

    def key(self, place: Column, copy: Column) -> Column:
        """The key of copy 1, 2, ... of the parent with number ``place``."""
        return F.lit(self.base) + (copy.cast("long") - 1) * F.lit(self.count) + place


def _greatest(*columns: tuple[DataFrame, str]) -> int:
    """The greatest value of several tables' columns, 0 if there is none."""
    return max([df.agg(F.max(c)).first()[0] or 0 for df, c in columns], default=0)


def _places(numbered: DataFrame, key: str) -> DataFrame:
    """The number of each key; the first one where rows share a key."""
    return numbered.groupBy(F.col(key).alias("__tg_old")).agg(F.min(PLACE).alias(PARENT))


def _with_parent(children: DataFrame, reference: str, places: DataFrame) -> DataFrame:
    """``children`` with their parent's number, NULL without a parent; one parent's children are spread over tasks."""
    found = spread_left_join(children.withColumn("__tg_old", F.col(reference).cast("long")), places, ["__tg_old"], parts=8)
    return found.drop("__tg_old")


def _copied(rows: DataFrame, copies: int) -> DataFrame:
    return rows.withColumn(COPY, F.explode(F.sequence(F.lit(1), F.lit(copies))))


def _new_rows(rows: DataFrame, like: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The columns of ``like`` with new keys and references."""
    types = {f.name: f.dataType for f in like.schema.fields}
    return rows.select(*[keys[c].cast(types[c]).alias(c) if c in keys else F.col(f"`{c}`") for c in like.columns])


ORDER_TABLES_AMPLIFIED_SQL = """
WITH c AS (SELECT *, row_number() OVER (ORDER BY c_custkey) AS p, count(*) OVER () AS m FROM customer),
     cb AS (SELECT greatest(coalesce((SELECT max(c_custkey) FROM customer), 0), coalesce((SELECT max(o_custkey) FROM orders), 0)) AS b),
     o AS (SELECT *, row_number() OVER (ORDER BY o_orderkey) AS p, count(*) OVER () AS m FROM orders),
     ob AS (SELECT greatest(coalesce((SELECT max(o_orderkey) FROM orders), 0), coalesce((SELECT max(l_orderkey) FROM lineitem), 0)) AS b),
     k AS (SELECT CAST(i AS INTEGER) AS copy FROM range(1, 4) t(i))
SELECT 'customer' AS table_name, copy, c_custkey AS old_key, CAST(b + (copy - 1) * m + p AS BIGINT) AS new_key,
       CAST(NULL AS BIGINT) AS old_parent_key, CAST(NULL AS BIGINT) AS new_parent_key
FROM c, cb, k
UNION ALL
SELECT 'orders', copy, o_orderkey, CAST(ob.b + (copy - 1) * o.m + o.p AS BIGINT), o_custkey,
       CAST(coalesce(cb.b + (copy - 1) * c.m + c.p, o_custkey) AS BIGINT)
FROM o CROSS JOIN ob CROSS JOIN cb CROSS JOIN k LEFT JOIN c ON o_custkey = c_custkey
UNION ALL
SELECT 'lineitem', copy, NULL, NULL, l_orderkey, CAST(coalesce(ob.b + (copy - 1) * o.m + o.p, l_orderkey) AS BIGINT)
FROM lineitem CROSS JOIN ob CROSS JOIN k LEFT JOIN o ON l_orderkey = o_orderkey
"""


def order_tables_amplified(spark: SparkSession, tables_dir: str, copies: int = 3) -> DataFrame:
    """Append ``copies`` copies of all customers, orders and order lines, each copy complete in itself.

    A copy's orders refer to that copy's customers and its lines to its orders; a
    reference that is NULL or has no parent row stays as it is.  Returns one row per new
    row with its old and new key and its old and new reference.  The tables in
    ``tables_dir`` are read before anything is appended.
    """
    where = {name: table_path(tables_dir, name) for name in ("customer", "orders", "lineitem")}
    customer, orders, lineitem = (read_table(spark, path) for path in where.values())
    customers, n = number_rows_counted(customer, ["c_custkey"], PLACE)
    people = Places(_places(customers, "c_custkey"), n, _greatest((customer, "c_custkey"), (orders, "o_custkey")))
    owned, n = number_rows_counted(_with_parent(orders, "o_custkey", people.rows), ["o_orderkey"], PLACE)
    sales = Places(_places(owned, "o_orderkey"), n, _greatest((orders, "o_orderkey"), (lineitem, "l_orderkey")))
    # Written once, so that appending the lines cannot change what is returned.
    lines = materialize(_with_parent(lineitem, "l_orderkey", sales.rows), "lines")

    copy, none = F.col(COPY), F.lit(None).cast("long")
    own = {"customer": people.key(F.col(PLACE), copy), "orders": sales.key(F.col(PLACE), copy)}
    buyer = F.coalesce(people.key(F.col(PARENT), copy), F.col("o_custkey"))
    order = F.coalesce(sales.key(F.col(PARENT), copy), F.col("l_orderkey"))
    plan = [
        ("customer", customer, customers, {"c_custkey": own["customer"]}, F.col("c_custkey"), own["customer"], none, none),
        ("orders", orders, owned, {"o_orderkey": own["orders"], "o_custkey": buyer}, F.col("o_orderkey"), own["orders"], F.col("o_custkey"), buyer),
        ("lineitem", lineitem, lines, {"l_orderkey": order}, none, none, F.col("l_orderkey"), order),
    ]
    results = []
    for name, like, rows, keys, old, new, old_parent, new_parent in plan:
        copied = _copied(rows, copies)
        append_rows(_new_rows(copied, like, keys), where[name])
        results.append(
            copied.select(
                F.lit(name).alias("table_name"), copy.alias("copy"), old.cast("long").alias("old_key"), new.alias("new_key"),
                old_parent.cast("long").alias("old_parent_key"), new_parent.cast("long").alias("new_parent_key"),
            )
        )
    return reduce(DataFrame.unionByName, results)


LINKED_SUBSET_SQL = """
WITH c AS (SELECT *, 20000136 + row_number() OVER (ORDER BY c_custkey) AS k FROM customer WHERE c_mktsegment = 'BUILDING'),
     o AS (SELECT orders.*, c.k AS ck, 20000136 + row_number() OVER (ORDER BY o_orderkey) AS k
           FROM orders JOIN c ON o_custkey = c_custkey),
     l AS (SELECT lineitem.*, o.k AS ok FROM lineitem JOIN o ON l_orderkey = o_orderkey),
     p AS (SELECT *, 20000136 + row_number() OVER (ORDER BY p_partkey) AS k FROM part
           WHERE p_partkey IN (SELECT l_partkey FROM l)),
     s AS (SELECT *, 20000136 + row_number() OVER (ORDER BY s_suppkey) AS k FROM supplier
           WHERE s_suppkey IN (SELECT l_suppkey FROM l)),
     n AS (SELECT * FROM nation WHERE n_nationkey IN (SELECT c_nationkey FROM c UNION ALL SELECT s_nationkey FROM s)),
     r AS (SELECT * FROM region WHERE r_regionkey IN (SELECT n_regionkey FROM n))
SELECT 'customer' AS table_name, CAST(c_custkey AS BIGINT) AS old_key, CAST(k AS BIGINT) AS new_key,
       [CAST(n_nationkey AS BIGINT)] AS refs FROM c LEFT JOIN n ON c_nationkey = n_nationkey
UNION ALL SELECT 'orders', o_orderkey, k, [CAST(ck AS BIGINT)] FROM o
UNION ALL SELECT 'lineitem', NULL, NULL, [CAST(ok AS BIGINT), CAST(p.k AS BIGINT), CAST(s.k AS BIGINT)]
          FROM l LEFT JOIN p ON l_partkey = p_partkey LEFT JOIN s ON l_suppkey = s_suppkey
UNION ALL SELECT 'part', p_partkey, k, CAST([] AS BIGINT[]) FROM p
UNION ALL SELECT 'supplier', s_suppkey, k, [CAST(n_nationkey AS BIGINT)] FROM s LEFT JOIN n ON s_nationkey = n_nationkey
UNION ALL SELECT 'nation', n_nationkey, n_nationkey, [CAST(r_regionkey AS BIGINT)] FROM n LEFT JOIN r ON n_regionkey = r_regionkey
UNION ALL SELECT 'region', r_regionkey, r_regionkey, CAST([] AS BIGINT[]) FROM r
"""


def _named_in(parents: DataFrame, key: str, *references: tuple[DataFrame, str]) -> DataFrame:
    """The rows of ``parents`` whose key some reference names."""
    named = reduce(DataFrame.union, [df.select(F.col(c).cast("long").alias("__tg_old")).distinct() for df, c in references])
    return parents.join(named, F.col(key).cast("long") == F.col("__tg_old"), "left_semi")


def linked_subset(spark: SparkSession, tables_dir: str, target: str, segment: str = SUBSET_SEGMENT) -> DataFrame:
    """Cut a small, complete database out of the order tables and write it to the folder ``target``.

    It holds one market segment's customers, their orders, those orders' lines, and all
    parts, suppliers, nations and regions that these rows refer to.  Customers, orders,
    parts and suppliers get the keys ``SUBSET_KEY_BASE`` + 1, 2, ... in key order;
    references follow, and are NULL where the source has no such row.  Returns one row per
    row taken: its table, old and new key, and references under their new keys.
    """
    read = lambda name: read_table(spark, table_path(tables_dir, name))
    source = {name: read(name) for name in ("customer", "orders", "lineitem", "part", "supplier", "nation", "region")}

    def numbered(rows: DataFrame, key: str) -> DataFrame:
        return number_rows(rows, [key], PLACE)

    customers = numbered(source["customer"].where(F.col("c_mktsegment") == segment), "c_custkey")
    bought = _with_parent(source["orders"], "o_custkey", _places(customers, "c_custkey"))
    orders = numbered(bought.where(F.col(PARENT).isNotNull()), "o_orderkey")
    lines = _with_parent(source["lineitem"], "l_orderkey", _places(orders, "o_orderkey")).where(F.col(PARENT).isNotNull())
    lines = materialize(lines.withColumnRenamed(PARENT, "__tg_order"), "subset-lines")
    parts = numbered(_named_in(source["part"], "p_partkey", (lines, "l_partkey")), "p_partkey")
    suppliers = numbered(_named_in(source["supplier"], "s_suppkey", (lines, "l_suppkey")), "s_suppkey")
    nations = _named_in(source["nation"], "n_nationkey", (customers, "c_nationkey"), (suppliers, "s_nationkey"))
    regions = _named_in(source["region"], "r_regionkey", (nations, "n_regionkey"))

    def kept_keys(rows: DataFrame, key: str) -> DataFrame:
        """Keys that stay as they are, for references to them."""
        return rows.select(F.col(key).cast("long").alias("__tg_old"), F.col(key).cast("long").alias(PARENT)).distinct()

    lines = _with_parent(lines, "l_partkey", _places(parts, "p_partkey")).withColumnRenamed(PARENT, "__tg_part_place")
    lines = _with_parent(lines, "l_suppkey", _places(suppliers, "s_suppkey"))
    new = lambda place: F.lit(SUBSET_KEY_BASE) + F.col(place)
    held = F.col(PARENT)
    plan = {
        "customer": (_with_parent(customers, "c_nationkey", kept_keys(nations, "n_nationkey")), "c_custkey", new(PLACE), {"c_nationkey": held}),
        "orders": (orders, "o_orderkey", new(PLACE), {"o_custkey": new(PARENT)}),
        "lineitem": (lines, None, None, {"l_orderkey": new("__tg_order"), "l_partkey": new("__tg_part_place"), "l_suppkey": new(PARENT)}),
        "part": (parts, "p_partkey", new(PLACE), {}),
        "supplier": (_with_parent(suppliers, "s_nationkey", kept_keys(nations, "n_nationkey")), "s_suppkey", new(PLACE), {"s_nationkey": held}),
        "nation": (_with_parent(nations, "n_regionkey", kept_keys(regions, "r_regionkey")), "n_nationkey", F.col("n_nationkey"), {"n_regionkey": held}),
        "region": (regions, "r_regionkey", F.col("r_regionkey"), {}),
    }
    results = []
    for name, (rows, key, new_key, refs) in plan.items():
        rows = materialize(rows, f"subset-{name}")
        own = {} if key is None else {key: new_key}
        append_rows(_new_rows(rows, source[name], {**own, **refs}), table_path(target, name))
        none = F.lit(None).cast("long")
        results.append(
            rows.select(
                F.lit(name).alias("table_name"),
                (none if key is None else F.col(key).cast("long")).alias("old_key"),
                (none if key is None else new_key.cast("long")).alias("new_key"),
                F.array(*[r.cast("long") for r in refs.values()]).cast("array<long>").alias("refs"),
            )
        )
    return reduce(DataFrame.unionByName, results)
