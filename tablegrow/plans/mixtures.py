"""Test data with a wanted mix: contracts by status shares, orders drawn by value, later periods of a history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.functions.keys import format_key
from tablegrow.operators.cloning import MAX_COPIES_PER_ROW
from tablegrow.operators.columns import derive_bases, replace_columns
from tablegrow.operators.generate import expand_counts
from tablegrow.operators.ordering import first_rows, number_rows, number_rows_counted
from tablegrow.plans.contracts import CLONE_KEY_WIDTH, CONTRACT_COLUMNS, CONTRACT_ORDER, KEY, KEY_VALUE_SQL, contract_order, contracts
from tablegrow.sources.sinks import append_rows
from tablegrow.sources.storage import materialize
from tablegrow.sources.tables import read_table, table_path

#: Wanted percent of new contracts per status.
STATUS_PERCENT = {"10": 40, "20": 30, "30": 20, "90": 10}

CONTRACTS_TO_SHARES_SQL = f"""
WITH w AS (SELECT * FROM (VALUES ('10', 40), ('20', 30), ('30', 20), ('90', 10)) t(status, percent)),
     m AS (SELECT count(*) AS m, coalesce(max({KEY_VALUE_SQL}), 0) AS base FROM card_contracts),
     f AS (SELECT status, m * percent // 100 AS least, row_number() OVER (ORDER BY m * percent % 100 DESC, status) AS place,
                  m - sum(m * percent // 100) OVER () AS missing FROM w, m),
     n AS (SELECT status, least + CASE WHEN place <= missing THEN 1 ELSE 0 END AS n FROM f),
     s AS (SELECT n.*, coalesce(sum(n) OVER (ORDER BY status ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM n),
     c AS (SELECT *, rtrim(kyk_sts_kbn, ' ') AS status, row_number() OVER (PARTITION BY rtrim(kyk_sts_kbn, ' ') ORDER BY {CONTRACT_ORDER}) AS p,
                  count(*) OVER (PARTITION BY rtrim(kyk_sts_kbn, ' ')) AS g FROM card_contracts),
     i AS (SELECT s.*, unnest(range(1, CAST(n AS BIGINT) + 1)) AS i FROM s)
SELECT concat(' ', lpad(CAST(CAST(base + before + i AS BIGINT) AS VARCHAR), 11, '0')) AS kyk_cst_kanren_no,
       {CONTRACT_COLUMNS.split(", ", 1)[1]}
FROM i JOIN c ON c.status = i.status AND c.p = (i.i - 1) % c.g + 1, m
"""


def shares_of(total: int, percent: Mapping[str, int]) -> dict[str, int]:
    """``total`` split by percent: each share rounded down, what is missing one each to the largest fractions."""
    if sum(percent.values()) != 100:
        raise ValueError(f"percents must sum to 100: {dict(percent)}")
    out = {name: total * share // 100 for name, share in percent.items()}
    by_fraction = sorted(percent, key=lambda name: (-(total * percent[name] % 100), name))
    for name in by_fraction[: total - sum(out.values())]:
        out[name] += 1
    return out


def contracts_to_shares(spark: SparkSession, tables_dir: str, percent: Mapping[str, int] = STATUS_PERCENT) -> DataFrame:
    """Append as many new contracts as the table holds, with the wanted percent of each status.

    A status's rows are copied in source order, over and over until its share is
    filled; a status with a share but no rows is an error.  Keys continue above the
    greatest one, status by status.  Returns the new rows.
    """
    rows = contracts(spark, tables_dir)
    base = derive_bases(rows, [KEY])[KEY]
    status = F.rtrim("kyk_sts_kbn")
    wanted = rows.withColumn("__tg_status", status).where(F.col("__tg_status").isin(*percent))
    numbered, _ = number_rows_counted(wanted, ["__tg_status", *contract_order(rows)], "__tg_rn")
    held = {r["__tg_status"]: r for r in numbered.groupBy("__tg_status").agg(F.min("__tg_rn").alias("low"), F.count(F.lit(1)).alias("n")).collect()}
    shares = shares_of(rows.count(), percent)
    missing = [name for name, n in shares.items() if n and name not in held]
    if missing:
        raise ValueError(f"no contracts of status {missing} to copy")
    facts, before = [], 0
    for name in sorted(shares):
        if shares[name]:
            facts.append((name, shares[name], held[name]["n"], held[name]["low"], before))
            before += shares[name]
    # One row per status.
    table = spark.createDataFrame(facts, "__tg_status string, __tg_want long, __tg_size long, __tg_low long, __tg_before long")
    placed = numbered.join(F.broadcast(table), "__tg_status").withColumn("__tg_p", F.col("__tg_rn") - F.col("__tg_low") + 1)
    times = F.floor((F.col("__tg_want") - F.col("__tg_p")) / F.col("__tg_size")) + 1
    placed = placed.where("__tg_p <= __tg_want")
    # Rows with few copies are copied where they lie; only those of rare statuses are spread over tasks first.
    few = F.col("__tg_want") <= F.col("__tg_size") * MAX_COPIES_PER_ROW
    copied = placed.where(few).withColumn("__tg_turn", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)))
    if any(want > size * MAX_COPIES_PER_ROW for _, want, size, _, _ in facts):
        copied = copied.unionByName(expand_counts(placed.where(~few), times, "__tg_turn", start=0))
    number = F.col("__tg_before") + F.col("__tg_p") + F.col("__tg_turn") * F.col("__tg_size")
    new = replace_columns(copied, {KEY: format_key(F.lit(base) + number, CLONE_KEY_WIDTH)}).select(*rows.columns)
    # The numbered rows are read from files of their own, so the append cannot change what is returned.
    append_rows(new, table_path(tables_dir, "card_contracts"))
    return new


def inclusion_factor(weights: DataFrame, weight: str, n: int) -> float:
    """The factor f for which min(1, f x weight) sums to ``n`` over all rows.

    Rows of a chance of 1 are set apart and the rest is scaled again, until no further
    row reaches 1; each turn is one aggregate over one column.
    """
    if n <= 0:
        return 0.0
    cut = float("inf")
    while True:
        row = weights.agg(
            F.count_if(F.col(weight) >= cut).alias("sure"), F.sum(F.when(F.col(weight) < cut, F.col(weight))).alias("rest")
        ).first()
        if not row["rest"] or n <= row["sure"]:
            return 1 / cut
        factor = (n - row["sure"]) / row["rest"]
        if 1 / factor >= cut:
            return factor
        cut = 1 / factor


def sample_by_weight(df: DataFrame, weight: str, n: int, identity: Column, name: str = "rn") -> DataFrame:
    """``n`` distinct rows drawn with chances in proportion to ``weight``, numbered 1..n in ``name``.

    Rows without a finite weight above 0 are never drawn.  Each row's random number
    follows from ``identity``, so every run draws the same rows.  Rows are ranked by the
    odds of that number against the odds of their chance (Pareto sampling), which draws
    exactly ``n`` rows and keeps each one's chance close to its share.
    """
    able = df.where((F.col(weight) > 0) & (F.col(weight) < float("inf")))
    chance = F.least(F.lit(1.0), F.lit(inclusion_factor(able, weight, n)) * F.col(weight))
    # 53 random bits, never 0 or 1.
    number = (F.shiftrightunsigned(F.xxhash64(identity, F.lit(name)), 11) + 0.5) / float(1 << 53)
    place = F.when(chance >= 1, -number).otherwise(number / (1 - number) * (1 - chance) / chance)
    ranked = able.withColumn("__tg_place", place).withColumn("__tg_identity", identity)
    return first_rows(ranked, ["__tg_place", "__tg_identity"], n, name).drop("__tg_place", "__tg_identity")


def orders_cloned_by_value(spark: SparkSession, tables_dir: str, one_in: int = 10) -> DataFrame:
    """Append clones of a random tenth of the orders, in which an order's chance grows with its total price.

    Clones get keys above the greatest one.  Returns them with ``old_key``, the key of
    the order drawn.  Orders without a finite price above 0 are neither drawn nor counted.
    """
    orders = read_table(spark, table_path(tables_dir, "orders"))
    base = derive_bases(orders, ["o_orderkey"])["o_orderkey"]
    price = F.col("o_totalprice")
    n = orders.where((price > 0) & (price < float("inf"))).count() // one_in
    drawn = sample_by_weight(orders, "o_totalprice", n, F.col("o_orderkey"), "__tg_rn")
    new = drawn.select(
        F.col("o_orderkey").alias("old_key"), (F.lit(base) + F.col("__tg_rn")).alias("o_orderkey"), *[c for c in orders.columns if c != "o_orderkey"]
    )
    append_rows(new.drop("old_key"), table_path(tables_dir, "orders"))
    return new


EVENT_HISTORY_SQL = """
WITH b AS (SELECT coalesce(max(event_id), 0) AS base, count(DISTINCT event_id) AS d,
                  epoch_us(max(ts)) - epoch_us(min(ts)) AS span FROM events),
     w AS (SELECT *, coalesce(span // 604800000000 + 1, 1) AS weeks FROM b),
     r AS (SELECT event_id, row_number() OVER (ORDER BY event_id) AS r FROM (SELECT DISTINCT event_id FROM events))
SELECT e.event_id AS old_event_id, CAST(base + (c - 1) * d + r AS BIGINT) AS event_id,
       ts + to_days(CAST(c * weeks * 7 AS INTEGER)) AS ts, user_id, event_type, value, props
FROM events e JOIN r USING (event_id), w, range(1, 4) t(c)
"""


def event_history_extended(spark: SparkSession, tables_dir: str, periods: int = 3) -> DataFrame:
    """Append ``periods`` later copies of the event history, each moved on by the same whole number of weeks.

    Weekdays and times of day stay and no two periods overlap.  Rows that share an id,
    such as double deliveries, share a new one in each period.  Returns the new rows
    with ``old_event_id``.
    """
    events = read_table(spark, table_path(tables_dir, "events"))
    facts = events.agg(F.max("event_id").alias("base"), F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    ids, d = number_rows_counted(events.select("event_id").distinct(), ["event_id"], "__tg_r")
    span = (facts["last"] - facts["first"]).total_seconds() if facts["last"] else 0
    weeks = int(span // (7 * 86400)) + 1
    known = events.join(ids, "event_id")
    copy = F.col("__tg_copy")
    copied = known.withColumn("__tg_copy", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    moved = F.expr(f"ts + make_dt_interval(7 * {weeks} * __tg_copy)").cast("timestamp_ntz")
    new = copied.select(
        F.col("event_id").alias("old_event_id"),
        (F.lit(facts["base"] or 0) + (copy.cast("long") - 1) * d + F.col("__tg_r")).alias("event_id"),
        moved.alias("ts"),
        *[F.col(f"`{c}`") for c in events.columns if c not in ("event_id", "ts")],
    )
    new = materialize(new, "events")
    append_rows(new.drop("old_event_id"), table_path(tables_dir, "events"))
    return new
