"""Exact duplicates by naming text blocks with integers, without relying on a hash to be unique.

Each text is cut into blocks of a fixed number of characters.  A block's name is
the number of its bucket (64 bits) and its place among the bucket's distinct
blocks in sorted order, so equal blocks share a name and different ones never do.
Neighbouring names are paired and named the same way until one name is left.
Texts are equal when their last names and lengths are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegrow.llm.joining import spread_left_join
from tablegrow.sources.storage import materialize

#: Characters per block; most documents are one block.
BLOCK_CHARS = 16_384


def _bucket(content: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(content), 64 - bits)


def _blocks(text: Column, size: int) -> Column:
    last = F.greatest(F.floor((F.char_length(text) - 1) / size), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def _shared_buckets(contents: DataFrame) -> DataFrame:
    """Place of each content in a bucket that holds several: ``bucket``, ``content``, ``place``.

    Equal contents are merged before the shuffle, so frequent ones cost one row per task.
    """
    distinct = contents.groupBy("bucket", "content").agg(F.count(F.lit(1)).alias("uses"))
    crowded = distinct.groupBy("bucket").count().where("count > 1").select("bucket")
    if crowded.isEmpty():
        return None
    found = contents.join(crowded, "bucket", "left_semi").select("bucket", "content").distinct()
    before = found.alias("a").join(
        found.alias("b"), (F.col("a.bucket") == F.col("b.bucket")) & (F.col("b.content") < F.col("a.content"))
    )
    smaller = before.groupBy(F.col("a.bucket").alias("bucket"), F.col("a.content").alias("content")).agg(
        F.count(F.lit(1)).cast("int").alias("place")
    )
    return smaller


def _with_places(named: DataFrame, parts: DataFrame) -> DataFrame:
    """Set ``place`` in the names of blocks that aren't first in their bucket.

    ``parts`` has every named content: ``row``, ``at``, ``bucket``, ``content``.
    """
    places = _shared_buckets(parts.select("bucket", "content"))
    if places is None:
        return named
    moved = parts.join(places, ["bucket", "content"]).groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "place"))).alias("moved")
    )
    placed = F.transform(
        "names",
        lambda name, i: F.struct(
            name["bucket"].alias("bucket"), F.coalesce(F.try_element_at("moved", i), F.lit(0)).alias("place")
        ),
    )
    return named.join(moved, "row", "left").withColumn("names", F.coalesce(F.when(F.col("moved").isNotNull(), placed), "names")).drop("moved")


def _named(contents: Column, bits: int) -> Column:
    return F.transform(contents, lambda c: F.struct(_bucket(c, bits).alias("bucket"), F.lit(0).alias("place")))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of each row in ``__row``, stored with it.

    The splits of a scan, and with them the numbers, may change between two
    reads when executors come and go, so rows are numbered only once.
    """
    return materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")


def name_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS, bucket_bits: int = 64
) -> DataFrame:
    """One integer identity per row of a :func:`numbered` table: ``row``, ``id``, ``n_chars``, ``name``, ``text_sha256``.

    Two rows have the same ``n_chars`` and ``name`` exactly when their texts are
    the same; null counts as empty.  ``text_sha256`` is for reports, not for comparing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col("__row").alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    blocks = rows.select("row", F.posexplode(_blocks(F.col("text"), block_chars)).alias("at", "content"))
    first = rows.select(
        "row", "id", F.char_length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"),
        _named(_blocks(F.col("text"), block_chars), bucket_bits).alias("names"),
    )
    named = _with_places(materialize(first, "names"), blocks.withColumn("bucket", _bucket(F.col("content"), bucket_bits)))
    longest = named.agg(F.max(F.size("names"))).first()[0] or 1
    while longest > 1:
        pair = F.transform(
            F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)),
            lambda i: F.struct(F.get("names", i).alias("left"), F.get("names", i + 1).alias("right")),
        )
        paired = named.withColumn("pairs", F.when(F.size("names") > 1, pair))
        parts = paired.where("pairs IS NOT NULL").select("row", F.posexplode("pairs").alias("at", "content"))
        joined = paired.withColumn("names", F.coalesce(_named(F.col("pairs"), bucket_bits), "names")).drop("pairs")
        named = _with_places(joined, parts.withColumn("bucket", _bucket(F.col("content"), bucket_bits)))
        longest = (longest + 1) // 2
    return named.select("row", "id", "n_chars", F.get("names", F.lit(0)).alias("name"), "text_sha256")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """For every row, the row of the same text that stays: the one with the largest id.

    Columns: ``row``, ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Null ids count as smallest; of rows with the same id and text the last one
    stays.  Empty texts and nulls are one group.  An empty table gives no rows.
    """
    return _marked(numbered(docs.select(id_col, text_col)), id_col, text_col, **options)


def _marked(rows: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    named = materialize(name_texts(rows, id_col, text_col, **options), "identities")
    groups = named.groupBy("n_chars", "name").agg(
        F.max(F.struct("id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size")
    )
    marked = spread_left_join(named, groups.where("group_size > 1"), ["n_chars", "name"])
    return marked.select(
        "row",
        "id",
        F.when(F.col("stays").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("stays.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged."""
    rows = numbered(docs)
    dropped = _marked(rows, id_col, text_col).where("NOT kept").select(F.col("row").alias("__row"))
    return rows.join(dropped, "__row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the equal document that stays, the size of its group and its text's SHA-256."""
    marked = exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
