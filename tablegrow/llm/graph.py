"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegrow.llm.joining import spread_left_join
from tablegrow.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``.  In each round every node joins the
    neighbour that comes first in a random order and the graph shrinks to the nodes
    joined, until no link is left; the number of rounds grows with the logarithm
    of the longest path.  Links and labels stay in tables throughout.
    """
    edges = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    both = edges.union(edges.select("b", "a"))
    roots = both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("place"), c.alias("node"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("near"))
        joined = materialize(
            first.select(F.col("a").alias("from"), F.least("near", order(F.col("a")))["node"].alias("to")), "joined"
        )
        roots = materialize(
            spread_left_join(roots, joined.withColumnRenamed("from", "root"), ["root"])
            .select("node", F.coalesce("to", "root").alias("root")),
            "roots",
        )
        for end in ("a", "b"):
            edges = spread_left_join(edges, joined.withColumnRenamed("from", end), [end]).withColumn(end, F.col("to")).drop("to")
        edges = materialize(edges.where("a <> b").select("a", "b").distinct(), "links")
        turn += 1
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return spread_left_join(roots, smallest, ["root"]).select("node", "component")
