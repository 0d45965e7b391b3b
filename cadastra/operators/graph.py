"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.pinning import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    In every turn each node joins the neighbour with the lowest hash, if it is
    lower than its own, and the joined nodes become one.  The hashes are drawn
    anew each time, so long chains of neighbours shrink as fast as others: the
    number of turns grows with the logarithm of the number of nodes.
    """
    left = pin(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    member = left.select(F.col("a").alias("node"), F.col("a").alias("part")).distinct()
    turn = 0
    while not left.isEmpty():
        turn += 1
        key = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("hash"), F.col(c).alias("node"))
        joins = pin(left.groupBy("a").agg(F.min(key("b")).alias("lowest")).select(F.col("a").alias("old"), F.least(key("a"), F.col("lowest"))["node"].alias("new")))
        member = pin(member.join(joins, F.col("part") == F.col("old"), "left").select("node", F.coalesce("new", "part").alias("part")))
        second = joins.select(F.col("old").alias("old_b"), F.col("new").alias("new_b"))
        left = pin(left.join(joins, F.col("a") == F.col("old")).join(second, F.col("b") == F.col("old_b"))
                   .where("new != new_b").select(F.col("new").alias("a"), F.col("new_b").alias("b")).distinct())
    least = member.groupBy(F.col("part").alias("of")).agg(F.min("node").alias("component"))
    return member.join(least, F.col("part") == F.col("of")).select("node", "component")
