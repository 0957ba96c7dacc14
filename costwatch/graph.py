"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costwatch.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every end of an edge; ``component`` is one of its nodes.

    ``edges`` has two columns of one type; direction, loops and repeats don't
    matter, and edges with a NULL end are ignored. Each round contracts every
    node into the neighbour (or itself) that a fresh random order puts first,
    which leaves about half of the nodes, so even a long chain takes a number of
    rounds in the order of the logarithm of its length. All joins shuffle, since
    broadcasts of every round would pile up in the driver's memory.
    """
    a, b = edges.columns
    left = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    every = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    moves = []
    while not left.isEmpty():
        def order(c: str, turn: int = len(moves)) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), c), F.col(c).alias("to"))

        near = left.select("a", "b").union(left.select("b", "a"))
        to = near.groupBy("a").agg(F.min(order("b")).alias("first")) \
            .select(F.col("a").alias("node"), F.least("first", order("a"))["to"].alias("to"))
        to = materialize(to).hint("shuffle_hash")
        moves.append(to)
        left = materialize(left.join(to.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
                           .join(to.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
                           .where("a2 <> b2")
                           .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
    found = every.withColumn("component", F.col("node"))
    for to in moves:
        found = found.join(to.withColumnRenamed("node", "component"), "component", "left") \
            .select("node", F.coalesce("to", "component").alias("component"))
    return found
