"""Connected components of large link tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import stored


def connected(links: DataFrame) -> DataFrame:
    """Component of every node of a link table with columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node that links reach.
    Each round, every node joins its neighbour (or itself) of the lowest
    random priority and the links are drawn anew between the joined nodes, so
    the graph shrinks by a constant share a round, chains included. A node's
    neighbours are reduced before the shuffle; none is gathered in one place.
    """
    links = links.where("a <> b")
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    moves = []
    while not edges.isEmpty():
        priority = lambda name: F.xxhash64(F.lit(len(moves)), name)
        best = F.min(F.struct(priority("b").alias("p"), F.col("b").alias("to"))).alias("best")
        lower = F.col("best.p") < priority("a")
        moves.append(stored(edges.groupBy("a").agg(best).select("a", F.when(lower, F.col("best.to")).otherwise(F.col("a")).alias("to")), "moves"))
        other = moves[-1].select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        edges = edges.join(moves[-1], "a").join(other, "b").where("to <> b_to").select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct()
        edges = stored(edges, "links")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("a").alias("to"), F.col("to").alias("root"))
        roots = moves.pop().join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    roots = stored(roots, "roots")
    return roots.join(roots.groupBy("to").agg(F.min("a").alias("component")), "to").select(F.col("a").alias("node"), "component")
