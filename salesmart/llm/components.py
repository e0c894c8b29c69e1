"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import written


def _towards_least(edges: DataFrame, small: bool) -> DataFrame:
    """Tie every node's larger (or, with `small`, smaller) neighbours to the least node around it."""
    if small:
        sides = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    least = sides.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    if not small:  # written first, so that the join can split the neighbours of one node
        least = written(least, "least")
    tied = sides.join(least, "node")
    out = tied.select(F.col("other").alias("a"), F.col("least").alias("b"))
    out = out.union(least.select("node", "least")) if small else tied.filter("other > node").select("other", "least")
    return out.toDF("a", "b").filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of `edges` (a, b: longs); a component is named by its least node.

    Alternates two star operations until every node hangs on its component's
    least one; each step is written out, and the number of steps grows with the
    logarithm of the longest path.
    """
    edges = written(edges.toDF("a", "b").filter("a != b").distinct(), "links")
    mark = None
    while True:
        edges = written(_towards_least(_towards_least(edges, small=False), small=True), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        mark = now
