"""Connected components of a graph held as a table of edges, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import written


def _star(edges: DataFrame, smaller: bool) -> DataFrame:
    """Ties each node's larger (or smaller) neighbours to the smallest node it knows."""
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
    if smaller:
        around = around.where("next < node")
    else:
        around = around.union(around.select("next", "node"))
    least = around.groupBy("node").agg(F.min("next").alias("low")).withColumn("low", F.least("low", "node"))
    joined = around.join(least, "node")
    if smaller:
        out = joined.select(F.col("next").alias("a"), F.col("low").alias("b")).union(least.select("node", "low"))
    else:
        out = joined.where("next > node").select(F.col("next").alias("a"), F.col("low").alias("b"))
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of every node that isn't itself the smallest.

    ``edges`` has a and b, both long. Returns node and root. The number of
    rounds grows with the logarithm of a component's size; no node's
    neighbours are gathered, only their minimum.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = written(edges, "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        edges = written(_star(written(_star(edges, smaller=False), "components"), smaller=True), "components")
