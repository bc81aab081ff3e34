"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledeworks.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a long, b long) to the smallest node that
    it can reach: columns node, root.

    Every round sends each node to its smallest neighbour and contracts the
    graph, so the edges shrink fast and a node with very many edges is gone
    after the first round.  Rounds are cut by checkpoints in the shared
    folder; nothing is gathered outside Spark.  Nodes without an edge to
    another node give no row."""
    shared_dir(edges.sparkSession)
    steps = []
    edges = edges.where("a <> b").distinct().checkpoint()
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")).checkpoint()
        steps.append(step)
        ends = edges.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b")
        edges = ends.select(F.col("x").alias("a"), F.col("y").alias("b")).where("a <> b").distinct().checkpoint()
    if not steps:
        return edges.toDF("node", "root")
    found = steps.pop()
    while steps:
        later = found.toDF("root", "last")
        found = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
