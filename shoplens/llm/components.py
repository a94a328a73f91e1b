"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Each end of the edges (a, b) with the id of its component, as (node, component).

    Every node moves to its smallest neighbour and edges follow, which keeps
    what is connected and leaves fewer nodes each time, until no edge is left.
    Edges may repeat, run either way or join a node to itself.
    """
    moves = []
    while not moves or not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = written(both.groupBy("a").agg(F.min("b").alias("to")).select(
            F.col("a").alias("node"), F.least("a", "to").alias("component")), "components")
        moves.append(move)
        ends = edges.select("a", "b")
        for end in ("a", "b"):
            ends = ends.join(move.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")), end)
        edges = written(ends.select(F.col("_a").alias("a"), F.col("_b").alias("b")).filter("a <> b").distinct(), "edges")
    found = moves[0]
    for move in moves[1:]:
        later = move.select(F.col("node").alias("component"), F.col("component").alias("_to"))
        found = found.join(later, "component", "left").select("node", F.coalesce("_to", "component").alias("component"))
    return found
