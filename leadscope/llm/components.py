"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.chunks import staged


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``a, b`` edges; a component is named by its smallest node.

    In every step each node moves to the smallest of itself and its neighbours,
    and the edges move along.  Edges within one node disappear; a star is gone
    after two steps, and long chains shrink by a constant factor a step.
    """
    edges = staged(edges.select("a", "b").where("a <> b").distinct(), "edges")
    placed = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("to")), "moves")
        if placed is None:
            placed = moved.withColumnRenamed("to", "component")
        else:
            step = moved.select(F.col("node").alias("component"), "to")
            placed = placed.join(step, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        a, b = (moved.select(F.col("node").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab")
        edges = staged(
            edges.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct(),
            "edges",
        )
        if edges.isEmpty():
            return staged(placed, "components")
