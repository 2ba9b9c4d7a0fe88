"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.materialize import materialize

MAX_ROUNDS = 100


def components_of_edges(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges`` (``a``, ``b``): the
    smallest node reachable from it.

    Every round a node takes the smallest label among its neighbours, then
    the label of that label, which halves the remaining distance.  Each round
    is written out, so no lineage builds up; the loop ends when nothing
    changes.  Per-node minima combine before the shuffle, so a node with very
    many neighbours is no hot spot.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "component_edges")
    state = materialize(both.groupBy("a").agg(F.min("b").alias("b"))
                            .select(F.col("a").alias("node"), F.least("a", "b").alias("label")), "component_labels")
    for _ in range(MAX_ROUNDS):
        seen = (both.join(state, both["b"] == state["node"])
                    .groupBy("a").agg(F.min("label").alias("seen")))
        lowered = (state.join(seen, state["node"] == seen["a"])
                        .select("node", F.col("label").alias("old"), F.least("label", "seen").alias("label")))
        via = state.select(F.col("node").alias("label"), F.col("label").alias("via"))
        state = materialize(lowered.join(via, "label", "left")
                                   .select("node", "old", F.least("label", "via").alias("label")), "component_labels")
        if state.where("label <> old").isEmpty():
            return state.select("node", "label")
        state = state.select("node", "label")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
