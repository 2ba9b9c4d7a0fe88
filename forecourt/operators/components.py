"""Connected components of records linked by shared attribute values.

Records are linked when they share a value in any of the link columns
(for example an exact name or a normalised phone).  Each record starts with
its own integer id as label; every round

1. takes, per value of each link column, the smallest label of the records
   holding that value (an aggregation with partial combine, so a value held
   by a large share of the records is no hot spot), and lowers each
   record's label to the smallest hub label it sees;
2. follows labels one step (a record adopts the label of its label), which
   halves the remaining distance, as in pointer jumping.

Labels only ever decrease and always name a record of the same component,
so at the fixed point every record carries the smallest id of its
component.  Each round is checkpointed to keep lineage short; the loop ends
when a round changes no label.  No pairs of records are ever enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 200


def component_labels(nodes: DataFrame, node_col: str, link_cols: Sequence[str],
                     max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node_col, label)``: label = smallest node id of the node's component.

    ``nodes`` has one row per node with a unique integer ``node_col`` and
    the link columns; NULL link values link nothing.
    """
    link_cols = list(link_cols)
    state = nodes.select(node_col, *link_cols, F.col(node_col).alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        lowered = state
        for i, col in enumerate(link_cols):
            hub = (state.where(F.col(col).isNotNull()).groupBy(col)
                        .agg(F.min("label").alias(f"_hub{i}")))
            lowered = lowered.join(hub, col, "left")
        hubs = [F.coalesce(F.col(f"_hub{i}"), F.col("label")) for i in range(len(link_cols))]
        lowered = lowered.select(node_col, *link_cols, "label",
                                 F.least(F.col("label"), *hubs).alias("_new"))
        pointers = lowered.select(F.col(node_col).alias("_new"), F.col("_new").alias("_via"))
        jumped = (lowered.join(pointers, "_new", "left")
                         .select(node_col, *link_cols, F.col("label").alias("_old"),
                                 F.least(F.col("_new"), F.coalesce("_via", "_new")).alias("label"))
                         .checkpoint(eager=True))
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        state = jumped.drop("_old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return state.select(node_col, "label")
