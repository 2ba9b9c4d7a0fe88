"""Stationary distribution of a damped random walk over a sparse graph.

``share(b) = (1 - d) / N + d * sum_a share(a) * P(a, b)``, where a state
without outgoing transitions moves uniformly to all N states.  With uniform
teleport and uniform redistribution from such states, the fixed point is
the normalised solution of the sparse linear system ``x = d * P^T x + 1``
(P without rows for those states), so each Jacobi step is one join of x
with the transitions and one aggregation per target state, with no global
sum inside the loop.  Steps are chained several per job and x is
checkpointed between jobs; iteration stops when the largest relative change
of the normalised shares over a job is below the tolerance.  The shares
converge at the rate of the walk's second eigenvalue times d, much faster
than x itself.  No dense N x N matrix is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DAMPING = 0.85
TOLERANCE = 1e-9
STEPS_PER_JOB = 10
MAX_STEPS = 4000


def stationary_shares(states: DataFrame, transitions: DataFrame, damping: float = DAMPING,
                      tolerance: float = TOLERANCE, max_steps: int = MAX_STEPS) -> DataFrame:
    """``(state, share)`` at the fixed point.

    ``states`` has one column ``state``; ``transitions`` has ``src``, ``dst``
    and ``p`` (each source's probabilities sum to 1).
    """
    nodes = states.select("state").distinct().checkpoint(eager=True)
    # A zero-weight self edge makes every state a target, so x keeps all states.
    edges = (transitions.select("src", "dst", (F.lit(damping) * F.col("p").cast("double")).alias("w"))
             .unionByName(nodes.select(F.col("state").alias("src"), F.col("state").alias("dst"),
                                       F.lit(0.0).alias("w")))
             .checkpoint(eager=True))
    edges = edges
    x = nodes.select("state", F.lit(1.0).alias("x")).checkpoint(eager=True)
    everyone = Window.partitionBy()
    steps = 0
    while steps < max_steps:
        previous = x
        for _ in range(STEPS_PER_JOB):
            x = (x.join(edges, x["state"] == edges["src"])
                  .groupBy(F.col("dst").alias("state"))
                  .agg((F.lit(1.0) + F.sum(F.col("x") * F.col("w"))).alias("x")))
        x = x.checkpoint(eager=True)
        steps += STEPS_PER_JOB
        delta = (x.join(previous.withColumnRenamed("x", "_p"), "state")
                  .select((F.col("x") / F.sum("x").over(everyone)).alias("_s"),
                          (F.col("_p") / F.sum("_p").over(everyone)).alias("_p"))
                  .agg(F.max(F.abs(F.col("_s") - F.col("_p")) / F.col("_s")).alias("d"))
                  .first()["d"])
        if delta is None or delta < tolerance:
            break
    else:
        raise RuntimeError(f"shares did not settle within {max_steps} steps")
    total = F.sum("x").over(Window.partitionBy())
    return x.select("state", (F.col("x") / total).alias("share"))
