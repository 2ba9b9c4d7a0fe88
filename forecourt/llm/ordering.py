"""Positions and running sums over very large groups.

``row_number()`` or a running ``sum()`` over ``Window.partitionBy(group)``
sends a whole group to one task.  Here rows are range-partitioned on
(group, order), which cuts a large group into pieces; every piece is
numbered on its own and shifted by the totals of the group's earlier
pieces, of which there is one small row per piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.materialize import materialize


def place_in_order(rows: DataFrame, group: str, order: Sequence[str], value: str | None = None) -> DataFrame:
    """``rows`` plus ``position`` (from 0 within the group) and ``group_rows``.

    With ``value``, also ``before`` (sum of ``value`` over the group's earlier
    rows) and ``group_total``.  ``group`` must not be null.  Rows that tie in
    ``order`` get distinct positions in no particular order.  The result is
    read from written files, so every use of it sees the same positions.
    """
    amount = F.col(value) if value else F.lit(0).cast("long")
    ranged = (rows.withColumn("tie", F.monotonically_increasing_id())
                  .repartitionByRange(group, *order, "tie")
                  .withColumn("piece", F.spark_partition_id()))
    fixed = materialize(ranged, "ordered")
    in_piece = Window.partitionBy(group, "piece").orderBy(*order, "tie")
    earlier = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    pieces = (fixed.groupBy(group, "piece")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amount"))
                   .select(group, "piece",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                           F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("amount_before"),
                           F.sum("n").over(whole).alias("group_rows"),
                           F.sum("amount").over(whole).alias("group_total")))
    numbered = fixed.select("*", (F.row_number().over(in_piece) - 1).alias("nth"),
                            (F.sum(amount).over(in_piece.rowsBetween(Window.unboundedPreceding, 0)) - amount)
                            .alias("amount_in_piece"))
    placed = numbered.join(pieces, [group, "piece"])
    columns = [*rows.columns, (F.col("rows_before") + F.col("nth")).alias("position"), "group_rows"]
    if value:
        columns += [(F.col("amount_before") + F.col("amount_in_piece")).alias("before"), "group_total"]
    return placed.select(*columns)
