"""Dense surrogate keys without a single-partition window, and keys that two tables share.

A global ``row_number()`` sends every row to one task.  Instead the input is
materialised (so its partitions and row order are fixed), each partition is
counted, and each row's key is its partition's running offset plus its
position inside the partition.  Only one count per partition reaches the
driver-side plan, as a table of at most ``numPartitions`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.materialize import BROADCAST_KEYS, dealt_by_key


def assign_dense_keys(df: DataFrame, key: str, start: int = 1,
                      order_by: Sequence[str] | None = None,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` = distinct integers ``start .. start + n - 1``.

    With ``order_by`` the keys follow that order (NULLs first, binary string
    order); otherwise the order is unspecified but stable for the returned
    DataFrame.  ``start`` lets new members continue after existing keys.
    The input is materialised first, so every evaluation of the result
    gives the same keys.
    """
    if order_by:
        ranged = (df.repartitionByRange(num_partitions, *order_by) if num_partitions
                  else df.repartitionByRange(*order_by))
        df = ranged.sortWithinPartitions(*order_by)
    fixed = df.checkpoint(eager=True)
    tagged = (fixed.withColumn("_pid", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_pos").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = (offsets.withColumn("_start", F.lit(int(start)).cast("long"))
                      .select("_pid", "_first", "_offset", "_start"))
    keyed = (tagged.join(F.broadcast(offsets), "_pid")
                   .withColumn(key, (F.col("_start") + F.col("_offset")
                                     + F.col("_pos") - F.col("_first")).cast("long"))
                   .drop("_pid", "_pos", "_first", "_offset", "_start"))
    return keyed.select(key, *fixed.columns)


def common_keys(stored: DataFrame, arrived: DataFrame, key: str, max_broadcast: int = BROADCAST_KEYS) -> DataFrame:
    """The distinct values of ``key`` that both tables hold.

    Up to ``max_broadcast`` arrived keys are sent to the stored ones.  With
    more, the keys of both tables are shuffled, but no other column is.
    """
    stored, arrived = stored.select(key), arrived.select(key)
    if arrived.count() <= max_broadcast:
        return stored.join(F.broadcast(arrived), key, "left_semi").distinct()
    both = stored.withColumn("_new", F.lit(False)).union(arrived.withColumn("_new", F.lit(True)))
    return (dealt_by_key(both, [key]).where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.bool_or("_new").alias("_arrived"), F.bool_and("_new").alias("_only_arrived"))
            .where("_arrived and not _only_arrived").select(key))
