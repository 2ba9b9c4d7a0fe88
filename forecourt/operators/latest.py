"""Keep the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.materialize import BROADCAST_KEYS, dealt_by_key, materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   tie_breakers: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Written as ``row_number() = 1`` over a window on the key, which Spark
    plans as a per-partition group limit before the shuffle and a final
    limit after it, so repeated versions are dropped map-side.  Rows that
    tie on ``order_col`` and ``tie_breakers`` must be identical for the
    result to be independent of input order.
    """
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def latest_of_few_repeats(df: DataFrame, key: str, order_col: str, max_repeated: int = BROADCAST_KEYS) -> DataFrame:
    """:func:`latest_per_key` for a stored table in which most keys have one row.

    The keys alone are grouped first.  Only rows of repeated keys are then
    shuffled and sorted; all others pass as they are.  With more than
    ``max_repeated`` repeated keys, all rows are ranked.
    """
    repeated = materialize(dealt_by_key(df.select(key), [key]).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                             .where("_rows > 1").select(key), "repeated_keys")
    if repeated.count() > max_repeated:
        return latest_per_key(df, [key], order_col)
    # Rows without a key match nothing, so they are ranked with the repeated ones.
    single = df.where(F.col(key).isNotNull()).join(F.broadcast(repeated), key, "left_anti")
    several = df.join(F.broadcast(repeated), key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return single.unionByName(latest_per_key(several, [key], order_col)).select(*df.columns)
