"""Top-k with ties, per group or over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], score: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows of the group with a larger score) is <= k."""
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_k_global(df: DataFrame, score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked <= k over the whole table, ties at the boundary kept.

    The k-th largest score comes from a distributed top-k (each partition
    keeps its k best, then they are merged), so no task sees every row.
    Only rows scoring at least that value are ranked, in one small window.
    """
    kth = (df.select(score).where(F.col(score).isNotNull())
             .orderBy(F.col(score).desc()).limit(k)
             .agg(F.min(score).alias("v")).first()["v"])
    if kth is None:
        return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    best = df.where(F.col(score) >= F.lit(kth))
    return best.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(score).desc())))
