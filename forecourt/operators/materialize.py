"""Materialise an intermediate result as Parquet in the shared work folder.

``checkpoint()`` keeps the physical partitioning the plan reported, which
after adaptive partition coalescing may not match the stored partitions
when the result is later joined with itself.  Writing Parquet into a fresh
folder under the session's checkpoint folder cuts the lineage the same way
and reads back without any partitioning claim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import new_run_dir

# Up to so many keys of fixed width are sent to every task.
BROADCAST_KEYS = 4_000_000

# So many keys are grouped by one task.
KEYS_PER_TASK = 500_000


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a new folder in the work area and read it back."""
    path = new_run_dir(df.sparkSession, f"stages/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dealt_by_key(df: DataFrame, keys: Sequence[str], rows_per_task: int = KEYS_PER_TASK) -> DataFrame:
    """Stored rows of few columns, those with equal ``keys`` in one partition, to be grouped by them.

    Spark sizes partitions by their compressed bytes, and a few MB of keys
    are millions of groups in memory.  Here the number of partitions follows
    the number of rows, so what a task holds does not grow with the table.
    """
    parts = -(-df.count() // rows_per_task)
    return df.repartition(parts, *keys) if parts > 1 else df


def lookup_side(members: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Stored ``members`` with unique keys, marked as the side of a join to look up.

    Few are broadcast.  More are shuffled and hashed, so the other side is
    not sorted and a key that most of its rows share takes no more memory.
    """
    return F.broadcast(members) if members.count() <= max_rows else members.hint("shuffle_hash")
