"""Exact duplicates by counting quotient filters.

A counting quotient filter keeps a multiset of fingerprints compactly: a
fingerprint is split into a quotient, which names a slot range, and a
remainder, and every quotient holds its remainders sorted with their
counts.  Two such filters merge without loss, by merging sorted remainders
and adding counts.

Each input partition builds the filter of its own texts and hands it on cut
into segments of quotients; segments are merged across partitions.  Only
documents whose fingerprint has a count above one can have a duplicate;
their texts are compared byte by byte, by grouping on the text itself.  All
others are settled by the filter alone and their texts never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.materialize import materialize

ROWS_PER_SEGMENT = 100_000
REMAINDER_BITS = 40


def build_filter(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quotients, sorted remainders and counts of 64-bit fingerprints."""
    values, counts = np.unique(fingerprints.astype(np.int64).view(np.uint64), return_counts=True)
    return values >> np.uint64(REMAINDER_BITS), values & np.uint64((1 << REMAINDER_BITS) - 1), counts


def merge_filters(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the concatenated runs of several filters; counts of equal entries add up."""
    order = np.lexsort((remainders, quotients))
    q, r, c = quotients[order], remainders[order], counts[order]
    first = np.flatnonzero(np.r_[True, (q[1:] != q[:-1]) | (r[1:] != r[:-1])]) if len(q) else np.array([], int)
    return q[first], r[first], np.add.reduceat(c, first) if len(first) else c


def repeated_fingerprints(fingerprints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``(fingerprint,)`` of every 64-bit value that occurs more than once."""
    segments = max(1, fingerprints.count() // ROWS_PER_SEGMENT)

    def partition_filter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [build_filter(b[column].to_numpy()) for b in batches]
        if not own:
            return
        q, r, c = merge_filters(*(np.concatenate(x) for x in zip(*own)))
        segment = (q % np.uint64(segments)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        cuts = np.flatnonzero(np.diff(segment[order])) + 1
        parts = [x for x in np.split(order, cuts) if len(x)]
        yield pd.DataFrame({"segment": [int(segment[p[0]]) for p in parts],
                            "quotients": [q[p].astype("<u4").tobytes() for p in parts],
                            "remainders": [r[p].astype("<u8").tobytes() for p in parts],
                            "counts": [c[p].astype("<i8").tobytes() for p in parts]})

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        q = np.frombuffer(b"".join(group["quotients"]), "<u4").astype(np.uint64)
        r = np.frombuffer(b"".join(group["remainders"]), "<u8")
        q, r, c = merge_filters(q, r, np.frombuffer(b"".join(group["counts"]), "<i8"))
        value = (q << np.uint64(REMAINDER_BITS)) | r
        return pd.DataFrame({"fingerprint": value[c > 1].view(np.int64)})

    filters = fingerprints.select(column).mapInPandas(
        partition_filter, "segment long, quotients binary, remainders binary, counts binary")
    return filters.groupBy("segment").applyInPandas(merged, "fingerprint long")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Which document of each group of equal texts stays.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    One row per document: ``doc_id``, ``keep_id`` (the largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.  Texts are compared
    as they are; null counts as empty.  Of rows that repeat both id and
    text, one is kept.  A group without any id keeps one row, with a null
    ``keep_id``.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("fingerprint"))
    repeated = materialize(repeated_fingerprints(rows.select("fingerprint")), "repeated_fingerprints")
    groups = (rows.join(repeated, "fingerprint", "left_semi")
                  .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                  .where("group_size > 1")
                  .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    # Rows repeating id and text are counted together, and told apart again at the end.
    distinct = (rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
                    .groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("repeats")))
    settled = distinct.join(groups, "digest", "left").select(
        "doc_id", "digest", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
        .alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))).alias("repeat"))
    return settled.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
