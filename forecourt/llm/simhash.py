"""Near duplicates by SimHash and a vantage-point tree.

A text's fingerprint has 64 bits; two fingerprints are linked when few bits
differ.  Linked pairs are searched with a vantage-point tree: a node splits
the fingerprints by their Hamming distance to a vantage point, near ones to
one side and far ones to the other, and the leaves are the shards of the
search.  By the triangle inequality a fingerprint whose distance is within
``max_bits`` of the node's radius can have partners on both sides and is
sent to both; all others follow one side only.  So every linked pair meets
in the shard of one of the two, where all pairs are compared exactly.

The tree is built on a bounded sample (``SAMPLE`` fingerprints), which only
decides how evenly the shards are filled; every fingerprint is routed
through it.  Copies of a text are one fingerprint, and a crowded shard is
compared in blocks of bounded size.  A block returns a spanning forest of
its links instead of all of them, which keeps the result linear in a group
of near copies and loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from forecourt.llm.components import components_of_edges
from forecourt.operators.materialize import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SAMPLE = 65_536
ROWS_PER_SHARD = 4_096
BLOCK = 16_384
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Words are runs without ASCII white space after lower-casing A-Z.  A bit is
    1 if it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = b"".join(map(partial(xxhash.xxh64_digest, seed=HASH_SEED), shingles))
    values = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(values[i:i + 65_536], axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(values), 65_536))
    return int.from_bytes(np.packbits(ones * 2 > len(values)).tobytes(), "big", signed=True)


@pandas_udf(LongType())
def fingerprint_column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint(t) for t in batch], dtype="int64")


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


@dataclass
class Node:
    """A split of the tree: distances up to ``radius`` go near, others far."""

    vantage: np.uint64
    radius: int
    near: Node | int
    far: Node | int


def build_tree(sample: np.ndarray, leaves: int, seed: int = 0) -> Node | int:
    """A tree with about ``leaves`` leaves, numbered from 0; a single leaf is 0."""
    rng = np.random.default_rng(seed)
    count = iter(range(1 << 62))

    def grow(points: np.ndarray, leaves: int) -> Node | int:
        if leaves < 2 or len(points) < 4:
            return next(count)
        best = None
        # Of some candidates, the vantage point with the fewest points at its boundary.
        for vantage in rng.choice(points, size=min(8, len(points)), replace=False):
            d = distance(points, vantage)
            radius = int(np.median(d))
            if d.max() == radius:
                radius -= 1
            if radius < d.min():
                continue
            crossing = np.count_nonzero(np.abs(d - (radius + 0.5)) < MAX_BITS)
            if best is None or crossing < best[0]:
                best = crossing, vantage, radius, d <= radius
        if best is None:
            return next(count)
        _, vantage, radius, near = best
        return Node(vantage, radius, grow(points[near], leaves // 2), grow(points[~near], leaves - leaves // 2))

    return grow(np.unique(sample), leaves)


def route(tree: Node | int, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(index, leaf, is_home)`` of every leaf that a value lies in or whose
    region its ball of ``max_bits`` reaches.  Of two partners, one visits the
    other's home: visits go to leaves numbered after the value's own only.
    """
    found: list[tuple[np.ndarray, np.ndarray, int]] = []

    def go(node: Node | int, index: np.ndarray, home: np.ndarray) -> None:
        if not len(index):
            return
        if not isinstance(node, Node):
            found.append((index, home, node))
            return
        d = distance(values[index], node.vantage).astype(np.int64)
        inside = d <= node.radius
        to_near, to_far = d <= node.radius + max_bits, d > node.radius - max_bits
        # A visitor that has turned to a near side before its home is of no use there.
        to_near &= inside | ~home
        go(node.near, index[to_near], (home & inside)[to_near])
        go(node.far, index[to_far], (home & ~inside)[to_far])

    go(tree, np.arange(len(values)), np.ones(len(values), bool))
    return (np.concatenate([i for i, _, _ in found]) if found else np.array([], int),
            np.concatenate([np.full(len(i), leaf) for i, _, leaf in found]) if found else np.array([], int),
            np.concatenate([h for _, h, _ in found]) if found else np.array([], bool))


def linked_forest(rows: np.ndarray, columns: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect exactly what the links between ``rows`` and
    ``columns`` connect: each linked value with the smallest of its group.
    """
    values = np.unique(np.concatenate([rows, columns]))
    r, c = np.searchsorted(values, rows), np.searchsorted(values, columns)
    label = np.arange(len(values))
    step = max(1, (1 << 21) // max(1, len(columns)))
    for at in range(0, len(rows), step):
        i, j = np.nonzero(distance(rows[at:at + step, None], columns[None, :]) <= max_bits)
        a, b = label[r[at + i]], label[c[j]]
        while len(a := a[(apart := a != b)]):
            b = b[apart]
            # Hang the larger label on the smallest that it meets, then follow labels to their end.
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label != label[label]).any():
                label = label[label]
            a, b = label[a], label[b]
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect all values of the column ``fingerprint``
    whose Hamming distance is at most ``max_bits``.  ``distinct`` must be
    stored and hold each value once.
    """
    spark = distinct.sparkSession
    leaves = max(1, distinct.count() // ROWS_PER_SHARD)
    sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()
    tree = spark.sparkContext.broadcast(
        build_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), min(leaves, SAMPLE // 16)))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            index, leaf, home = route(tree.value, values.view(np.uint64), max_bits)
            yield pd.DataFrame({"leaf": leaf, "fingerprint": values[index], "home": home})

    def compared(block: pd.DataFrame) -> pd.DataFrame:
        values = block["fingerprint"].to_numpy(np.int64).view(np.uint64)
        is_row = block["is_row"].to_numpy(bool)
        a, b = linked_forest(values[is_row], values[~is_row], max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    shards = materialize(distinct.select("fingerprint").mapInPandas(placed, "leaf long, fingerprint long, home boolean"),
                         "vantage_shards")
    # Values of a shard meet in a grid of blocks: its own values as rows, all of them as columns.
    blocks = shards.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).cast("int").alias("blocks"))
    spread = (shards.join(blocks, "leaf")
                    .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    cells = (spread.where("home").select("leaf", F.col("own").alias("i"), F.col("other").alias("j"), "fingerprint",
                                         F.lit(True).alias("is_row"))
             .union(spread.select("leaf", F.col("other").alias("i"), F.col("own").alias("j"), "fingerprint",
                                  F.lit(False).alias("is_row"))))
    return cells.groupBy("leaf", "i", "j").applyInPandas(compared, "a long, b long")


def near_duplicates(documents: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the
    smallest ``doc_id`` that is reached over links of at most ``max_bits``
    differing bits, the document's own included; it is null only if no
    document of the component has an id.  Null, empty and blank texts have
    fingerprint zero and are linked like any other.  Repeated rows stay
    repeated; an empty table gives an empty result.
    """
    hashed = materialize(documents.select("doc_id", fingerprint_column("text").alias("fingerprint")), "fingerprints")
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_groups")
    labels = materialize(components_of_edges(linked_fingerprints(distinct, max_bits)), "fingerprint_components")
    labelled = distinct.join(labels, distinct["fingerprint"] == labels["node"])
    component = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    linked = labelled.join(component, "label").select(F.col("fingerprint").alias("linked"), "component_id")
    roots = (distinct.join(linked, distinct["fingerprint"] == linked["linked"], "left")
                     .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return hashed.join(roots, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
