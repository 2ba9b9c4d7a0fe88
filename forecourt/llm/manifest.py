"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Every row is a leaf, named by its digest.  Each ``FANOUT`` consecutive leaves
of a group have a parent, whose name is the digest of its children's names,
and so on up to one node per group; the groups' nodes have parents in the same
way, up to the root.  The manifest stores the graph as records from a digest
to its children, one table per level.

A leaf's rank, written in base ``FANOUT``, is its way down from the root.
Requests go down together: a level's table is joined once with the nodes that
requested leaves lie under, so no node is met by more than one row, however
many leaves are below it.  On the way each node notes the children it does not
go on to.  Read from the leaf upwards, these notes are the proof: with them the
root can be computed again from the leaf alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.ordering import place_in_order
from forecourt.operators.materialize import materialize

FANOUT = 8
# Siblings before and after a node, of one level.
PATH = "array<struct<before: string, after: string>>"


@dataclass
class Manifest:
    """``leaves`` has ``branch`` and ``rank`` beside the columns given.

    ``records[h]`` has the nodes ``h + 1`` levels above the leaves: ``digest``
    and ``children``.  ``branches`` has for each group its node, its number of
    levels and its rank among the groups; ``top`` the records above these.
    """

    leaves: DataFrame
    records: list[DataFrame]
    branches: DataFrame
    top: list[DataFrame]
    root: str | None


def digest_of(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself; ``-`` for null."""
    text = [v.cast("string") for v in values]
    return digest_of(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def levels_above(leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Records per level over ``(branch, rank, digest, size)``, and each
    branch's last node with its number of levels.  ``size`` is the number of
    the branch's nodes on the level."""
    nodes, records, tops = leaves.select("branch", "rank", "digest", "size"), [], []
    while not nodes.isEmpty():
        tops.append(nodes.where("size = 1").select("branch", "digest", F.lit(len(records)).alias("levels")))
        children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        nodes = materialize(
            nodes.where("size > 1").groupBy("branch", F.expr(f"rank div {FANOUT}").alias("rank"))
                 .agg(children.alias("children"), F.expr(f"(max(size) + {FANOUT - 1}) div {FANOUT}").alias("size"))
                 .withColumn("digest", F.sha2(F.concat_ws("", "children"), 256)), name)
        records.append(nodes.select("digest", "children"))
    last = leaves.select("branch", "digest", F.lit(0).alias("levels")).limit(0)
    for top in tops:
        last = last.union(top)
    return records[:-1], materialize(last, f"{name}_tops")


def build_manifest(rows: DataFrame, group: str, order: str) -> Manifest:
    """The manifest of ``rows``, whose column ``leaf`` holds their digests.

    Leaves are ordered by ``order`` within each ``group``; rows that tie are
    ordered by their digests.  Groups are ordered by the bytes of their names,
    null first.  An empty table has no root.
    """
    branch = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = place_in_order(rows.withColumn("branch", branch), "branch", [order, "leaf"])
    leaves = materialize(placed.withColumnsRenamed({"position": "rank", "group_rows": "size"}), "manifest_leaves")
    records, tops = levels_above(leaves.withColumn("digest", F.col("leaf")), "manifest")
    groups = place_in_order(tops.withColumn("all", F.lit("")), "all", ["branch"])
    branches = groups.select("branch", "digest", "levels", F.col("position").alias("rank"), F.col("group_rows").alias("size"))
    top, root = levels_above(branches.withColumn("branch", F.lit("")), "manifest_top")
    found = root.first()
    return Manifest(leaves, records, branches, top, found and found["digest"])


def go_down(nodes: DataFrame, records: DataFrame, wanted: DataFrame) -> DataFrame:
    """From ``nodes`` (``branch, rank, digest, path``) to those of their
    children that are ``wanted`` (``branch, rank`` and other columns), with the
    other children noted in front of the path."""
    parents = (nodes.join(records.dropDuplicates(["digest"]), "digest")
                    .select("branch", F.col("rank").alias("parent"), "children", F.col("path").alias("above")))
    digit = F.pmod("rank", F.lit(FANOUT)).cast("int")

    def names(start: Column, length: Column) -> Column:
        return F.concat_ws("", F.slice("children", start, length))

    step = F.struct(names(F.lit(1), digit).alias("before"), names(digit + 2, F.lit(FANOUT)).alias("after"))
    others = [c for c in wanted.columns if c != "digest"]
    return (wanted.withColumn("parent", F.expr(f"rank div {FANOUT}")).join(parents, ["branch", "parent"])
                  .select(*others, F.get("children", digit).alias("digest"), F.concat(F.array(step), "above").alias("path")))


def inclusion_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (``branch``, ``rank`` and any other columns of leaves) plus
    ``subroot``, the node of the leaf's group, and ``path``: per level from the
    leaf to the root, the digests ``before`` and ``after`` it, joined."""
    columns = ["branch", "rank", "digest", "path"]

    def above(leaves: DataFrame, height: int) -> DataFrame:
        return leaves.select("branch", F.expr(f"rank div {FANOUT ** height}").alias("rank")).distinct()

    branches = manifest.branches.join(requests.select("branch").distinct(), "branch", "left_semi")
    groups = branches.select(F.lit("").alias("branch"), "rank")
    nodes = requests.sparkSession.createDataFrame([("", 0, manifest.root, [])], f"branch string, rank long, digest string, path {PATH}")
    for height in reversed(range(len(manifest.top))):
        nodes = go_down(nodes, manifest.top[height], above(groups, height)).select(*columns)
    starts = materialize(branches.join(nodes.select("rank", "path"), "rank").select(
        "branch", F.lit(0).cast("long").alias("rank"), "digest", "path", "levels"), "proof_starts")
    top = len(manifest.records)
    nodes = starts.where(F.col("levels") == top).select(*columns)
    for height in reversed(range(1, top)):
        below = go_down(nodes, manifest.records[height], above(requests, height)).select(*columns)
        nodes = materialize(below.union(starts.where(F.col("levels") == height).select(*columns)), "proof_nodes")
    alone = requests.join(starts.where("levels = 0").select("branch", "path"), "branch").select(*requests.columns, "path")
    found = alone if top == 0 else go_down(nodes, manifest.records[0], requests).select(*requests.columns, "path").union(alone)
    return found.join(starts.select("branch", F.col("digest").alias("subroot")), "branch")


def siblings(path: Column | str) -> Column:
    """All digests of a proof, joined from the leaf's level upwards."""
    return F.concat_ws("", F.transform(path, lambda level: F.concat(level["before"], level["after"])))


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: digest_of(level["before"], node, level["after"]))
