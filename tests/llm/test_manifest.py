"""Manifest and proofs against a plain tree.  All rows are made up for the tests."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from forecourt.llm.manifest import build_manifest, fold, inclusion_proofs
from forecourt.llm.queries import check_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))
    return digest(*values)


def plain_tree(names):
    """The last node, and per leaf its siblings (before, after) from below."""
    paths, under = [[] for _ in names], [[i] for i in range(len(names))]
    while len(names) > 1:
        runs = [range(i, min(i + 8, len(names))) for i in range(0, len(names), 8)]
        for run in runs:
            for i in run:
                for at in under[i]:
                    paths[at].append(("".join(names[run.start:i]), "".join(names[i + 1:run.stop])))
        under = [[at for i in run for at in under[i]] for run in runs]
        names = [digest(*names[run.start:run.stop]) for run in runs]
    return names[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf(*r[:5]) for r in groups[g]]) for g in langs]
    root, above = plain_tree([t[0] for t in trees])
    for lang, (subroot, paths), top in zip(langs, trees, above):
        for row, path in zip(groups[lang], paths):
            changed = row[1]
            if changed and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                changed = "".join(c.lower() if "A" <= c <= "Z" else c for c in changed)
            node = leaf(row[0], changed, *row[2:5])
            for before, after in path + top:
                node = digest(before, node, after)
            yield (row[0], leaf(*row[:5]), subroot, root, digest(*(b + a for b, a in path + top)), node, node == root)


@pytest.mark.parametrize("sizes", [[1], [1, 1, 9], [8, 0, 65, 2], [1] * 9 + [130]])
def test_proofs_match_a_plain_tree(spark, sizes):
    rng = random.Random(len(sizes))
    langs = [None, "", "en", "ÉN", "en2", "de", "ru", "日", "x", "y"]
    texts = [None, "", "Plain É Text", "lower", "long " * 5000]
    rows = [(None, rng.choice(texts), lang, rng.choice([None, "web"]), rng.choice([None, 3]), "clash")
            for lang, n in zip(langs, sizes) for _ in range(n)]
    ids = rng.sample(range(-5, 5000), len(rows))
    rows = [(i, *r[1:]) for i, r in zip(ids, rows)]
    rng.shuffle(rows)
    got = check_proofs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_repeated_rows_are_separate_leaves(spark):
    rows = [(1, "Same", "en", "s", 4, "")] * 70 + [(None, "No id", None, "s", 5, "")] * 3
    got = check_proofs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(rows)))
    assert check_proofs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_few_leaves_can_be_asked_for(spark):
    rows = spark.range(300).select("id", F.when(F.col("id") < 250, "a").otherwise("b").alias("part"),
                                   F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    manifest = build_manifest(rows, "part", "id")
    proofs = inclusion_proofs(manifest, manifest.leaves.where("id in (0, 77, 299)"))
    assert {(r["id"], r["at"]) for r in proofs.select("id", fold("leaf", "path").alias("at")).collect()} == {
        (i, manifest.root) for i in (0, 77, 299)}
