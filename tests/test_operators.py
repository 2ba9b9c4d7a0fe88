import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import latest as latest_module
from forecourt.operators.components import component_labels
from forecourt.operators.integrity import (IntegrityError, assert_no_violations, check_foreign_key,
                                           check_length, check_not_null, check_primary_key,
                                           check_unique)
from forecourt.operators.keys import assign_dense_keys, common_keys
from forecourt.operators.latest import latest_of_few_repeats, latest_per_key
from forecourt.operators.markov import stationary_shares
from forecourt.operators.materialize import dealt_by_key, lookup_side, materialize
from forecourt.operators.ranking import top_k_global, top_k_per_group


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_keys_are_one_to_n(spark, parts):
    df = spark.range(0, 1000).repartition(parts).withColumn("v", F.col("id") % 17)
    keyed = assign_dense_keys(df, "k", start=5)
    keys = sorted(r["k"] for r in keyed.collect())
    assert keys == list(range(5, 1005))


def test_dense_keys_follow_order(spark):
    names = ["b", "a", None, "c", "a2"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    keyed = assign_dense_keys(df, "k", order_by=["name"], num_partitions=3)
    got = [r["name"] for r in keyed.orderBy("k").collect()]
    assert got == [None, "a", "a2", "b", "c"]


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_common_keys_are_those_of_both_tables(spark, max_broadcast):
    stored = spark.createDataFrame([(k, "old") for k in (1, 2, 2, 3, None)], "id long, v string")
    arrived = spark.createDataFrame([(k,) for k in (2, 3, 3, 4, 4, None)], "id long")
    both = common_keys(stored, arrived, "id", max_broadcast)
    assert sorted(r["id"] for r in both.collect()) == [2, 3]


def test_latest_per_key(spark):
    rng = random.Random(1)
    rows = [(rng.randint(1, 50), rng.randint(1, 5), rng.random()) for _ in range(400)]
    best = {}
    for k, t, v in rows:
        if k not in best or t > best[k][0] or (t == best[k][0] and v > best[k][1]):
            best[k] = (t, v)
    df = spark.createDataFrame(rows, "k int, t int, v double")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], "t", ["v"]).collect()}
    assert got == best


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_repeated", [0, 100])
def test_latest_of_few_repeats_ranks_only_repeated_keys(spark, max_repeated):
    rows = [(k, 1, f"only {k}") for k in range(100)] + [(7, 3, "newest"), (7, 2, "older"), (8, 0, "older")]
    rows += [(None, 1, "older"), (None, 2, "newest")]
    df = materialize(spark.createDataFrame(rows, "k int, t int, v string"))
    latest = latest_of_few_repeats(df, "k", "t", max_repeated)
    expected = {k: f"only {k}" for k in range(100)} | {7: "newest", None: "newest"}
    got = [(r["k"], r["v"]) for r in latest.collect()]
    assert len(got) == len(expected) and dict(got) == expected
    assert ("LeftAnti" in _plan(latest)) == (max_repeated > 0)


def test_latest_of_few_repeats_groups_ids_in_parts(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(latest_module, "dealt_by_key", lambda df, keys: dealt.append(dealt_by_key(df, keys, 10)) or dealt[-1])
    df = materialize(spark.range(100).select((F.col("id") % 90).alias("k"), F.col("id").alias("t")))
    got = {r["k"]: r["t"] for r in latest_of_few_repeats(df, "k", "t").collect()}
    assert got == {k: k + 90 if k < 10 else k for k in range(90)}
    assert dealt[0].columns == ["k"] and dealt[0].rdd.getNumPartitions() == 10


@pytest.mark.parametrize("max_rows", [0, 10])
def test_lookups_never_sort_the_facts(spark, max_rows):
    facts = materialize(spark.range(1000).select("id", F.lit(3).cast("long").alias("k")))
    members = materialize(spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v")))
    joined = facts.join(lookup_side(members, max_rows), "k", "left")
    assert joined.where("v = 6").count() == 1000
    assert ("ShuffledHashJoin" if max_rows == 0 else "BroadcastHashJoin") in _plan(joined)


def test_groups_of_a_task_do_not_grow_with_the_table(spark):
    for rows, parts in ((50, None), (1000, 10), (4000, 40)):
        keys = materialize(spark.range(rows).select((F.col("id") % 500).alias("k")))
        dealt = dealt_by_key(keys, ["k"], rows_per_task=100)
        assert parts is None or dealt.rdd.getNumPartitions() == parts
        places = dealt.withColumn("part", F.spark_partition_id()).groupBy("k").agg(F.count_distinct("part").alias("n"))
        assert dealt.count() == rows and (parts is None or places.where("n > 1").count() == 0)


def test_references_are_checked_without_sorting(spark):
    parents = materialize(spark.range(10).withColumnRenamed("id", "p"))
    child = materialize(spark.range(1000).select((F.col("id") % 11).alias("c")))
    orphans = check_foreign_key(child, parents, ["c"], ["p"], "child")
    assert [(r["value"], r["rows"]) for r in orphans.collect()] == [("10", 90)]
    assert "Aggregate" not in _plan(orphans).split("BroadcastExchange")[-1]


def _nearest_rank(values, q):
    s = sorted(values)
    import math
    return s[max(1, math.ceil(q * len(s))) - 1]


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 10), ("b", 9), ("c", 9), ("d", 8), ("e", None)], "n string, s int")
    got = sorted((r["n"], r["rank"]) for r in top_k_global(df, "s", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]
    per = spark.createDataFrame([(1, "x", 3), (1, "y", 3), (1, "z", 1), (2, "x", 1)], "y int, m string, u int")
    got = sorted((r["y"], r["m"], r["rank"]) for r in top_k_per_group(per, ["y"], "u", 1).collect())
    assert got == [(1, "x", 1), (1, "y", 1), (2, "x", 1)]


def _components_brute(nodes):
    parent = {n: n for n, _, _ in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for n, a, b in nodes:
        if a is not None:
            by_value[("a", a)].append(n)
        if b is not None:
            by_value[("b", b)].append(n)
    for members in by_value.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n, _, _ in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [(i, f"n{rng.randint(0, 60)}", f"p{rng.randint(0, 80)}" if rng.random() < 0.9 else None)
             for i in range(200)]
    # A long chain: node 300+i shares a name with its predecessor and a phone with its successor.
    nodes += [(300 + i, f"chain{i // 2}" if i % 2 == 0 else f"chain{(i - 1) // 2}",
               f"cp{(i + 1) // 2}") for i in range(40)]
    df = spark.createDataFrame(nodes, "node long, a string, b string")
    got = {r["node"]: r["label"] for r in component_labels(df, "node", ["a", "b"]).collect()}
    assert got == _components_brute(nodes)


def test_stationary_shares_match_power_iteration(spark):
    states = ["a", "b", "c", "d"]
    p = {("a", "b"): 0.5, ("a", "a"): 0.5, ("b", "c"): 1.0, ("c", "a"): 0.2, ("c", "c"): 0.8}
    n, d = len(states), 0.85
    idx = {s: i for i, s in enumerate(states)}
    m = np.zeros((n, n))
    for (a, b), w in p.items():
        m[idx[a], idx[b]] = w
    for s in states:
        if m[idx[s]].sum() == 0:
            m[idx[s]] = 1.0 / n
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = (1 - d) / n + d * x @ m
    st = spark.createDataFrame([(s,) for s in states], "state string")
    tr = spark.createDataFrame([(a, b, w) for (a, b), w in p.items()], "src string, dst string, p double")
    got = {r["state"]: r["share"] for r in stationary_shares(st, tr).collect()}
    for s in states:
        assert got[s] == pytest.approx(x[idx[s]], rel=1e-7)
    with pytest.raises(RuntimeError, match="did not settle"):
        stationary_shares(st, tr, max_steps=10)


def test_integrity_checks(spark):
    df = spark.createDataFrame([(1, "a  "), (1, "b"), (None, "c"), (2, None), (3, None), (4, "xx")],
                               "k int, v string")
    pk = {(r["rule"], r["value"]) for r in check_primary_key(df, ["k"], "t").collect()}
    assert pk == {("primary_key_repeated", "1"), ("primary_key_null", "NULL")}
    assert check_unique(df, ["v"], "t").count() == 0
    nn = {r["columns"]: r["rows"] for r in check_not_null(df, ["k", "v"], "t").collect()}
    assert nn == {"k": 1, "v": 2}
    ln = {r["columns"]: r["rows"] for r in check_length(df, {"v": 1}, "t").collect()}
    assert ln == {"v": 1}
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    orphans = {r["value"] for r in check_foreign_key(df, parent, ["k"], ["k"], "t").collect()}
    assert orphans == {"3", "4"}
    with pytest.raises(IntegrityError):
        assert_no_violations(check_primary_key(df, ["k"], "t"))
