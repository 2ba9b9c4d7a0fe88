"""Operators that relate documents to each other, against brute force.
All texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from forecourt.llm import exact_dedup, mixing, pseudo_likelihood, simhash
from forecourt.llm.components import components_of_edges
from forecourt.llm.decontamination import benchmark_overlap
from forecourt.llm.exact_dedup import exact_duplicates
from forecourt.llm.mixing import mix_sources
from forecourt.llm.plain_words import split_words
from forecourt.llm.pseudo_likelihood import pseudo_log_likelihood
from forecourt.llm.sharding import interleave_into_shards, shard_documents
from forecourt.llm.simhash import near_duplicates

DOCUMENT = "doc_id long, text string, source string"


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


# Exact duplicates

def test_largest_id_of_equal_texts_stays(spark):
    texts = ["a", "b", "a", "", None, "A", "a ", "long " * 3000, "long " * 3000, "a"]
    documents = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCUMENT)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    expected = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                 hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}
    assert {tuple(r) for r in exact_duplicates(documents).collect()} == expected


def test_one_of_repeated_rows_and_of_rows_without_id_stays(spark):
    documents = spark.createDataFrame([(1, "x", None), (1, "x", None), (None, "y", None), (None, "y", None),
                                       (None, "x", None)], DOCUMENT)
    got = exact_duplicates(documents).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got) == Counter(
        [(1, 1, 3, True), (1, 1, 3, False), (None, None, 2, True), (None, None, 2, False), (None, 1, 3, False)])
    assert exact_duplicates(documents.limit(0)).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    values = rng.choice(rng.integers(-2**63, 2**63 - 1, 300), 2000)
    parts = [exact_dedup.build_filter(p) for p in np.array_split(values, 7)]
    merged = exact_dedup.merge_filters(*(np.concatenate(x) for x in zip(*parts)))
    whole = exact_dedup.build_filter(values)
    assert all((a == b).all() for a, b in zip(merged, whole))


def test_every_segment_count_finds_the_same_repeats(spark, monkeypatch):
    values = [1, 2, 2, -5, -5, -5, 7, 2**62, 2**62]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(4)
    for rows in (1, 3, 100):
        monkeypatch.setattr(exact_dedup, "ROWS_PER_SEGMENT", rows)
        assert {r[0] for r in exact_dedup.repeated_fingerprints(df).collect()} == {2, -5, 2**62}


# Near duplicates

def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "ROWS_PER_SHARD", 12)
    monkeypatch.setattr(simhash, "BLOCK", 20)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "one two", "One TWO", "É é", "é é"]
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([5, 60, 300]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            if rng.random() < .7:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    documents = spark.createDataFrame([(i + 10, t, None) for i, t in enumerate(texts)], DOCUMENT)
    prints = {i + 10: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    root = components(prints, links)
    assert len(set(root.values())) < len(root) - 20
    assert {tuple(r) for r in near_duplicates(documents).collect()} == {(i, f"{prints[i]:016x}", root[i]) for i in prints}


@pytest.mark.parametrize("leaves", [1, 2, 9, 64])
def test_linked_values_meet_in_a_home_shard(leaves):
    rng = np.random.default_rng(leaves)
    values = rng.integers(0, 2**64 - 1, 1500, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, len(values))).astype(np.uint64)
    partners = values ^ flips[0] ^ flips[1]
    both = np.unique(np.concatenate([values, partners]))
    tree = simhash.build_tree(both[::3], leaves)
    index, leaf, home = simhash.route(tree, both, 2)
    assert np.bincount(index[home]).tolist() == [1] * len(both)
    shards, homes = defaultdict(set), {}
    for i, shard, h in zip(index, leaf, home):
        shards[int(both[i])].add(int(shard))
        if h:
            homes[int(both[i])] = int(shard)
    for a, b in zip(values, partners):
        assert homes[int(a)] in shards[int(b)] or homes[int(b)] in shards[int(a)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["label"] for r in components_of_edges(df).collect()}
    assert got == components({n for e in edges for n in e}, edges)
    assert components_of_edges(df.limit(0)).count() == 0


# Benchmark passages

def plain_overlap(text, items):
    words, hit, found = split_words(text), set(), set()
    for item, passage in items:
        own = split_words(passage)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("one_word_item", [False, True])
def test_benchmark_overlap_matches_brute_force(spark, one_word_item):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(30)] + ["the"] * 15
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 3, 12, 13, 14, 40])))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "the " * 20), (93, items[3][1]), (None, items[4][1]), (10, "Été Über")]
    if one_word_item:
        items.append((95, "v7"))
    texts = [None, "", "...", "été über", "Été, ÜBER", "Été. Über!", "the " * 50]
    for _ in range(60):
        text = rng.choices(words, k=rng.choice([3, 50, 300]))
        for _ in range(rng.choice([0, 1, 3])):
            passage = (rng.choice(items)[1] or "").split()
            at = rng.randrange(len(text))
            text[at:at] = passage[rng.choice([0, 0, 2]):]
        texts.append(", ".join(text).upper() if rng.random() < .3 else " ".join(text))
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)] + [(0, None, None)], DOCUMENT)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap(documents, benchmark).drop("document")
    got = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert got == {i: plain_overlap(t, items) for i, t in enumerate(texts)}


def test_an_empty_benchmark_marks_nothing(spark):
    documents = spark.createDataFrame([(1, "a b", None)], DOCUMENT)
    got = benchmark_overlap(documents, spark.createDataFrame([], "item_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 0, [], (1, "a b", None), False)]


# Shards

def test_shards_are_even_and_hold_the_mixture(spark):
    sources = ["hot"] * 400 + ["b"] * 150 + [None] * 80 + [f"s{i}" for i in range(30)]
    rows = [(i if i % 50 else None, "same" if i % 3 else None, s) for i, s in enumerate(sources)]
    documents = spark.createDataFrame(rows + rows[:7], DOCUMENT).withColumn("slot", F.lit("old")).withColumn("tie", F.lit(1))
    got = interleave_into_shards(documents, 8).collect()
    assert interleave_into_shards(documents, 8).columns == ["doc_id", "text", "source", "tie", "shard", "slot"]
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in got) == Counter(rows + rows[:7])
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    mixture = Counter((r["shard"], r["source"]) for r in got)
    # The thirty sources of one row lie at random places and move the cuts by a few rows.
    for source, n in Counter(r["source"] for r in got).items():
        if n > 50:
            assert all(abs(mixture[k, source] - n / 8) <= 5 for k in range(8))
    assert interleave_into_shards(documents.limit(0), 8).count() == 0


def test_shards_of_whole_documents_hold_every_copy(spark):
    rows = [(i % 40, f"text {i % 40}", "s") for i in range(100)] + [(None, None, None)] * 3
    got = shard_documents(spark.createDataFrame(rows, DOCUMENT), 4)
    assert got.columns == ["doc_id", "text", "source", "shard", "slot"]
    found = got.collect()
    assert Counter(tuple(r)[:3] for r in found) == Counter(rows)
    assert len({(r["shard"], r["slot"]) for r in found}) == len(rows)


# Mixture

def plain_targets(sizes, epochs=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(epochs * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: epochs * sizes[s] if s in full else rest * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > epochs * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_are_reshared_until_none_is_above_its_limit(spark):
    sizes = {"a": 500, "b": 10, "c": 40, "é": 7, "z": 90, None: 0, "": 3}
    df = mixing.default_weights(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size long"))
    got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_the_mixture_takes_whole_epochs_and_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(12)) or None, rng.choice(["a", "a", "a", "a", "a", "b", "c", None]))
            for i in range(600)]
    documents = spark.createDataFrame(rows, DOCUMENT).withColumn("size", F.lit("kept"))
    got = mix_sources(documents)
    assert got.columns == documents.columns
    times = Counter(r["doc_id"] for r in got.collect())
    assert times == Counter(r["doc_id"] for r in mix_sources(documents.repartition(5)).collect())
    sizes, taken, seen = Counter(), Counter(), defaultdict(set)
    for i, text, source in rows:
        size = len((text or "").split())
        sizes[source] += size
        taken[source] += times[i] * size
        seen[source].add(times[i])
    for source, target in plain_targets(sizes).items():
        assert abs(taken[source] - target) <= 12
        assert max(seen[source]) - min(seen[source]) <= 1 and max(seen[source]) <= 3
    assert mix_sources(documents.limit(0)).count() == 0


# Language model

def test_natural_order_is_likelier_than_shuffled_words(spark):
    rng = random.Random(2)
    phrases = [f"the {a} {v} over a {b} again" for a in ("cat", "dog", "fox") for v in ("jumps", "runs") for b in ("wall", "fence")]
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(120)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts[:10]]
    rows = [(i, t, None) for i, t in enumerate(texts + shuffled + [None, "", "...", "unseen"])]
    got = {r["doc_id"]: r for r in pseudo_log_likelihood(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["per_word"] > got[120 + i]["per_word"] + 0.2 for i in range(10))
    assert [tuple(got[i])[1:] for i in (130, 131, 132)] == [(0, 0.0, None)] * 3
    assert got[133]["log_likelihood"] < 0


@pytest.mark.parametrize("known", [0, 1 << 16])
def test_rare_words_of_equal_length_have_their_own_scores(spark, monkeypatch, known):
    monkeypatch.setattr(pseudo_likelihood, "KNOWN_WORDS", known)
    # 3,000 words of equal length; the last 100 are in 2 texts, the others in 20.
    made_up = [f"{i:05d}" for i in range(3000)]
    texts = [" ".join(made_up)] * 2 + [" ".join(made_up[:2900])] * 18
    rows = [(i, t, None) for i, t in enumerate(texts + ["02890", "02891", "02990"])]
    got = {r["doc_id"]: r["log_likelihood"] for r in pseudo_log_likelihood(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert len({got[20], got[21], got[22]}) == 3
    vocabulary, others = pseudo_likelihood.build_vocabulary(spark.createDataFrame(rows, DOCUMENT))
    shares = dict(zip(vocabulary.hashed.tolist(), vocabulary.shares)) | {r[0] % (1 << 64): r[1] for r in others.collect()}
    sums = defaultdict(float)
    for identity, share in shares.items():
        sums[identity % (pseudo_likelihood.RARE_CLASSES * pseudo_likelihood.GRID ** vocabulary.hash_digits)] += np.exp(share)
    assert len(shares) == (3000 if known == 0 else 3000 - pseudo_likelihood.VOCABULARY + 1)
    assert np.allclose(list(sums.values()), 1)


def test_language_model_of_an_empty_table(spark):
    assert pseudo_log_likelihood(spark.createDataFrame([], DOCUMENT)).count() == 0
