"""The window network against plain loops.  All texts are made up for the tests."""

import math

import numpy as np
import pytest

from forecourt.llm import pseudo_likelihood as lm
from forecourt.llm.plain_words import split_words

FREQUENT = {b"the": 1, b"of": 2, b"and": 40}
TEXTS = ["", "the", "the rare of rare", "of and the unheard word of the", None, "and " * 9 + "end " + "of the rare " * 5]


@pytest.fixture
def vocabulary():
    return lm.Vocabulary(lm.Identities(FREQUENT), np.empty(0, np.uint64), np.empty(0), 2)


@pytest.fixture
def network():
    rng = np.random.default_rng(5)
    return {name: rng.normal(0, 0.5, shape) for name, shape in lm.network_shapes(2).items()}


def digits_of(identity):
    if identity < lm.HASHED:
        return [identity // lm.GRID, identity % lm.GRID]
    number = lm.VOCABULARY + identity % lm.RARE_CLASSES
    return [number // lm.GRID, number % lm.GRID,
            *(identity // (lm.RARE_CLASSES * lm.GRID ** i) % lm.GRID for i in range(2))]


def plain_log_likelihood(net, vocabulary, text):
    words = [int(i) for i in vocabulary.encode(text)]
    total = 0.0
    for at, word in enumerate(words):
        hidden = net["hidden"].copy()
        for k, offset in enumerate(lm.OFFSETS):
            place = slice(k * lm.HIDDEN, (k + 1) * lm.HIDDEN)
            if not 0 <= at + offset < len(words):
                hidden += net["context"][lm.OUTSIDE, place]
                continue
            high, low, *rest = digits_of(words[at + offset])
            hidden += net["context"][high * lm.GRID + low, place]
            hidden += sum(net["context_digit"][i][d][place] for i, d in enumerate(rest))
        before = 0
        for i, digit in enumerate(digits_of(word)):
            scores = np.tanh(hidden) @ net["out"][:, i * lm.GRID:(i + 1) * lm.GRID] + net["step"][i][before]
            total += scores[digit] - math.log(sum(map(math.exp, scores)))
            before = digit
    return total


@pytest.mark.parametrize("batch", [1, 3, 4_096])
def test_scores_are_the_sum_over_all_words(vocabulary, network, monkeypatch, batch):
    monkeypatch.setattr(lm, "BATCH", batch)
    encoded = [vocabulary.encode(t) for t in TEXTS]
    assert [len(e) for e in encoded] == [len(split_words(t)) for t in TEXTS]
    total, others = lm.text_log_likelihoods(network, vocabulary, encoded)
    assert total == pytest.approx([plain_log_likelihood(network, vocabulary, t) for t in TEXTS], rel=1e-5)
    assert [len(o) for o in others] == [0, 0, 2, 2, 0, 6]


def test_gradients_match_differences(vocabulary, network):
    words = lm.Words.of(vocabulary, lm.pad([vocabulary.encode(t) for t in TEXTS]))
    found = lm.gradients(network, words)
    rng = np.random.default_rng(0)
    for name, weights in network.items():
        touched = np.argwhere(np.abs(found[name]) > 1e-3)
        for at in map(tuple, rng.choice(touched, 12)):
            losses = []
            for change in (1e-4, -2e-4):
                weights[at] += change
                losses.append(-lm.word_log_probabilities(network, words).sum())
            weights[at] += 1e-4
            assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=2e-3, abs=1e-4)


def test_words_are_counted_over_all_tasks(spark):
    rows = [(t,) for t in TEXTS * 3]
    got = {r["word"]: r["n"] for r in lm.count_words(spark.createDataFrame(rows, "text string").repartition(4)).collect()}
    assert got == {"the": 27, "of": 24, "and": 30, "rare": 21, "unheard": 3, "word": 3, "end": 3}
