"""A quality classifier: logistic regression on hashed word n-grams.

Features are a text's tokens (words and runs of punctuation) and pairs of
neighbouring tokens, hashed into ``2 ** BITS`` buckets and weighted by their
share of the text.  A token that repeats the one before it counts as
"again", so that stuttering texts look alike whatever they repeat.

The weights are learned by follow-the-regularised-leader updates, one
labelled text at a time, which leaves unhelpful weights at exactly zero.
Learning uses a sample of at most ``TRAINING_ROWS`` labelled texts; their
features are made on the executors.  Scoring is a sum of weights, text by
text, where the texts are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BITS = 18
TRAINING_ROWS = 8_192
EPOCHS = 4
THRESHOLD = 0.3
TOKEN = re.compile(r"\w+|[^\w\s]+")
AGAIN = 1
SCALE = 20.0
CACHE_LIMIT = 600_000


class TokenHashes(dict):
    """Hashes of tokens, remembered up to a bounded number."""

    def __missing__(self, token: str) -> int:
        value = crc32(token.encode("utf-8", "surrogatepass")) | 2
        if len(self) >= CACHE_LIMIT:
            self.clear()
        if len(token) <= 64:
            self[token] = value
        return value


def buckets(text: str | None, hashes: TokenHashes) -> np.ndarray:
    """The feature bucket of every token and pair of tokens of a text, repeats included."""
    tokens = TOKEN.findall(text or "")
    own = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    own[1:][own[1:] == own[:-1]] = AGAIN
    pairs = own[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:]
    mixed = np.concatenate([own, pairs]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int32)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def unpack(at: bytes, n: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text's features, with a constant one at the end."""
    counts = np.frombuffer(n, np.int32)
    return (np.append(np.frombuffer(at, np.int32), 1 << BITS),
            np.append(SCALE * counts / max(1, counts.sum()), 1.0))


def train(examples: list[tuple[bytes, bytes, int]], epochs: int = EPOCHS, alpha: float = 1.0,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights from texts' packed buckets and counts and their labels; the last weight is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            *features, label = examples[i]
            at, x = unpack(*features)
            w = weights(at)
            gradient = (sigmoid(float(w @ x)) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient ** 2
    return weights(slice(None))


def learn_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``documents``.

    Of more than ``rows`` labels a fixed random sample is used.  Null labels
    are left out; without any labels all weights are zero and every text
    scores one half.
    """
    sample = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))

    @pandas_udf("at binary, n binary")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = TokenHashes()
        for texts in batches:
            found = (np.unique(buckets(t, hashes), return_counts=True) for t in texts)
            yield pd.DataFrame([(at.tobytes(), n.astype(np.int32).tobytes()) for at, n in found], columns=["at", "n"])

    # The sample has at most ``rows`` rows of two numbers.
    found = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                      .select("doc_id", "quality", counted("text").alias("f")).select("doc_id", "quality", "f.*").collect())
    examples = [(bytes(r["at"]), bytes(r["n"]), r["quality"])
                for r in sorted(found, key=lambda r: (r["doc_id"], r["quality"], r["at"]))]
    return train(examples)


def quality_score(spark, weights: np.ndarray):
    """A column function from text to the probability of good quality.

    Null and empty texts have no features and score by the bias alone.
    """
    shared = spark.sparkContext.broadcast(weights)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, w = TokenHashes(), shared.value
        for texts in batches:
            found = (buckets(t, hashes) for t in texts)
            yield pd.Series([float(sigmoid(w[-1] + SCALE * (w[b].mean() if len(b) else 0.0))) for b in found],
                            dtype="float64")

    return score
