"""Scores of texts by a masked language model.

A small window network predicts each word from the two words on either side
of it, never from the word itself.  The sum of these conditional log
probabilities over a text is its pseudo log likelihood.

The most frequent words have a number of their own below ``GRID ** 2``,
predicted as two digits of base ``GRID``: the first from the window, each
further one also from the digit before it.  All other words start with one
of the ``RARE_CLASSES`` last numbers and go on with digits of their hash, the
more digits the more distinct words the documents have.  Words that share all
digits share their probability in proportion to their counts over all
documents.  So every word has a probability of its own that depends on its
neighbours, and as a neighbour it is seen by its digits too.

Counts of the more frequent words are at hand in every task; those of all
others are joined to the texts, as their number grows with the corpus.

Every task trains the network on its own documents with the same start, and
the networks are averaged, weighted by words seen; so all documents take
part, and only the small network and the frequent words pass the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from forecourt.llm.plain_words import split_words
from forecourt.operators.materialize import materialize

GRID = 32
RARE_CLASSES = 16
VOCABULARY = GRID * GRID - RARE_CLASSES
OUTSIDE = GRID * GRID
# At most so many words, the most frequent ones, have their counts in every task.
KNOWN_WORDS = 1 << 16
# Distinct words that a task counts before it reports them.
TALLY_LIMIT = 400_000
# Set in the identity of every word without a number of its own; the other bits are its hash.
HASHED = 1 << 63
HASH_SEED = 42  # of Spark's xxhash64
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
REACH = max(OFFSETS)
BATCH = 4_096
TEXTS_AT_ONCE = 64
# Keeps exponentials, their sums and quotients within 32-bit floats.
LARGEST_SCORE = 40
ONES = np.ones(GRID, np.float32)
RATE = 0.1


class Identities(dict):
    """Identities by word; those that are missing follow from the word's hash."""

    def __missing__(self, word: bytes) -> int:
        return xxhash.xxh64_intdigest(word, HASH_SEED) | HASHED


@dataclass
class Vocabulary:
    """Identities of the more frequent words.

    ``shares`` has, for each identity in the sorted ``hashed``, the logarithm
    of the word's share in the count of all words with the same digits.
    """

    identities: Identities
    hashed: np.ndarray
    shares: np.ndarray
    hash_digits: int

    def encode(self, text: str | None) -> np.ndarray:
        found = split_words(text)
        return np.fromiter(map(self.identities.__getitem__, found), np.uint64, len(found))

    def hash_values(self, identities: np.ndarray) -> list[np.ndarray]:
        """The digits of the hash of words that have no number of their own."""
        return [(identities // np.uint64(RARE_CLASSES * GRID ** i) % np.uint64(GRID)).astype(np.int64)
                for i in range(self.hash_digits)]

    def known_shares(self, identities: np.ndarray) -> tuple[float, np.ndarray]:
        """The sum of the shares at hand, and the identities whose shares are not."""
        hashed = identities[identities >= HASHED]
        if not len(self.hashed):
            return 0.0, hashed
        at = np.minimum(np.searchsorted(self.hashed, hashed), len(self.hashed) - 1)
        known = self.hashed[at] == hashed
        return float(self.shares[at[known]].sum()), hashed[~known]


def grid_numbers(identities: np.ndarray) -> np.ndarray:
    return np.where(identities >= HASHED, VOCABULARY + identities % RARE_CLASSES, identities).astype(np.int64)


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, n)`` over all documents; a task adds up its own before they are shuffled."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def report() -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(split_words(text.as_py()))
                if len(counts) > TALLY_LIMIT:
                    yield report()
                    counts.clear()
        yield report()

    parts = documents.select("text").mapInArrow(tally, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(documents: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary, and ``(identity, share)`` of the words whose shares it lacks.

    Number 0 is left unused, so that a missing word can be told apart.
    """
    counts = materialize(count_words(documents), "word_counts")
    band = F.floor(F.log2("n") * 16)
    known_from, types = 1 << 31, 0
    for row in sorted(counts.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("types")).collect(), reverse=True):
        types += row["types"]
        if types <= KNOWN_WORDS:
            known_from = row["band"]
    known = sorted(((-r["n"], r["word"].encode()) for r in counts.where(band >= known_from).collect()))
    numbered = known[:VOCABULARY - 1]
    identities = {word: i + 1 for i, (_, word) in enumerate(numbered)}
    identities |= {word: xxhash.xxh64_intdigest(word, HASH_SEED) | HASHED for _, word in known[VOCABULARY - 1:]}

    hash_digits = 1
    while RARE_CLASSES * GRID ** (hash_digits + 1) <= types:
        hash_digits += 1
    has_number: Column = F.lit(False)
    if numbered:
        n, word = -numbered[-1][0], numbered[-1][1].decode()
        has_number = (F.col("n") > n) | ((F.col("n") == n) & (F.col("word") <= word))
    same_digits = Window.partitionBy(F.pmod("identity", F.lit(RARE_CLASSES * GRID ** hash_digits)))
    shares = materialize(counts.where(~has_number)
                               .groupBy(F.xxhash64("word").bitwiseOR(F.lit(-HASHED)).alias("identity"))
                               .agg(F.sum("n").alias("n"), F.max(band).alias("band"))
                               .withColumn("share", F.log(F.col("n") / F.sum("n").over(same_digits))), "word_shares")
    at_hand = shares.where(F.col("band") >= known_from).select("identity", "share").toPandas()
    hashed = at_hand["identity"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashed)
    vocabulary = Vocabulary(Identities(identities), hashed[order], at_hand["share"].to_numpy(np.float64)[order], hash_digits)
    return vocabulary, shares.where(F.col("band") < known_from).select("identity", "share")


def network_shapes(hash_digits: int) -> dict[str, tuple[int, ...]]:
    """``context`` and ``context_digit`` hold a word's part in the hidden layer
    for each place in the window; ``step`` what a digit says about the next."""
    width = len(OFFSETS) * HIDDEN
    return {"context": (OUTSIDE + 1, width), "context_digit": (hash_digits, GRID, width), "hidden": (HIDDEN,),
            "out": (HIDDEN, (hash_digits + 2) * GRID), "step": (hash_digits + 2, GRID, GRID)}


def initial_network(hash_digits: int, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {name: (np.zeros(shape) if name in ("hidden", "step") else rng.normal(0, 0.1, shape)).astype(np.float32)
            for name, shape in network_shapes(hash_digits).items()}


@dataclass
class Words:
    """Words of one or more texts with ``REACH`` places outside around each text."""

    numbers: np.ndarray
    digits: list[np.ndarray]
    hashed: np.ndarray  # positions of the words that have hash digits
    targets: np.ndarray  # positions to predict

    @classmethod
    def of(cls, vocabulary: Vocabulary, identities: np.ndarray) -> Words:
        numbers = grid_numbers(identities)
        hashed = np.flatnonzero(identities >= HASHED)
        return cls(numbers, vocabulary.hash_values(identities[hashed]), hashed,
                   np.flatnonzero(numbers[REACH:-REACH] != OUTSIDE) + REACH)


def pad(texts: list[np.ndarray]) -> np.ndarray:
    outside = np.full(REACH, OUTSIDE, np.uint64)
    return np.concatenate([outside, *(part for text in texts for part in (text, outside))])


def slices(padded: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches of ``BATCH`` places to predict, each with its neighbours."""
    for at in range(0, len(padded) - 2 * REACH, BATCH):
        yield padded[at:at + BATCH + 2 * REACH]


@dataclass
class Digits:
    """Predictions of some digits of the same words.

    ``columns`` are theirs in ``out``; ``exponentials`` has a row for every
    word and digit, of the scores of all values.
    """

    first: int
    columns: slice
    hidden: np.ndarray
    before: list[np.ndarray]
    values: list[np.ndarray]
    exponentials: np.ndarray
    sums: np.ndarray

    @classmethod
    def predict(cls, net: dict[str, np.ndarray], hidden: np.ndarray, first: int, before: np.ndarray,
                values: list[np.ndarray]) -> Digits:
        columns = slice(first * GRID, (first + len(values)) * GRID)
        scores = hidden @ net["out"][:, columns]
        previous = [before, *values[:-1]]
        for i, digit in enumerate(previous):
            scores[:, i * GRID:(i + 1) * GRID] += np.take(net["step"][first + i], digit, axis=0)
        np.clip(scores, -LARGEST_SCORE, LARGEST_SCORE, out=scores)
        exponentials = np.exp(scores, out=scores).reshape(-1, GRID)
        return cls(first, columns, hidden, previous, values, exponentials, exponentials @ ONES)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Of the words' own values among the exponentials."""
        return np.arange(len(self.exponentials)), np.stack(self.values, axis=1).ravel()

    def log_probability(self) -> np.ndarray:
        """Per word."""
        return np.log(self.exponentials[self.places()] / self.sums).reshape(-1, len(self.values)).sum(axis=1)

    def add_gradients(self, net: dict[str, np.ndarray], found: dict[str, np.ndarray]) -> np.ndarray:
        """Fill in those of ``out`` and ``step``, and return that of the hidden layer."""
        d_scores = self.exponentials * (1 / self.sums)[:, None]
        d_scores[self.places()] -= 1
        d_scores = d_scores.reshape(-1, len(self.values) * GRID)
        for i, digit in enumerate(self.before):
            found["step"][self.first + i] = sum_by(digit, d_scores[:, i * GRID:(i + 1) * GRID], GRID)
        found["out"][:, self.columns] = self.hidden.T @ d_scores
        return d_scores @ net["out"][:, self.columns].T


def forward(net: dict[str, np.ndarray], words: Words) -> tuple[np.ndarray, np.ndarray, Digits, Digits]:
    """The hidden layer of every target, which targets have hash digits, and
    the predictions of all targets' numbers and of these digits."""
    seen = np.take(net["context"], words.numbers, axis=0)
    if len(words.hashed):
        seen[words.hashed] += sum(np.take(table, d, axis=0) for table, d in zip(net["context_digit"], words.digits))
    inner = len(seen) - 2 * REACH
    total = sum(seen[REACH + o:REACH + o + inner, k * HIDDEN:(k + 1) * HIDDEN] for k, o in enumerate(OFFSETS))
    hidden = np.tanh(total[words.targets - REACH] + net["hidden"])
    number = words.numbers[words.targets]
    high, low = number // GRID, number % GRID
    with_digits = np.flatnonzero(number >= VOCABULARY)
    # Words outside the stretch's middle are seen but not predicted.
    targeted = (words.hashed >= REACH) & (words.hashed < len(seen) - REACH)
    return (hidden, with_digits, Digits.predict(net, hidden, 0, np.zeros_like(high), [high, low]),
            Digits.predict(net, hidden[with_digits], 2, low[with_digits], [d[targeted] for d in words.digits]))


def word_log_probabilities(net: dict[str, np.ndarray], words: Words) -> np.ndarray:
    _, with_digits, numbers, digits = forward(net, words)
    total = numbers.log_probability().astype(np.float64)
    total[with_digits] += digits.log_probability()
    return total


def sum_by(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sums of the rows of ``values`` that share an index."""
    total = np.zeros((rows, values.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index.astype(np.int16), kind="stable")  # numbers this short are sorted in linear time
        ordered = index[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        for at in range(0, values.shape[1], HIDDEN):  # short rows are summed much faster
            part = np.take(values[:, at:at + HIDDEN], order, axis=0)
            total[ordered[starts], at:at + HIDDEN] = np.add.reduceat(part, starts)
    return total


def gradients(net: dict[str, np.ndarray], words: Words) -> dict[str, np.ndarray]:
    """Of the targets' summed negative log probability."""
    hidden, with_digits, numbers, digits = forward(net, words)
    found = {"step": np.zeros_like(net["step"]), "out": np.zeros_like(net["out"])}
    d_hidden = numbers.add_gradients(net, found)
    d_hidden[with_digits] += digits.add_gradients(net, found)
    inner = np.zeros((len(words.numbers) - 2 * REACH, HIDDEN), np.float32)
    inner[words.targets - REACH] = d_hidden * (1 - hidden ** 2)
    d_seen = np.zeros((len(words.numbers), len(OFFSETS) * HIDDEN), np.float32)
    for k, o in enumerate(OFFSETS):
        d_seen[REACH + o:REACH + o + len(inner), k * HIDDEN:(k + 1) * HIDDEN] = inner
    found["hidden"] = inner.sum(0)
    found["context"] = sum_by(words.numbers, d_seen, OUTSIDE + 1)
    of_hashed = d_seen[words.hashed]
    found["context_digit"] = np.stack([sum_by(d, of_hashed, GRID) for d in words.digits])
    return found


class Trainer:
    """A network that learns from texts as they come."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.net = initial_network(vocabulary.hash_digits)
        self.squares = {name: np.zeros_like(weights) for name, weights in self.net.items()}
        self.waiting: list[np.ndarray] = []
        self.held = self.seen = 0

    def add(self, identities: np.ndarray) -> None:
        self.waiting.append(identities)
        self.held += len(identities)
        if self.held >= 16 * BATCH:
            self.learn()

    def learn(self) -> None:
        """Steps along the gradient, scaled per weight by its past gradients."""
        for part in slices(pad(self.waiting)):
            words = Words.of(self.vocabulary, part)
            for name, g in gradients(self.net, words).items() if len(words.targets) else ():
                g /= len(words.targets)
                self.squares[name] += g * g
                self.net[name] -= RATE * g / (np.sqrt(self.squares[name]) + 1e-6)
        self.seen, self.held, self.waiting = self.seen + self.held, 0, []


def train_network(documents: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """The average of the networks that the tasks train on their documents."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    shapes = network_shapes(vocabulary.hash_digits)

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer = Trainer(shared.value)
        for batch in batches:
            for text in batch["text"]:
                trainer.add(trainer.vocabulary.encode(text))
        trainer.learn()
        if trainer.seen:
            yield pd.DataFrame({"weights": [np.concatenate([trainer.net[n].ravel() for n in shapes])], "seen": [trainer.seen]})

    parts = documents.select("text").mapInPandas(trained, "weights array<float>, seen long")
    mean = (parts.select("seen", F.posexplode("weights").alias("at", "weight"))
                 .groupBy("at").agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight"))).toPandas()
    if mean.empty:
        return initial_network(vocabulary.hash_digits)
    flat = mean.sort_values("at")["weight"].to_numpy(np.float32)
    cuts = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])[:-1]
    return {name: part.reshape(shapes[name]) for name, part in zip(shapes, np.split(flat, cuts))}


def text_log_likelihoods(net: dict[str, np.ndarray], vocabulary: Vocabulary,
                         texts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per text, the sum of the log probabilities of its words, each given its neighbours.

    Still without the shares of the words that are returned with it.
    """
    logs = [word_log_probabilities(net, Words.of(vocabulary, part)) for part in slices(pad(texts))]
    of_text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    total = np.bincount(of_text, np.concatenate([np.empty(0), *logs]), len(texts))
    shares = [vocabulary.known_shares(t) for t in texts]
    return total + [known for known, _ in shares], [others.view(np.int64) for _, others in shares]


def pseudo_log_likelihood(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, log_likelihood, per_word)`` per document.

    ``log_likelihood`` is the sum over the text's words and ``per_word`` its
    mean.  Null and wordless texts have 0 words, 0.0 and a null mean.
    Repeated rows stay repeated; an empty table gives an empty result.
    """
    vocabulary, shares = build_vocabulary(documents)
    shared = documents.sparkSession.sparkContext.broadcast((train_network(documents, vocabulary), vocabulary))

    @pandas_udf("n_words long, log_likelihood double, others array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net, vocabulary = shared.value
        for texts in batches:
            parts = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                encoded = [vocabulary.encode(t) for t in texts[at:at + TEXTS_AT_ONCE]]
                total, others = text_log_likelihoods(net, vocabulary, encoded)
                parts.append(pd.DataFrame({"n_words": [len(n) for n in encoded], "log_likelihood": total, "others": others}))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=["n_words", "log_likelihood", "others"])

    scored = materialize(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), score("text").alias("s"))
                                  .select("doc_id", "row", "s.*"), "scored_texts")
    added = (scored.select("row", F.explode("others").alias("identity")).join(shares, "identity")
                   .groupBy("row").agg(F.sum("share").alias("added")))
    total = F.col("log_likelihood") + F.coalesce("added", F.lit(0.0))
    return (scored.join(added, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
                  .withColumn("per_word", F.try_divide("log_likelihood", "n_words")))
