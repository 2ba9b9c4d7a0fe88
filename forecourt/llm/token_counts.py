"""Token counts of whole texts under a SentencePiece BPE vocabulary.

No vocabulary entry continues over a word's start, so a text's tokens are
those of its pre-tokens: a run of word-start marks with what follows up to
the next mark.  Few pre-tokens make up most of a corpus.  Their lengths are
found once and broadcast as a table of at most ``FREQUENT`` entries; a
worker encodes any other pre-token itself and remembers it in a cache of
bounded size.  Texts are counted where they are read, and no pre-token is
shuffled: a task only reports the few that are frequent in its own part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import re
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

FREQUENT = 50_000
# A task reports pre-tokens that make up at least this share of its own.
SHARE = 1e-4
TALLY_LIMIT = 400_000
CACHE_LIMIT = 600_000
LONGEST_KEPT = 64
MARK = "▁"
MARKED = re.compile(f"{MARK}+[^{MARK}]*")


def pre_tokens(text: str) -> list[str]:
    """A text's pre-tokens, each without its first word-start mark."""
    if not text:
        return []
    if MARK not in text and "  " not in text and text[-1] != " " and text[0] != " ":
        return text.split(" ")
    return [p[1:] for p in MARKED.findall(MARK + text.replace(" ", MARK))]


class TokenLengths(dict):
    """Token counts by pre-token: the frequent ones, and a cache of others."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, pre_token: str) -> int:
        # The library puts the first mark back; an empty string would stay empty.
        length = len(self.processor.encode(pre_token)) if pre_token else 1
        if len(pre_token) <= LONGEST_KEPT:
            if len(self) >= CACHE_LIMIT:
                self.clear()
                self.update(self.frequent)
            self[pre_token] = length
        return length

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, pre_tokens(text or "")))


def frequent_pre_tokens(texts: DataFrame, limit: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens over all rows of ``texts`` (``text``)."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for text in batch["text"]:
                found = pre_tokens(text or "")
                total += len(found)
                counts.update(found)
                if len(counts) > TALLY_LIMIT:
                    # None of these can reach the share unless it comes again and again.
                    least = SHARE * total / 10
                    counts = Counter({t: n for t, n in counts.items() if n > max(1, least)})
        top = [(t, n) for t, n in counts.items() if n >= max(2, SHARE * total) and len(t) <= LONGEST_KEPT]
        yield pd.DataFrame(top, columns=["pre_token", "n"])

    reported = texts.select("text").mapInPandas(tally, "pre_token string, n long")
    best = reported.groupBy("pre_token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "pre_token").limit(limit)
    return [row["pre_token"] for row in best.collect()]


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def count_tokens(documents: DataFrame, model: bytes, limit: int = FREQUENT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` per document.

    ``model`` is the content of a SentencePiece model file.  Counts are those
    of the library on the whole text, without begin or end tokens.  Null
    counts as empty: no bytes, no tokens.  Repeated rows stay repeated; an
    empty table gives an empty result.
    """
    spark: SparkSession = documents.sparkSession
    own = TokenLengths(model, {})
    frequent = {p: own[p] for p in frequent_pre_tokens(documents, limit)}
    shared = spark.sparkContext.broadcast((model, frequent))

    @pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = TokenLengths(*shared.value)
        for texts in batches:
            yield pd.Series([lengths.count(t) for t in texts], dtype="int64")

    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens("text").alias("n_tokens"))
