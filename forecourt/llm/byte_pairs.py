"""Token ids of whole texts under a byte-level BPE vocabulary, and back.

Documents share many passages, so texts are cut where a rolling hash of the
last 32 bytes says so: equal passages are cut alike wherever they stand.
Chunks that several documents hold are encoded once, in a table of their own,
and joined to the texts that need them.  What a text has besides goes through
the encoder in one piece.

Ids of parts, put together, are wrong around the joins, as a token may reach
over them.  No token reaches from a visible character into a following space,
whatever the text around, so these places are safe.  Around every join the
text is encoded again from the nearest safe place before it to the nearest
after it at which the parts' ids agree with the text.

A chunk that is extremely frequent is not joined (its rows would meet in one
task); every task encodes it once for itself.  There are at most
``1 / COMMON_SHARE`` such chunks.  Which chunks are shared is known to tasks
as a bit table of fixed size.  When that fills up in a huge corpus, some
unshared chunks take the way of shared ones, which changes no result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StructType

from forecourt.operators.materialize import materialize

CHUNK_BYTES = 1_024  # on average; a power of two
ROLLING = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)
COMMON_SHARE = 1e-4
COMMON_ROWS = 1_000
BITS = 1 << 26
IDS_PER_BATCH = 1 << 20
# How byte-level vocabularies divide a text before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def letters_of_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if
    it is visible in Latin-1, otherwise the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary whose ids follow the order of its merges."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a ``tokenizer.json`` file."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte = letters_of_bytes()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in stored["model"]["vocab"].items()
                 if token not in special}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in stored["model"]["merges"]]
        ids = [stored["model"]["vocab"][token] for token in merged]
        if ids != sorted(ids) or stored["normalizer"] or any(c.isspace() for s in special for c in s):
            raise ValueError(f"{path} holds no plain byte-level vocabulary")
        return cls(ranks, special)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte pairs", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens=self.special)

    @cached_property
    def tokens(self) -> list[bytes]:
        found = {i: t for t, i in self.ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(t) for t in self.tokens])

    def encode(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode(), allowed_special="all").astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode(errors="replace")


def cut(text: bytes) -> list[bytes]:
    """The chunks of a text, which depend on nothing but the bytes near each cut."""
    values = np.frombuffer(text, np.uint8)
    rolling = ROLLING[values]
    for reach in (1, 2, 4, 8, 16):
        rolling[reach:] += rolling[:-reach] << np.uint32(reach)
    ends = np.flatnonzero(rolling < (1 << 32) // CHUNK_BYTES) + 1
    ends = ends[ends < len(values)]
    starts_character = values[ends] & 0xC0 != 0x80
    return [text[a:b] for a, b in pairwise([0, *ends[starts_character].tolist(), len(text)])]


def digest(data: bytes) -> tuple[int, int]:
    """128 bits as two signed numbers."""
    low, high = np.frombuffer(xxhash.xxh3_128_digest(data), np.int64).tolist()
    return low, high


def safe_places(text: bytes) -> np.ndarray:
    """The text's ends and all spaces that follow a visible ASCII character."""
    values = np.frombuffer(text, np.uint8)
    space = (values == 32) | ((values >= 9) & (values <= 13))
    visible = (values > 32) & (values < 127)
    return np.concatenate([[0], np.flatnonzero(visible[:-1] & space[1:]) + 1, [len(text)]])


def join_parts(vocabulary: Vocabulary, text: bytes, parts: list[np.ndarray], joins: list[int]) -> np.ndarray:
    """The ids of ``text`` from those of its parts, which meet at ``joins``."""
    ids = np.concatenate(parts)
    ends = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])
    agreed = np.intersect1d(safe_places(text), ends)
    before = np.searchsorted(agreed, joins, "right") - 1
    done, repaired = 0, []
    for i in np.unique(before[agreed[before] != joins]).tolist():
        start, end = agreed[i], agreed[i + 1]
        first, last = np.searchsorted(ends, [start, end])
        repaired += [ids[done:first], vocabulary.encode(text[start:end])]
        done = last
    return np.concatenate([*repaired, ids[done:]])


@dataclass
class SharedChunks:
    """Which chunks several documents hold."""

    common: set[tuple[int, int]]
    bits: np.ndarray
    encoded: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def is_joined(self, chunk: tuple[int, int]) -> bool:
        at = chunk[0] % BITS
        return bool(self.bits[at >> 6] >> np.uint64(at & 63) & np.uint64(1)) and chunk not in self.common


def encode_text(vocabulary: Vocabulary, text: bytes, shared: SharedChunks,
                known: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
    """Ids of a text, of which ``known`` holds those of some chunks."""
    parts, joins, waiting, at = [], [], [], 0
    for piece in cut(text):
        chunk = digest(piece)
        ids = known.get(chunk)
        if ids is None and chunk in shared.common:
            ids = shared.encoded.get(chunk)
            if ids is None:
                ids = shared.encoded[chunk] = vocabulary.encode(piece)
        if ids is None:
            waiting.append(piece)
        else:
            if waiting:
                parts.append(vocabulary.encode(b"".join(waiting)))
                joins.append(at)
                waiting = []
            parts.append(ids)
            joins.append(at + len(piece))
        at += len(piece)
    if waiting:
        parts.append(vocabulary.encode(b"".join(waiting)))
    return parts[0] if len(parts) == 1 else join_parts(vocabulary, text, parts, [j for j in joins if j < at])


def find_shared_chunks(documents: DataFrame) -> SharedChunks:
    """Count the chunks of all documents."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [digest(c) for text in batch["text"] for c in cut((text.as_py() or "").encode())]
            yield pa.RecordBatch.from_arrays([pa.array([c[i] for c in found], pa.int64()) for i in (0, 1)], ["low", "high"])

    counts = materialize(documents.select("text").mapInArrow(chunks, "low long, high long")
                                  .groupBy("low", "high").agg(F.count(F.lit(1)).alias("n")), "chunk_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_common = F.col("n") > max(COMMON_ROWS, total * COMMON_SHARE)
    common = {(r["low"], r["high"]) for r in counts.where(is_common).collect()}
    at = F.pmod("low", F.lit(BITS))
    words = (counts.where((F.col("n") > 1) & ~is_common).groupBy(F.expr(f"pmod(low, {BITS}) div 64").alias("word"))
                   .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)).cast("int")))
                        .alias("bits"))).toPandas()
    bits = np.zeros(BITS // 64, np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return SharedChunks(common, bits)


def id_batches(rows: Iterator[tuple[object, np.ndarray]], key: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows of ``(doc_id, token_ids)`` in batches of bounded size."""
    keys, ids, held = [], [], 0

    def batch() -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
        return pa.RecordBatch.from_arrays([pa.array(keys, key), pa.ListArray.from_arrays(pa.array(offsets), values)],
                                          ["doc_id", "token_ids"])

    for doc_id, found in rows:
        keys.append(doc_id)
        ids.append(found)
        held += len(found)
        if held > IDS_PER_BATCH:
            yield batch()
            keys, ids, held = [], [], 0
    yield batch()


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, token_ids)`` per document.

    Ids are those of the vocabulary's own encoder on the whole text, without
    begin or end tokens; strings of special tokens in a text become those
    tokens.  Null counts as empty: no ids.  Repeated rows stay repeated; an
    empty table gives an empty result.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    shared = spark.sparkContext.broadcast((vocabulary, find_shared_chunks(documents)))
    id_type = documents.schema["doc_id"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes, set[tuple[int, int]]]]:
        """Per document, the chunks whose ids are joined to it."""
        chunks = shared.value[1]
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = (text.as_py() or "").encode()
                yield doc_id.as_py(), data, {c for c in map(digest, cut(data)) if chunks.is_joined(c)}

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            found = []
            for doc_id, data, joined in rows([batch]):
                text = digest(b"%s|%s" % (str(doc_id).encode(), data))
                for piece in cut(data) if joined else ():
                    chunk = digest(piece)
                    if chunk in joined:
                        joined.discard(chunk)
                        found.append((*text, *chunk, None if chunk in sent else piece.decode()))
                        sent.add(chunk)
            names = ["text_low", "text_high", "low", "high", "piece"]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string() if i == 4 else pa.int64())
                                              for i in range(5)], names)

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value[0]
        for batch in batches:
            ids = [vocabulary.encode(p.as_py().encode()) for p in batch["piece"]]
            yield pa.RecordBatch.from_arrays([batch["low"], batch["high"], pa.array(ids, pa.list_(pa.int32()))],
                                             ["low", "high", "ids"])

    def encode_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chunks = shared.value
        yield from id_batches(((doc_id, encode_text(vocabulary, data, chunks, {}))
                               for doc_id, data, joined in rows(batches) if not joined), key)

    def needing_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*digest(b"%s|%s" % (str(doc_id).encode(), data)), doc_id, data.decode())
                     for doc_id, data, joined in rows([batch]) if joined]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), key, pa.string()))], ["text_low", "text_high", "doc_id", "text"])

    def encode_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chunks = shared.value

        def encoded() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                for doc_id, text, known in zip(batch["doc_id"], batch["text"], batch["chunks"]):
                    ids = {(c["low"].as_py(), c["high"].as_py()): c["ids"].values.to_numpy() for c in known}
                    yield doc_id.as_py(), encode_text(vocabulary, text.as_py().encode(), chunks, ids)

        yield from id_batches(encoded(), key)

    key = documents.limit(0).select("doc_id").toArrow().schema.field("doc_id").type
    result = StructType([id_type]).add("token_ids", ArrayType(IntegerType()))
    text_key = ["text_low", "text_high"]
    used = materialize(documents.mapInArrow(uses, "text_low long, text_high long, low long, high long, piece string"),
                       "chunk_uses")
    pieces = used.where("piece is not null").groupBy("low", "high").agg(F.first("piece").alias("piece"))
    table = pieces.mapInArrow(encode_pieces, "low long, high long, ids array<int>")
    chunks = (used.select(*text_key, "low", "high").distinct().join(table, ["low", "high"])
                  .groupBy(*text_key).agg(F.collect_list(F.struct("low", "high", "ids")).alias("chunks")))
    with_chunks = documents.mapInArrow(needing_chunks, StructType.fromDDL("text_low long, text_high long")
                                       .add(id_type).add("text", "string"))
    joined = with_chunks.join(chunks, text_key).select("doc_id", "text", "chunks")
    return documents.mapInArrow(encode_alone, result).union(joined.mapInArrow(encode_joined, result))


def decode_ids(documents: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> Column:
    """The text of the ids in a column of ``documents``, special tokens included."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.decode(i.values.to_pylist() if i.is_valid else []) for i in batch], pa.string())

    return decode(ids)
