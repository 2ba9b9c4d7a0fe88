"""Token ids from shared chunks, against the tokenizers library.
All texts are made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from forecourt.llm import byte_pairs
from forecourt.llm.byte_pairs import Vocabulary, cut, decode_ids, digest, encode_documents, encode_text

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def passages(rng, n):
    words = ["it's", "the", "Größe", "naïve", "дом", "日本語", "1234", "x" * 40, "...", "\n\n", "  ", "\t", "<|endoftext|>", "é"]
    words += ["".join(rng.choices("abcdefghij", k=rng.randrange(1, 12))) for _ in range(200)]
    return [rng.choice([" ", " ", ""]).join(rng.choices(words, k=rng.choice([30, 300, 1500]))) for _ in range(n)]


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_any_known_chunks_give_the_library_s_ids(vocabulary, library):
    rng = random.Random(4)
    shared = byte_pairs.SharedChunks(set(), None)
    for text in passages(rng, 60):
        data = text.encode()
        pieces = cut(data)
        assert b"".join(pieces) == data
        known = {digest(p): vocabulary.encode(p) for p in pieces if rng.random() < .5}
        assert encode_text(vocabulary, data, shared, known).tolist() == expected(library, text)[0]


def test_joins_anywhere_are_repaired(vocabulary, library):
    text = "It's  1999<|endoftext|>, isn't\n\n it?日本語 naïve   " * 3
    data, whole = text.encode(), expected(library, text)[0]
    starts = [i for i in range(1, len(data)) if data[i] & 0xC0 != 0x80]
    for a in starts:
        for b in (a, *starts[::7]):
            joins = sorted({a, b})
            parts = [vocabulary.encode(data[i:j]) for i, j in zip([0, *joins], [*joins, len(data)])]
            assert byte_pairs.join_parts(vocabulary, data, parts, joins).tolist() == whole


@pytest.mark.parametrize("common_rows", [0, 1_000])
def test_corpus_with_shared_passages(spark, vocabulary, library, monkeypatch, common_rows):
    monkeypatch.setattr(byte_pairs, "COMMON_ROWS", common_rows)
    rng = random.Random(8)
    shared = passages(rng, 5)
    texts = [None, "", " ", "<|endoftext|>", "word " * 40_000, "a" * 100_000]
    texts += ["".join(rng.choices(shared, k=2) + passages(rng, 1)) for _ in range(30)] + shared * 3
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, texts[7], "clash"), (None, texts[8], None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, token_ids string").repartition(5)
    encoded = encode_documents(documents, vocabulary)
    got = encoded.select("doc_id", "token_ids", decode_ids(encoded, vocabulary).alias("text")).collect()
    want = [(i, *expected(library, t)) for i, t, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table(spark, vocabulary):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
