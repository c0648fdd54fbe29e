"""Byte-level BPE against the tokenizers library, on given documents, made-up texts and every kind of character."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from plantpulse.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def own(path):
    with open(path, "rb") as f:
        return byte_pairs.Vocabulary(f.read())


def ids_of(own, texts):
    ids, at = own.encode(texts)
    return [ids[a:b].tolist() for a, b in zip(at, at[1:])]


def odd_texts():
    rng = random.Random(4)
    letters = "aabbcde  \n\t'sl-.,<|>019é 　ж語😀́"
    texts = ["", " ", "a" * 1001, " " * 50 + "x", "it's we'LL", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>\n", "<|endoftext", "\x00\x1c\x85"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdefghij", k=5000)), "the end " * 40_000]
    return texts


def test_ids_equal_the_library(own, path):
    theirs = Tokenizer.from_file(path)
    for texts in (odd_texts(), [f"a{chr(c)}1{chr(c)}.{chr(c)}" for c in range(0x30000) if not 0xD800 <= c < 0xE000]):
        expected = [e.ids for e in theirs.encode_batch(texts, add_special_tokens=False)]
        assert ids_of(own, texts) == expected


def test_any_ids_decode_as_in_the_library(own, path):
    import pyarrow as pa
    theirs, rng = Tokenizer.from_file(path), random.Random(9)
    lists = [[rng.choice([rng.randrange(50_257), rng.randrange(256)]) for _ in range(rng.randint(0, 12))] for _ in range(4000)]
    assert own.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == theirs.decode_batch(lists, skip_special_tokens=False)


def test_columns_of_texts_make_the_round_trip(spark, path):
    with open(path, "rb") as f:
        encode, decode = byte_pairs.tokenizer(spark, f.read())
    texts = [*odd_texts()[:300], None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = docs.select("doc_id", "text", encode("text").alias("tokens")).select("*", decode("tokens").alias("back")).collect()
    theirs = Tokenizer.from_file(path)
    assert len(found) == len(texts)
    for r in found:
        assert r["back"] == (r["text"] or "") and r["tokens"] == theirs.encode(r["text"] or "", add_special_tokens=False).ids
    assert docs.limit(0).select(encode("text")).count() == 0


def test_texts_are_encoded_in_small_chunks():
    texts = ["a" * 300_000] * 8
    chunks = list(byte_pairs._chunks(texts))
    assert [t for c in chunks for t in c] == texts
    assert max(sum(map(len, c)) for c in chunks) <= 1 << 20  # the arrays of a chunk take many bytes for each character
