"""Byte-level BPE: whole columns of texts to token ids and back, exactly as the tokenizer file defines them.

A batch of texts is cut into words, and only its distinct words are merged: their
symbols stand in one flat array, and each round replaces the lowest-ranked pair of
every word at once. Ranks come from a binary search over the sorted pairs.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.arrays import text_bytes

CHUNK = 1 << 20  # characters encoded at once; a longer text is a chunk of its own
NONE = np.iinfo(np.int64).max
OLD = re.compile("[\x00-\u0500]*")  # characters that all Unicode versions class alike

# How the vocabulary's texts are cut into words: contractions, letters, numbers and
# other signs, each with one space before them, and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in the tokenizer file: printable Latin-1 is itself, the rest follows from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@functools.lru_cache(1)
def _newer_letters() -> tuple[regex.Pattern, regex.Pattern]:
    """Letters and numbers that only later Unicode versions know, and the word pattern that takes them for other signs."""
    known = regex.compile(r"[\p{L}\p{N}]")
    ranges: list[list[int]] = []
    for c in chain(range(0xD800), range(0xE000, 0x110000)):
        if unicodedata.category(chr(c)) == "Cn" and known.match(chr(c)):
            if ranges and ranges[-1][1] == c - 1:
                ranges[-1][1] = c
            else:
                ranges.append([c, c])
    newer = "[" + "".join(f"\\U{a:08X}-\\U{b:08X}" for a, b in ranges) + "]" if ranges else "(?!)"
    word = WORDS.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|{newer})")
    for kind in (r"\p{L}+", r"\p{N}+"):
        word = word.replace(" ?" + kind, f" ?(?:(?!{newer}){kind[:-1]})+")
    return regex.compile(newer), regex.compile(word)


class Vocabulary:
    """Tokens, merges and marks of a byte-level BPE tokenizer file (its JSON content)."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        signs, ids = byte_signs(), spec["model"]["vocab"]
        self.marks = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(signs[c] for c in t) for t, i in ids.items()} | {i: t.encode() for t, i in self.marks.items()}
        self.tokens = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())
        self.of_byte = np.zeros(256, np.int64)
        for sign, byte in signs.items():
            self.of_byte[byte] = ids[sign]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.marks, key=len, reverse=True))) + ")") if self.marks else None
        self.word = regex.compile(WORDS)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, ``NONE`` for those that never merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words in a row, and the offset of each word in them; words are given by their joined bytes."""
        ids, place = self.of_byte[data], np.arange(len(data))
        word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        rank = np.full(len(ids), NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self.rank(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            settled = lowest == NONE
            if settled.any():
                done.append((ids[settled], place[settled], word[settled]))
            at = np.flatnonzero((rank == lowest) & ~settled)
            # Of pairs that overlap, as in "aaa", every other one from the left is merged.
            order = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            at = at[(order - first) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep, new = ~settled, np.zeros(len(ids), bool)
            keep[at + 1] = False
            new[at] = True
            ids, place, word, rank, new = (x[keep] for x in (ids, place, word, rank, new))
            new[:-1] |= new[1:]
            new = np.flatnonzero(new)
            rank[new] = NONE
            new = new[new < len(ids) - 1]
            new = new[word[new] == word[new + 1]]
            rank[new] = self.rank(ids[new], ids[new + 1])
        ids, place, word = (np.concatenate(x) for x in zip(*done)) if done else (np.empty(0, np.int64),) * 3
        return ids[np.argsort(place)], np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(offsets) - 1))])

    def words(self, text: str) -> list[str]:
        """The words of a text; a mark such as an end of text is a word of its own."""
        word = self.word
        if OLD.fullmatch(text) is None:
            newer, other = _newer_letters()
            word = other if newer.search(text) else word
        if not self.cut or not self.cut.search(text):
            return word.findall(text)
        return [w for part in self.cut.split(text) for w in ([part] if part in self.marks else word.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text in them."""
        words = [self.words(t) for t in texts]
        ends = np.cumsum([0, *map(len, words)])
        coded = pa.array(chain.from_iterable(words), pa.large_string()).dictionary_encode()
        data, offsets = text_bytes(coded.dictionary)
        ids, at = self.merge(data, offsets)
        for mark, i in self.marks.items():
            known = pc.index(coded.dictionary, mark).as_py()
            if known >= 0:
                ids = np.concatenate([ids[:at[known]], [i], ids[at[known + 1]:]])
                at[known + 1:] += 1 - (at[known + 1] - at[known])
        use = coded.indices.to_numpy()
        count = np.diff(at)[use]
        before = np.concatenate([[0], np.cumsum(count)])
        return ids[np.repeat(at[use] - before[:-1], count) + np.arange(before[-1])].astype(np.int32), before[ends]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; bytes that form no character become U+FFFD, unknown ids nothing."""
        flat = ids.flatten()
        inside = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.tokens)))
        parts = self.tokens.take(pc.if_else(inside, flat, None)).fill_null(b"")
        data, at = text_bytes(parts)
        ends = at[np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])].tolist()
        raw = data.tobytes()
        return pa.array([None if gone else raw[a:b].decode(errors="replace")
                         for a, b, gone in zip(ends, ends[1:], ids.is_null().to_pylist())], pa.string())


@functools.lru_cache(2)
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary in ``content``, read once per worker."""
    return Vocabulary(content)


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    yield held


def tokenizer(spark: SparkSession, content: bytes) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode texts to arrays of ids, and decode such arrays.

    ``content`` is a byte-level BPE tokenizer file in JSON; its added tokens count as such
    wherever they stand in a text, and no others are added. A null text is empty, as
    is an array of no ids; a null array gives a null text.
    """
    shared = spark.sparkContext.broadcast(content)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(shared.value)
        for batch in batches:
            found = [own.encode(texts) for texts in _chunks(batch.fill_null("").to_pylist())]
            sizes = np.concatenate([np.diff(at) for _, at in found])
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.ListArray.from_arrays(ends, pa.array(np.concatenate([ids for ids, _ in found])))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(shared.value)
        for batch in batches:
            yield own.decode(batch)

    return encode, decode
