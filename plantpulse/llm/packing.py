"""Pack tokenised documents into fixed-length sequences by harmonic classes.

A document's ids are cut into pieces whose lengths are the capacity divided by 1,
2, 4, 8, ... A class of pieces fills its sequences with a fixed number of pieces
each, so a piece's place follows from its number within its class alone, and all
classes and workers fill their sequences independently. Since every class size
divides the next larger one, the open sequences at the ends of the classes close
each other: only the very last sequence is padded.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.arrays import chunks, hash_runs, text_bytes
from plantpulse.llm.tables import running_total, written

CAPACITY = 2048
END_ID = 1
MARKS = {"<|endoftext|>": 50256}  # texts that are one id wherever they stand, which the rank file leaves out
PIECES = "doc_id long, row long, start long, length long, ids_crc32 long, doc_tokens long"


# Split pattern of the byte-level vocabulary: contractions, words, numbers and
# other signs with one space before them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class CachedTokenizer:
    """Byte-level BPE over whole batches, which encodes each distinct word once.

    ``ranks`` is the content of a rank file: a base64 token and its id per line. The
    split pattern never joins a word with the white space after it, so a text may
    be cut before white space without changing its ids.
    """

    def __init__(self, ranks: bytes, marks: dict[str, int] = MARKS, keep: int = 1 << 20):
        import tiktoken
        lines = (line.split() for line in ranks.splitlines() if line)
        tokens = {base64.b64decode(t): int(r) for t, r in lines}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens=marks, mergeable_ranks=dict(tokens))
        tokens |= {mark.encode(): i for mark, i in marks.items()}
        self.lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        self.lengths[list(tokens.values())] = [len(t) for t in tokens]
        self.keep = keep
        self.clear()

    def clear(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new words: those between plain white space and a plain last letter as one text, the rest alone."""
        last = data[ends - 1]
        wide = (last >= 0x80) & ((data[ends - 2] == 0xC2) | ((data[ends - 3] >= 0xE1) & (data[ends - 3] <= 0xE3)))
        joined = ((data[starts] == 0x20) | (data[starts] == 0x0A)) & (last > 0x20) & ~wide
        order = np.argsort(~joined, kind="stable")
        hashes, starts, ends = hashes[order], starts[order], ends[order]
        n, raw = int(joined.sum()), data.tobytes()
        text = b"".join(raw[s:e] for s, e in zip(starts[:n], ends[:n])).decode()
        ids = self.bpe.encode_to_numpy(text, allowed_special="all").astype(np.uint32)
        stop = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(ends[:n] - starts[:n])) + 1
        rest = [self.bpe.encode(raw[s:e].decode(), allowed_special="all") for s, e in zip(starts[n:], ends[n:])]
        count = np.concatenate([np.diff(stop, prepend=0), np.fromiter(map(len, rest), np.int64, len(rest))]).astype(np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(rest), np.uint32)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text in them."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 3:
            # Before white space that follows something else; after bytes that may end
            # wide white space the text stays whole.
            wide = np.zeros(len(data), bool)
            wide[3:] = (data[2:-1] >= 0x80) & ((data[1:-2] == 0xC2) | ((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)))
            cut[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20) & ~wide[1:]
            cut[1:4] = False
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes = hash_runs(data, starts, ends)
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        slot = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = slot < len(self.known)
        new[inside] = self.known[slot[inside]] != distinct[inside]
        if len(self.known) + new.sum() > self.keep:
            self.clear()
            new[:] = True
        if new.any():
            self.learn(distinct[new], data, starts[at[new]], ends[at[new]])
            slot = np.searchsorted(self.known, distinct)
        first, count = self.first[slot][inverse], self.count[slot][inverse]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.searchsorted(edges, offsets)]


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths of ``n`` ids: full sequences first, then ever smaller halves of the capacity."""
    rest = n % capacity
    return [capacity] * (n // capacity) + [1 << k for k in range(capacity.bit_length() - 1, -1, -1) if rest >> k & 1]


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise (doc_id, text) and cut each document: one row per piece, with the CRC of its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachedTokenizer(shared.value)
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            keys, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i, j in chunks(offsets):
                ids, at = tokenizer.encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                out = []
                for k in range(i, j):
                    own = np.append(ids[at[k - i]:at[k - i + 1]], np.uint32(end_id)).astype("<u4").tobytes()
                    n, start = len(own) // 4, 0
                    for length in cut_lengths(n, capacity):
                        out.append((keys[k], rows[k], start, length, zlib.crc32(own[4 * start:4 * (start + length)]), n))
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 ["doc_id", "row", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every document's ids, with ``end_id`` appended, in sequences of ``capacity`` ids.

    ``docs`` holds (doc_id, text); ``ranks`` is the content of a byte-level BPE
    rank file and ``capacity`` a power of two. Returns one row per piece: doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id and offset. A null or empty
    text is one piece with the end id. Rows that repeat are packed separately, a
    null doc_id stays null, and an empty table gives no rows.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    pieces = written(token_pieces(docs, ranks, capacity, end_id), "packing")
    larger = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    classes = (pieces.groupBy("length").agg(F.count("*").alias("n"))  # one row per class, a dozen in all
               .select("length", F.coalesce(F.sum(F.col("n") * F.col("length")).over(larger), F.lit(0)).alias("base")))
    placed = running_total(pieces, ["length"], ["doc_id", "start", "ids_crc32"], F.lit(1), "number", ["row"]).join(F.broadcast(classes), "length")
    at = F.col("base") + F.col("number") * F.col("length")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         F.floor(at / capacity).cast("long").alias("sequence_id"), (at % capacity).cast("long").alias("offset"))


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``, read by the driver and sent to the workers by value."""
    with open(path, "rb") as f:
        return f.read()
