"""Near-duplicate documents by one-permutation MinHash.

Every document's set of word shingles is hashed once; the smallest hash in each of
``BINS`` equal ranges is its signature, and empty bins borrow from full ones
(optimal densification). Documents that agree on a band of bins share a bucket.
A bucket gives only star-shaped candidate edges, from each member to its centre, so
their number is linear in the members. Links are confirmed on full shingle sets:
first each document against one centre, then, around the centres whose members are
not yet one component, all pairs of different components in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.arrays import LOWER, SPACE, chunks, hash_runs, mix, runs, signed, text_bytes
from plantpulse.llm.tables import components, in_blocks, result_table, row_key, written

WORDS = 5        # words per shingle
LIKENESS = 80    # percent of the union that two sets must share
BINS = 256
BAND = 6         # bins per band; two sets with 0.8 in common miss all 42 bands once in 350,000 pairs
BLOCK = 2000     # sets of one neighbourhood compared in one task
_ADD = np.uint64(0x9E3779B97F4A7C15)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
# For each bin (row), the turn at which its own hash sequence comes to each other bin.
_TURN = np.random.default_rng(5).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    data = LOWER[data]
    starts, ends = runs(~SPACE[data], offsets)
    hashes = hash_runs(data, starts, ends)
    edge = np.searchsorted(starts, offsets)
    for a, b in zip(edge, edge[1:]):
        own = hashes[a:b]
        if len(own) > words:
            joined = own[:len(own) - words + 1]
            for k in range(1, words):
                joined = mix(joined * _ADD + own[k:len(own) - words + 1 + k])
            yield np.unique(joined)
        elif len(own):
            joined = own[:1]
            for k in range(1, len(own)):
                joined = mix(joined * _ADD + own[k:k + 1])
            yield joined
        else:
            yield own


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; an empty bin takes that of the first full one in its own hash sequence."""
    if not len(shingles):
        return np.zeros(BINS, np.uint64)
    at = np.searchsorted(shingles, _EDGES)
    filled = np.diff(at, append=len(shingles)) > 0
    full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
    out = np.zeros(BINS, np.uint64)
    out[full] = shingles[at[full]]
    turns = _TURN[np.ix_(empty, full)]
    first = turns.argmin(axis=1)
    out[empty] = out[full[first]] + turns[np.arange(len(empty)), first]
    return out


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of the signature."""
    n = BINS // BAND
    bands = signature(shingles)[:n * BAND].reshape(n, BAND)
    key = np.arange(n, dtype=np.uint64)
    for k in range(BAND):
        key = mix(key * _ADD + bands[:, k])
    return key


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """(row, doc_id, n_shingles, set_key, bands) per document; the key is a hash of the whole set, null if empty."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            sets, keys, bands = [], [], []
            for i, j in chunks(offsets):
                for s in shingle_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], words):
                    sets.append(len(s))
                    keys.append(set_key(s) if len(s) else None)
                    bands.append(signed(band_keys(s)) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sets, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["row", "doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("row", "doc_id", "text").mapInArrow(
        sign, "row long, doc_id long, n_shingles long, set_key long, bands array<long>")


def set_key(shingles: np.ndarray) -> int:
    return int(signed(mix(np.add.reduce(mix(shingles + _ADD), keepdims=True) + np.uint64(len(shingles))))[0])


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(set_key, shingles) with the whole set as packed hashes, for the documents named in ``wanted`` (row)."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for i, j in chunks(offsets):
                found = list(shingle_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], words))
                yield pa.RecordBatch.from_arrays([pa.array(list(map(set_key, found)), pa.int64()),
                                                  pa.array([s.tobytes() for s in found], pa.binary())], ["set_key", "shingles"])

    return docs.join(wanted, "row", "left_semi").select("text").mapInArrow(sets, "set_key long, shingles binary")


def _linked_to_centre(pairs: DataFrame, percent: int) -> DataFrame:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(confirm, "a long, b long")


def _links_between(parts: np.ndarray, sets: list[np.ndarray], percent: int) -> set[tuple[int, int]]:
    """Joins parts that hold linked sets, by exact intersection sizes: each part with the smallest one that it reaches."""
    largest = np.bincount(np.unique(parts, return_inverse=True)[1])
    labels = np.unique(parts)
    rest = np.flatnonzero(parts != labels[largest.argmax()])
    size = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), size.astype(int))
    tokens, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = df[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    both = np.zeros((len(rest), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width, last = 4096, int(column[-1]) + 1 if len(column) else 0
    for at in range(0, last, width):  # counts stay exact: sums of ones below 2**24
        a, b = np.searchsorted(column, [at, at + width])
        held = np.zeros((len(sets), min(width, last - at)), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        both += held[rest] @ held.T
    linked = (100 * both >= percent * (size[rest][:, None] + size[None] - both)) & (parts[rest][:, None] != parts[None])
    x, y = np.nonzero(linked)
    x, y = np.searchsorted(labels, parts[rest[x]]), np.searchsorted(labels, parts[y])
    reach = np.arange(len(labels))
    while len(x):
        low = np.minimum(reach[x], reach[y])
        if (low == reach[x]).all() and (low == reach[y]).all():
            break
        np.minimum.at(reach, x, low)
        np.minimum.at(reach, y, low)
    moved = np.flatnonzero(reach != np.arange(len(labels)))
    return set(zip(labels[moved].tolist(), labels[reach[moved]].tolist()))


def _links_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links between components among the members (centre, block_i, block_j, component, shingles) of each block."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = _links_between(np.array(parts), sets, percent) if len(set(parts)) > 1 else set()
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for *key, part, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if key != block:
                    if block is not None:
                        yield links()
                    block, parts, sets = key, [], []
                parts.append(part)
                sets.append(np.frombuffer(raw, np.uint64))
        if block is not None:
            yield links()

    keys = ["centre", "block_i", "block_j"]
    return (members.select(*keys, "component", "shingles").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compare, "a long, b long"))


@result_table("near_duplicates")
def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = LIKENESS) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets share at least ``percent`` percent of their union.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included), kept (whether that is its own) and
    ``row``, a key of the document's content. A text without words is linked with
    nothing. Rows that repeat a doc_id and text are all kept or all dropped; a null
    doc_id is never the smallest unless all of a group are null.
    """
    docs = docs.select("doc_id", "text", row_key("doc_id", "text").alias("row"))
    signed_docs = written(_signatures(docs, words), "minhash_signatures")
    # Equal sets are one class from here on, however many documents hold it.
    classes = written(signed_docs.where("set_key is not null").groupBy("set_key")
                      .agg(F.min("row").alias("row"), F.first("bands").alias("bands")), "minhash_classes")
    bands = classes.select("set_key", F.explode("bands").alias("band"))
    centres = bands.groupBy("band").agg(F.min("set_key").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = written(bands.join(centres, "band").where("set_key != centre").select("centre", "set_key").distinct(), "minhash_stars")
    near = stars.select("set_key").unionByName(stars.select(F.col("centre").alias("set_key"))).distinct()
    sets = written(_full_sets(docs, classes.join(near, "set_key", "left_semi").select("row"), words)
                   .join(near, "set_key", "left_semi"), "minhash_sets")
    first = stars.groupBy(F.col("set_key").alias("a")).agg(F.min("centre").alias("b"))
    pairs = (first.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("shingles_a")), "a")
             .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("shingles_b")), "b"))
    links = written(_linked_to_centre(pairs, percent), "minhash_links")
    grouped = written(near.join(components(links, "minhash_components"), near["set_key"] == F.col("node"), "left")
                      .select("set_key", F.coalesce("component", "set_key").alias("component")), "minhash_grouped")
    around = (stars.unionByName(stars.select("centre", F.col("centre").alias("set_key")).distinct()).join(grouped, "set_key"))
    mixed = (around.groupBy("centre").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("centre", "n"))
    members = in_blocks(around.join(mixed, "centre"), "centre", "n", "set_key", BLOCK).join(sets, "set_key")
    links = links.unionByName(_links_in_blocks(members, percent)).unionByName(
        grouped.where("set_key != component").select(F.col("set_key").alias("a"), F.col("component").alias("b")))
    final = components(links, "minhash_components")
    placed = (signed_docs.drop("bands").join(final, F.col("set_key") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(smallest, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "row"))
