"""Near-duplicate embeddings with randomly rotated binary codes.

A unit vector is rotated at random and kept as the signs of its coordinates, with a
correction factor: how much of the vector its signs hold. Groups of signs are bucket
keys, so close vectors meet in some bucket. There, the product of one vector with
another's signs, divided by that one's factor, is an unbiased estimate of their
cosine with a known error; only pairs whose upper confidence bound reaches the
threshold are computed exactly.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.tables import components, if_small, in_blocks, written

COSINE = 0.93
MISS = 1e-3        # chance that a pair just at the threshold shares no bucket; far smaller for closer pairs
CONFIDENCE = 4.5   # standard errors of the upper bound
PER_BUCKET = 4     # unrelated vectors of one label per bucket, about
ROWS = 1024        # vectors compared with their bucket at a time
BLOCK = 2000       # vectors of a bucket compared in one task; a pair of such blocks at most


def plan_bands(largest: int, cosine: float = COSINE, miss: float = MISS) -> tuple[int, int]:
    """Signs per bucket key, growing with the largest label, and number of keys."""
    bits = int(min(24, max(6, math.ceil(math.log2(max(2, largest) / PER_BUCKET)))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - same))


@functools.lru_cache(16)
def rotation(dimension: int, size: int) -> np.ndarray:
    """``size`` rows of stacked random rotations, scaled so that lengths stay the same."""
    rng = np.random.default_rng(dimension)
    parts = [np.linalg.qr(rng.standard_normal((dimension, dimension)))[0] for _ in range(-(-size // dimension))]
    return (np.concatenate(parts)[:size] * math.sqrt(dimension / size)).astype(np.float32)


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _encode(classes: DataFrame, bits: int, bands: int) -> DataFrame:
    """(key, label, size, code, factor, coarse): signs by band, correction factor, and the vector in 8-bit steps."""
    size = bits * bands

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d in np.unique(batch.column(2).to_numpy()):
                own = batch.filter(pa.array(batch.column(2).to_numpy() == d))
                turn = rotation(int(d), size)
                x = _matrix(own.column(3), int(d)).astype(np.float64)
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                turned = x.astype(np.float32) @ turn.T
                signs = (turned > 0).reshape(len(x), bands, bits)
                code = (signs * (1 << np.arange(bits))).sum(2).astype(np.int32)
                factor = np.abs(turned).sum(1) / math.sqrt(size)
                coarse = np.rint(x * 127 / np.abs(x).max(1, keepdims=True)).astype(np.int8)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), own.column(2), pa.array(list(code), pa.list_(pa.int32())),
                     pa.array(factor.astype(np.float32)), pa.array([c.tobytes() for c in coarse], pa.binary())],
                    ["key", "label", "size", "code", "factor", "coarse"])

    return classes.select("key", "label", "size", "embedding").mapInArrow(
        encode, "key long, label int, size int, code array<int>, factor float, coarse binary")


def _candidates(codes: DataFrame, bits: int, bands: int, cosine: float) -> DataFrame:
    """Pairs of a bucket whose estimated cosine may reach the threshold, each from its first common bucket only."""
    size = bits * bands

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        bucket = None

        def pairs() -> Iterator[pa.RecordBatch]:
            keys, own = np.array([h[0] for h in held], np.int64), np.array([h[5] for h in held])
            across = bucket[1] != bucket[2]  # pairs within a part meet in the part's own block
            code = np.array([h[2] for h in held], np.int32)
            factor = np.array([h[3] for h in held], np.float32)
            x = np.stack([np.frombuffer(h[4], np.int8) for h in held]).astype(np.float32)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            turn = rotation(x.shape[1], size)
            signs = ((code[:, :, None] >> np.arange(bits)) & 1).reshape(len(held), size).astype(np.float32) * 2 - 1
            signs /= math.sqrt(size) * factor[:, None]
            error = CONFIDENCE * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(size - 1) + 0.01
            for at in range(0, len(held), ROWS):
                estimate = (x[at:at + ROWS] @ turn.T) @ signs.T
                a, b = np.nonzero(estimate + error >= cosine)
                a += at
                ok = (keys[a] < keys[b]) & ((own[a] != own[b]) | (not across))
                a, b = a[ok], b[ok]
                if len(a):
                    first = np.concatenate([(code[a[i:i + 65536]] == code[b[i:i + 65536]]).argmax(1) for i in range(0, len(a), 65536)])
                    ok = first == held[0][1]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[a[ok]]), pa.array(keys[b[ok]])], ["a", "b"])

        for batch in batches:
            for *key, band, code, factor, coarse, own, name in zip(*(c.to_pylist() for c in batch.columns)):
                row = name, band, code, factor, coarse, own
                if key != bucket:
                    if len(held) > 1:
                        yield from pairs()
                    bucket, held = key, []
                held.append(row)
        if len(held) > 1:
            yield from pairs()

    codes = written(codes, "vector_codes")
    placed = codes.select("key", "label", "size", "code", "factor", "coarse", F.posexplode("code").alias("band", "part"))
    placed = placed.select(F.xxhash64("label", "size", "band", "part").alias("bucket"), "key", "band", "code", "factor", "coarse")
    large = written(placed.groupBy("bucket").agg(F.count("*").alias("held")).where(F.col("held") > BLOCK), "vector_buckets")
    placed = in_blocks(placed.join(if_small(large), "bucket", "left").na.fill(1, ["held"]), "bucket", "held", "key", BLOCK)
    block = ["bucket", "block_i", "block_j"]
    return (placed.select(*block, "band", "code", "factor", "coarse", "block_own", "key")
            .repartition(*block).sortWithinPartitions(*block).mapInArrow(compare, "a long, b long"))


def _exact(pairs: DataFrame, cosine: float) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(4).to_numpy()
            for d in np.unique(sizes):
                own = batch.filter(pa.array(sizes == d))
                x, y = (_matrix(own.column(i), int(d)).astype(np.float64) for i in (2, 3))
                x, y = (v / np.abs(v).max(1, keepdims=True) for v in (x, y))
                value = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))
                yield own.select(["a", "b"]).filter(pa.array(value >= cosine))

    return pairs.select("a", "b", "vector_a", "vector_b", "size").mapInArrow(compute, "a long, b long")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable, itself included) and kept. Rows whose label
    is null, or whose vector is null, empty, zero or has a null or non-finite component,
    are linked with nothing; so are vectors of different length. Equal vectors count
    as one while searching, so many copies cost no pairs.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    some = F.exists("embedding", lambda v: v != 0)
    valid = F.coalesce(F.col("label").isNotNull() & ~bad & some, F.lit(False))
    vectors = vectors.select("vec_id", F.col("label").cast("int").alias("label"), "embedding").withColumn(
        "key", F.when(valid, F.xxhash64("label", "embedding")))
    classes = written(vectors.where("key is not null").groupBy("key").agg(
        F.count("*").alias("n"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")), "vector_classes")
    largest = classes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 1
    bits, bands = plan_bands(largest, cosine)
    pairs = _candidates(_encode(classes, bits, bands), bits, bands, cosine)
    side = lambda c: classes.select(F.col("key").alias(c), F.col("embedding").alias(f"vector_{c}"), *(["size"] if c == "a" else []))
    links = written(_exact(pairs.join(side("a"), "a").join(side("b"), "b"), cosine), "vector_links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = (both.join(classes.select(F.col("key").alias("b"), "n"), "b").groupBy(F.col("a").alias("key"))
              .agg(F.sum("n").alias("linked")))
    found = components(links, "vector_components")
    placed = (classes.select("key", "n").join(degree, "key", "left").join(found, F.col("key") == F.col("node"), "left")
              .select("key", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "key").alias("component")))
    rows = vectors.select("vec_id", "key").join(placed, "key", "left")
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (rows.join(smallest, "component", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept")))
