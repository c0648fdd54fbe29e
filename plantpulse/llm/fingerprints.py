"""Document fingerprints from locally consistent parsing.

A text is split into phrases at places that depend only on a few neighbouring
symbols: deterministic coin tossing turns neighbouring names into small labels, and
each local minimum of the labels starts a phrase. A phrase's name is a hash of the
names in it, and the names are parsed again. A passage that two texts share gets
the same phrases in both but for its very ends, wherever it starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.arrays import BYTE_VALUES, chunks, hash_runs, mix, powers, text_bytes
from plantpulse.session import ship_package

LEVELS = 3
SIZE = 64  # phrase names kept per fingerprint
ROWS_PER_RANGE = 2000
FIELDS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _toss(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a value differs from the one before, plus that bit; neighbours stay different."""
    before = np.empty_like(x)
    before[1:] = x[:-1]
    before[first] = ~x[first]
    low = x ^ before
    low &= -low
    return (np.bitwise_count(low - np.ones(1, x.dtype)) * np.uint8(2) + ((x & low) != 0)).astype(np.uint8)


def parse(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of the next level; ``first`` holds where each non-empty text starts."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[first] = True
    at = np.flatnonzero(new)
    length = np.diff(at, append=len(names)).astype(np.uint64)
    units = np.where(length > 1, mix(names[at] + length), names[at])  # a run of one name is one unit
    first = np.searchsorted(at, first)
    labels = units
    for _ in range(4):
        labels = _toss(labels, first)
    start = np.zeros(len(units), bool)
    start[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    start[first] = True
    start[first[1:] - 1] = False
    start[first] = True
    at = np.flatnonzero(start)
    within = np.arange(len(units)) - np.repeat(at, np.diff(at, append=len(units)))
    return mix(np.add.reduceat(units * powers(int(within.max()) + 1)[within], at)), np.searchsorted(at, first)


def fingerprint(data: np.ndarray, offsets: np.ndarray, levels: int = LEVELS, size: int = SIZE) -> list[tuple[int, np.ndarray]]:
    """For each text: a hash of the whole, and the ``size`` smallest names of its phrases."""
    lengths = np.diff(offsets)
    some = np.flatnonzero(lengths)
    none = np.empty(0, np.uint32)
    out: list[tuple[int, np.ndarray]] = [(0, none)] * len(lengths)
    if not len(some):
        return out
    names, first = BYTE_VALUES[data], offsets[some]
    whole = hash_runs(data, offsets[some], offsets[some + 1])
    for _ in range(levels):
        names, first = parse(names, first)
    text = np.repeat(np.arange(len(some)), np.diff(first, append=len(names)))
    ranked = np.unique((text.astype(np.uint64) << np.uint64(32)) | (names >> np.uint64(32)))
    edge = np.searchsorted(ranked, np.arange(len(some) + 1, dtype=np.uint64) << np.uint64(32))
    for k, i in enumerate(some):
        out[i] = int(whole[k]), ranked[edge[k]:min(edge[k + 1], edge[k] + size)].astype(np.uint32)
    return out


def as_text(mark: tuple[int, np.ndarray]) -> str:
    return f"{mark[0]:016x}" + mark[1].astype(">u4").tobytes().hex()


def likeness(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray], size: int = SIZE) -> float:
    """Estimated share of phrases in common (0 to 1): twice those in both by the sum of both."""
    if a[0] == b[0]:
        return 1.0
    union = np.union1d(a[1], b[1])[:size]
    if not len(union):
        return 0.0
    both = np.isin(union, a[1], assume_unique=True) & np.isin(union, b[1], assume_unique=True)
    share = both.sum() / len(union)
    return float(2 * share / (1 + share))


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows in ranges of descending doc_id, each range followed by the first row of the next one, marked ``guest``."""
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2**63)).alias("key"))
    rows, top = docs.agg(F.count("*"), F.max("key")).first()
    ranges = int(min(50_000, max(1, rows // ROWS_PER_RANGE)))
    if ranges > 1:
        cuts = docs.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    else:
        cuts = []
    bounds = np.array(sorted({*cuts, top if top is not None else 0}), np.int64)

    @F.pandas_udf("array<struct<range:int,guest:boolean>>")
    def placed(key):
        import pandas as pd
        own = np.searchsorted(bounds, key.to_numpy())
        last = bounds[own] == key.to_numpy()
        return pd.Series([[(int(o), False), (int((o + 1) % len(bounds)), True)] if e else [(int(o), False)]
                          for o, e in zip(own, last)])

    return (docs.withColumn("to", F.explode(placed("key"))).select("doc_id", "text", "key", "to.range", "to.guest")
            .repartition("range").sortWithinPartitions("range", "guest", F.desc("key"), "text"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text) and an edited version of it.

    In the edited text the last third of the characters is replaced by as many first
    characters of the next document in descending doc_id; the last document is
    followed by the first. A null text is empty, a null doc_id comes last, and rows
    that share a doc_id follow each other by text. Equal texts have equal
    fingerprints; a single document is its own successor.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "guest"))):
                held.append((row[0], row[1] or "", row[2], row[3]))
                size += len(held[-1][1])
                if size > 1_000_000 and len(held) > 1:
                    yield emit(held)
                    held, size = held[-1:], len(held[-1][1])
        if held:
            yield emit([*held, (None, "", -1, True)])

    def emit(rows: list[tuple]) -> pa.RecordBatch:
        """Results for all rows but the last, which only follows."""
        edited = []
        for (_, text, _, _), (_, after, _, _) in zip(rows, rows[1:]):
            n = len(text) // 3
            edited.append(text[:len(text) - n] + after[:n])
        marks = []
        for texts in ([r[1] for r in rows], edited):
            data, offsets = text_bytes(pa.array(texts, pa.large_string()))
            marks.append([m for i, j in chunks(offsets) for m in fingerprint(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])])
        out = [(rows[i][0], len(rows[i][1]), hashlib.sha256(e.encode()).hexdigest(), as_text(marks[0][i]), as_text(marks[1][i]),
                likeness(marks[0][i], marks[1][i]), likeness(marks[0][i], marks[0][i + 1]))
               for i, e in enumerate(edited) if not rows[i][3]]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = list(zip(*out)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in FIELDS.split(", ")])

    return _with_next(docs).mapInArrow(run, FIELDS)
