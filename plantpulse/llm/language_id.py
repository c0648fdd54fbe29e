"""Language identification with interpolated Kneser-Ney character models.

One character model per language is fitted on a bounded sample of labelled
documents. The models are kept as sorted arrays of n-gram hashes with one column
of log probabilities per language, so that one search serves all languages. A text
gets the language with the lowest cross-entropy per character, and is rejected if
that lies above what labelled documents of its length show.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantpulse.llm.arrays import mix, signed
from plantpulse.llm.tables import if_small, written
from plantpulse.session import ship_package

ORDER = 4
DISCOUNT = 0.75
DOCS_PER_LANGUAGE = 1000  # labelled documents that fit and calibrate one model
MARGIN = 1.0              # nats per character allowed beyond the calibrated bound
COUNTS = "lang string, n int, gram long, context long, suffix long, count long"
SCORES = "lang_pred string, score double, cross_entropy double, n_letters long, rejected boolean"

_LETTERS: np.ndarray | None = None


def letters() -> np.ndarray:
    """Marks the code points that are letters."""
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _LETTERS


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased letters of all texts, with every run of other characters as one 0; text offsets and letter counts."""
    joined = "\x00".join((t or "").replace("\x00", " ") for t in texts).lower() + "\x00"
    cp = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(cp == 0)
    cp = np.where(letters()[cp], cp, 0)
    keep = cp != 0
    keep[1:] |= cp[:-1] != 0
    count = np.concatenate([[0], np.cumsum(keep)])
    offsets = count[np.concatenate([[0], ends + 1])]
    total = np.concatenate([[0], np.cumsum(cp != 0)])
    return cp[keep], offsets, np.diff(total[np.concatenate([[0], ends + 1])])


def grams(cp: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1- to ORDER-grams that end at each character; a text starts after a space."""
    first = offsets[:-1][np.diff(offsets) > 0]
    own = mix(cp.astype(np.uint64) + np.uint64(1))
    space = mix(np.ones(1, np.uint64))
    out, edge = [own], space
    for n in range(2, ORDER + 1):
        before = np.empty_like(own)
        before[1:] = out[-1][:-1]
        before[first] = edge
        out.append(mix(before * np.uint64(0x9E3779B97F4A7C15) + own + np.uint64(n)))
        edge = mix(edge * np.uint64(0x9E3779B97F4A7C15) + space + np.uint64(n))
    return out


def contexts(hashes: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
    """The (n-1)-gram before each character."""
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    edge = space = mix(np.ones(1, np.uint64))
    for k in range(2, n):
        edge = mix(edge * np.uint64(0x9E3779B97F4A7C15) + space + np.uint64(k))
    before[offsets[:-1][np.diff(offsets) > 0]] = edge
    return before


def text_groups(texts: list[str], size: int = 2_000_000) -> Iterator[list[str]]:
    """Whole texts in groups of about ``size`` characters, so that long ones are not all in memory at once."""
    group, n = [], 0
    for text in texts:
        if group and n + len(text) > size:
            yield group
            group, n = [], 0
        group.append(text)
        n += len(text)
    if group:
        yield group


def count_grams(docs: DataFrame) -> DataFrame:
    """Count n-grams of (lang, text) by language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for lang in set(langs):
                for part in text_groups([t for x, t in zip(langs, texts) if x == lang and t]):
                    cp, offsets, _ = code_points(part)
                    found = grams(cp, offsets)
                    for n, g in enumerate(found, 1):
                        distinct, at, count = np.unique(g, return_index=True, return_counts=True)
                        before = contexts(found[n - 2], n, offsets)[at] if n > 1 else np.zeros(len(at), np.uint64)
                        suffix = found[n - 2][at] if n > 1 else before
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(at)), pa.array(np.full(len(at), n, np.int32)), pa.array(signed(distinct)),
                             pa.array(signed(before)), pa.array(signed(suffix)), pa.array(count.astype(np.int64))],
                            ["lang", "n", "gram", "context", "suffix", "count"])

    return docs.select("lang", "text").mapInArrow(count, COUNTS).groupBy("lang", "n", "gram", "context", "suffix").agg(
        F.sum("count").alias("count"))


@dataclass
class CharacterModels:
    """Per order: sorted n-gram hashes with log probabilities, and sorted context hashes with log weights of the next shorter order."""

    languages: list[str]
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_rest: list[np.ndarray]
    unseen: float = 0.0
    level: np.ndarray | None = None
    spread: np.ndarray | None = None

    @classmethod
    def fit(cls, counts) -> CharacterModels:
        """From a pandas table of COUNTS."""
        languages = sorted(counts["lang"].unique())
        counts = counts.assign(lang=counts["lang"].map({x: i for i, x in enumerate(languages)}))
        for c in ("gram", "context", "suffix"):
            counts[c] = counts[c].to_numpy().astype(np.int64).view(np.uint64)
        model = cls(languages, [], [], [], [])
        size = len(languages)
        lower = None
        for n in range(1, ORDER + 1):
            rows = counts[counts["n"] == n]
            lang, gram = rows["lang"].to_numpy(), rows["gram"].to_numpy()
            keys, first, at = np.unique(gram, return_index=True, return_inverse=True)
            value = np.zeros((len(keys), size))
            if n == ORDER:
                value[at, lang] = rows["count"]
            else:  # how many different characters come before the n-gram
                longer = counts[counts["n"] == n + 1]
                slot = np.searchsorted(keys, longer["suffix"].to_numpy())
                np.add.at(value, (slot, longer["lang"].to_numpy()), 1)
            context = rows["context"].to_numpy()[first]
            held, of = np.unique(context, return_inverse=True)
            total, kinds = np.zeros((len(held), size)), np.zeros((len(held), size))
            np.add.at(total, of, value)
            np.add.at(kinds, of, value > 0)
            safe = np.maximum(total, 1)
            rest = np.where(total > 0, DISCOUNT * kinds / safe, 1.0)
            if n == 1:
                model.unseen = -np.log(len(keys) + 1000.0)
                below = np.full((len(keys), size), np.exp(model.unseen))
            else:
                below = lower[np.searchsorted(model.grams[-1], rows["suffix"].to_numpy()[first])]
            lower = np.maximum(value - DISCOUNT, 0) / safe[of] + rest[of] * below
            model.grams.append(keys)
            model.log_p.append(np.log(lower).astype(np.float32))
            model.contexts.append(held)
            model.log_rest.append(np.log(rest).astype(np.float32))
        return model

    def log_probabilities(self, cp: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per character, one column per language."""
        found = grams(cp, offsets)
        out = np.zeros((len(cp), len(self.languages)), np.float32)
        left = np.arange(len(cp))
        for n in range(ORDER, 0, -1):
            g = found[n - 1][left]
            slot = np.minimum(np.searchsorted(self.grams[n - 1], g), len(self.grams[n - 1]) - 1)
            seen = self.grams[n - 1][slot] == g
            out[left[seen]] += self.log_p[n - 1][slot[seen]]
            left = left[~seen]
            if not len(left):
                return out
            context = contexts(found[n - 2], n, offsets)[left] if n > 1 else np.zeros(len(left), np.uint64)
            slot = np.minimum(np.searchsorted(self.contexts[n - 1], context), len(self.contexts[n - 1]) - 1)
            known = self.contexts[n - 1][slot] == context
            out[left[known]] += self.log_rest[n - 1][slot[known]]
        out[left] += self.unseen
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text (rows) in each language (columns), and letters per text."""
        out, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        i = 0
        while i < len(texts):
            j, size = i, 0
            while j < len(texts) and (j == i or size < 500_000):
                size += len(texts[j] or "")
                j += 1
            cp, offsets, n[i:j] = code_points(texts[i:j])
            some = np.flatnonzero(np.diff(offsets))
            if len(some):
                sums = np.add.reduceat(self.log_probabilities(cp, offsets), offsets[some], axis=0, dtype=np.float64)
                out[i + some] = -sums / np.diff(offsets)[some, None]
            i = j
        return out, n


def fit_models(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> CharacterModels | None:
    """Fit and calibrate on up to ``docs_per_language`` labelled documents (doc_id, lang, text) of each language.

    The sample is the smallest hashes of a document's id and text; every tenth of
    them calibrates the rejection. None if no document has a label and a letter.
    """
    order = Window.partitionBy("lang").orderBy("pick")
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    ranked = (labelled.select("lang", F.xxhash64(F.col("doc_id"), F.col("text")).alias("pick"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= docs_per_language))
    picked = (labelled.withColumn("pick", F.xxhash64(F.col("doc_id"), F.col("text")))
              .join(if_small(written(ranked.groupBy("lang", "pick").agg(F.min("rank").alias("rank")), "language_sample")), ["lang", "pick"]))
    # One row per different n-gram of the sampled documents: the models are fitted from these counts on the driver.
    counts = count_grams(picked.where("rank % 10 != 0")).toPandas()
    if not len(counts):
        return None
    model = CharacterModels.fit(counts)
    size = len(model.languages)
    held = picked.where("rank % 10 = 0").select("lang", "text")
    level, spread = np.full(size, np.nan), np.full(size, np.nan)
    scored = _score(held, model).select("lang", "cross_entropy", "n_letters").where("n_letters > 0").toPandas()
    for i, lang in enumerate(model.languages):
        own = scored[scored["lang"] == lang]
        if len(own):
            level[i] = own["cross_entropy"].median()
            spread[i] = np.quantile((own["cross_entropy"] - level[i]).clip(lower=0) * np.sqrt(own["n_letters"]), 0.999)
    # A language without calibration documents takes the widest bounds of the others.
    model.level = np.where(np.isnan(level), np.nanmax(level) if len(scored) else np.inf, level)
    model.spread = np.where(np.isnan(spread), np.nanmax(spread) if len(scored) else 0.0, spread)
    return model


def _score(docs: DataFrame, model: CharacterModels) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name not in ("lang_pred", "score", "cross_entropy", "n_letters", "rejected")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            entropy, n = m.cross_entropy(batch.column(at).to_pylist())
            best = entropy.argmin(1)
            lowest = entropy[np.arange(len(best)), best]
            # Likeness of the best language against the others over up to 50 letters.
            odds = np.exp(-(entropy - lowest[:, None]) * np.minimum(n, 50)[:, None])
            none = n == 0
            bound = m.level[best] + m.spread[best] / np.sqrt(np.maximum(n, 1)) + MARGIN if m.level is not None else np.inf
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            columns += [pa.array(["und" if e else m.languages[b] for e, b in zip(none, best)]),
                        pa.array(np.where(none, 0.0, 1 / odds.sum(1))), pa.array(np.where(none, 0.0, lowest)), pa.array(n),
                        pa.array(none | (lowest > bound))]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [c.split()[0] for c in SCORES.split(", ")])

    plain = docs.select(*[f.name for f in kept])
    at = plain.columns.index("text")
    return plain.mapInArrow(score, StructType(kept + StructType.fromDDL(SCORES).fields))


def identify_language(docs: DataFrame, learn_from: Column | None = None, docs_per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """Add lang_pred, score, cross_entropy, n_letters and rejected to documents (doc_id, text, lang, ...).

    Models learn from rows where ``learn_from`` holds (all by default) and lang is not
    null. A text that is null or has no letter gets ``und``, score 0 and is rejected,
    and so does every text if there is nothing to learn from. Existing columns of
    those names are replaced; repeated rows are scored one by one.
    """
    ship_package(docs.sparkSession)
    model = fit_models(docs if learn_from is None else docs.where(learn_from), docs_per_language)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "cross_entropy": F.lit(0.0),
                                 "n_letters": F.lit(0).cast("long"), "rejected": F.lit(True)})
    return _score(docs, model)
