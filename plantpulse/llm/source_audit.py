"""How far the sources of each language differ in their words.

Tasks index their documents in memory: postings (language, source, term) collect until
``POSTINGS`` of them are held and leave as a run sorted by term. The runs are dealt to
hash shards of terms and merged there into frequencies. Most terms are missing in most
sources, so the distance of two sources follows from their totals, from how often
each count occurs in either, and from corrections for the terms that both hold,
which stream past one term at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.arrays import LOWER, chunks, runs, text_bytes
from plantpulse.llm.tables import if_small, written

LEAST_DOCS = 10        # documents of a language that hold a term which counts
TOP_TERMS = 10         # terms reported for each source
POSTINGS = 1_000_000   # postings held before a run is written
PAIRS = 1_000_000      # pairs of sources summed before they are handed on
UNIT = 1_000_000_000   # a term's share is counted in billionths
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _postings(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents of each term that a group's texts hold."""
    inside = IN_TERM[data]
    starts, ends = runs(inside, offsets)
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(LOWER[data[inside]])).dictionary_encode()
    n = max(len(terms.dictionary), 1)
    text = np.searchsorted(offsets, starts, "right") - 1
    in_text, count = np.unique(text * n + terms.indices.to_numpy(), return_counts=True)
    found, place = np.unique(group[in_text // n] * n + in_text % n, return_inverse=True)
    occurrences = np.bincount(place, count, len(found)).astype(np.int64)
    return found // n, terms.dictionary.take(pa.array(found % n)), occurrences, np.bincount(place, minlength=len(found))


def term_runs(docs: DataFrame, postings: int = POSTINGS) -> DataFrame:
    """Runs of postings (lang, source, term, n, docs), each sorted by term and as large as memory allows."""
    keys = ["term", "lang", "source"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def run() -> Iterator[pa.RecordBatch]:
            block = _summed(pa.concat_tables(held), keys, ["n", "docs"])
            held.clear()
            yield from block.sort_by([(k, "ascending") for k in keys]).to_batches(100_000)

        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            lang, source = (batch.column(i).dictionary_encode() for i in range(2))
            group = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
            for i, j in chunks(offsets, 1 << 22):
                of, term, n, found = _postings(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], group[i:j])
                held.append(pa.table({"lang": lang.dictionary.take(pa.array(of // len(source.dictionary))), "term": term.cast(pa.string()),
                                      "source": source.dictionary.take(pa.array(of % len(source.dictionary))), "n": n, "docs": found}))
                size += len(of)
                if size >= postings:
                    yield from run()
                    size = 0
        if held:
            yield from run()

    return docs.select("lang", "source", "text").mapInArrow(index, "term string, lang string, source string, n long, docs long")


def _summed(table: pa.Table, keys: list[str], values: list[str]) -> pa.Table:
    return table.group_by(keys).aggregate([(v, "sum") for v in values]).rename_columns([*keys, *values])


def _whole_terms(batches: Iterator[pa.RecordBatch], values: tuple[str, ...] = ()) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Tables that hold all rows of their terms, with the first row of each term; the input is sorted by (term, lang).

    Where rows of one source repeat, ``values`` names the columns to be summed, so that a
    term that goes on for many batches takes no more than one row per source.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not len(table):
            continue
        term, lang = (table.column(c).combine_chunks().dictionary_encode().indices.to_numpy() for c in ("term", "lang"))
        first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0))
        if len(first) > 1:
            yield first[:-1], table.slice(0, first[-1])
        rest = table.slice(first[-1])
        if values:
            rest = _summed(rest, [c for c in table.column_names if c not in values], list(values)).select(table.column_names)
    if rest is not None:
        yield np.zeros(1, np.int64), rest


def term_frequencies(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Occurrences n of each term in each source (lang, term, source) and n_lang in the language, for terms in enough of its documents."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, table in _whole_terms(batches, ("n", "docs")):
            sizes = np.diff(first, append=len(table))
            enough = np.repeat(np.add.reduceat(table.column("docs").to_numpy(), first) >= least_docs, sizes)
            all_lang = np.repeat(np.add.reduceat(table.column("n").to_numpy(), first), sizes)
            found = table.drop_columns("docs").append_column("n_lang", pa.array(all_lang)).filter(pa.array(enough))
            yield from _summed(found, ["lang", "term", "source", "n_lang"], ["n"]).to_batches()

    # Sorting compares the first key before all others, so that is the one with many values.
    shards = term_runs(docs).repartition("term", "lang").sortWithinPartitions("term", "lang")
    return shards.mapInArrow(merge, "lang string, term string, source string, n_lang long, n long")


def _whole(a: Column, b: Column) -> Column:
    """The whole part of a / b, exactly; null where b is 0."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def share(n: Column, total: str, terms: str) -> Column:
    """1 + the share of a term with ``n`` occurrences, in billionths and smoothed by two occurrences of every term."""
    part, whole = n + 2, F.col(total) + 2 * F.col(terms)
    return 1 + F.when(part < 2**63 // UNIT, _whole(UNIT * part, whole)).otherwise(_whole(F.lit(UNIT) * part.cast("decimal(20,0)"), whole))


def distance(p: Column, q: Column) -> Column:
    """The whole part of (p - q)^2 / (p + q)."""
    return _whole((p - q) * (p - q), p + q)


def _pair_corrections(shares: DataFrame) -> DataFrame:
    """For terms that two sources hold (a < b): what their distance differs from the sum of each one's distance to a missing term."""
    def far(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], int] = {}

        def add(columns: list[np.ndarray]) -> None:
            term, source, p, none = columns
            for step in range(1, int(np.diff(np.flatnonzero(np.diff(term, prepend=-1, append=-1))).max(initial=1))):
                i = np.flatnonzero(term[:-step] == term[step:])
                j = i + step
                value = far(p[i], p[j]) - far(p[i], none[j]) - far(none[i], p[j]) + far(none[i], none[j])
                a, b = np.minimum(source[i], source[j]), np.maximum(source[i], source[j])
                order = np.lexsort((b, a))
                a, b = a[order], b[order]
                first = np.flatnonzero((np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0))
                for pair, v in zip(zip(a[first].tolist(), b[first].tolist()), np.add.reduceat(value[order], first).tolist()):
                    sums[pair] = sums.get(pair, 0) + v

        def result() -> pa.RecordBatch:
            rows = [(a, b, v) for (a, b), v in sums.items()]
            sums.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], ["a", "b", "value"])

        for first, table in _whole_terms(batches):
            add([np.repeat(first, np.diff(first, append=len(table))), *(table.column(c).to_numpy() for c in ("source", "p", "none"))])
            if len(sums) > PAIRS:
                yield result()
        yield result()

    return (shares.select("lang", "term", "source", "p", "none").repartition("term", "lang").sortWithinPartitions("term", "lang")
            .mapInArrow(correct, "a long, b long, value long"))


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of a language, and the terms that set each source apart.

    ``docs`` holds (text, lang, source); nulls count as empty strings, and repeated rows
    as documents of their own. Terms are runs of ASCII letters and non-ASCII characters,
    with A-Z in lower case, that occur in at least ``least_docs`` documents of the language.

    Returns (lang, source, part, item, value, rank). Part ``pair`` has a row for each other
    source of the language with the distance over all terms, 0 if no term counts. Part
    ``term`` has the ``top`` terms of the source that are more frequent there than in the
    language. Ranks start at 1 with the highest value; equal values are in the order of
    their items. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = written(term_frequencies(docs, least_docs), "term_frequencies")
    group = ["lang", "source"]
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all_lang"))
    groups = (docs.select(group).distinct().join(counts.groupBy(group).agg(F.sum("n").alias("all")), group, "left").join(terms, "lang", "left")
              .na.fill(0, ["all", "terms", "all_lang"]).withColumn("none", F.coalesce(share(F.lit(0).cast("long"), "all", "terms"), F.lit(1)))
              .withColumn("id", F.monotonically_increasing_id()))
    groups = written(groups, "audited_sources")
    small = if_small(groups)
    shares = written(counts.join(small, group).select(*group, "term", "id", "none", share(F.col("n"), "all", "terms").alias("p"),
                                                      share(F.col("n_lang"), "all_lang", "terms").alias("q")), "term_shares")

    apart = shares.where("p > q")
    apart = apart.select("id", *group, F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))

    other = small.select("lang", F.col("id").alias("b"), F.col("none").alias("b_none"))
    missing = distance(F.col("none"), F.col("b_none"))
    base = groups.join(other, "lang").where("id != b").select(F.col("id").alias("a"), "b", (F.col("terms") * missing).alias("value"))
    levels = shares.groupBy("lang", "id", "none", "p").agg(F.count("*").alias("times"))
    single = (levels.join(other, "lang").where("id != b").groupBy(F.col("id").alias("a"), "b")
              .agg(F.sum(F.col("times") * (distance(F.col("p"), F.col("b_none")) - missing)).alias("value")))
    both = _pair_corrections(shares.drop("source").withColumnRenamed("id", "source"))
    changes = single.unionByName(both)
    changes = written(changes.unionByName(changes.select(F.col("b").alias("a"), F.col("a").alias("b"), "value")).unionByName(base)
                      .groupBy("a", "b").agg(F.sum("value").alias("value")), "source_pairs")
    pairs = (changes.join(small.select(F.col("id").alias("a"), *group), "a").join(small.select(F.col("id").alias("b"), F.col("source").alias("item")), "b")
             .select(F.col("a").alias("id"), *group, F.lit("pair").alias("part"), "item", "value"))

    def ranked(part: DataFrame) -> DataFrame:
        return part.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("value"), "item"))).drop("id")

    return ranked(pairs).unionByName(ranked(apart).where(F.col("rank") <= top))
