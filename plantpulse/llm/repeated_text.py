"""Remove passages that occur more than once, with a sparse enhanced suffix array.

A suffix array over every byte would hold each text hundreds of times. Here only
anchors are suffixes: in each window of ``LEAST`` bytes the k-gram with the smallest
hash, so equal windows have the same anchor. Passages of many words are found alike,
with words in place of bytes. Anchors whose surroundings are equal throughout are
settled by their hash. For the others the suffixes that start at equal k-grams are
sorted, their common prefixes form an interval tree that a stack scan walks, and each
interval is tested for the different ways in which its occurrences extend to the left.
That gives all maximal repeats with all occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantpulse.llm.arrays import BYTE_VALUES, PART, SPACE, chunks, hash_runs, mix, powers, runs, signed, text_bytes
from plantpulse.llm.tables import in_blocks, result_table, row_key, written

LEAST = 400     # bytes of the shortest repeat
GRAM = 64       # bytes of an anchor's k-gram
WORD_GRAM = 8   # words of an anchor's k-gram
BLOCK = 10_000  # suffixes of one k-gram sorted in one task; a pair of such blocks at most
_INVERSE = pow(0x9E3779B97F4A7C15, -1, 2**64)
_BACK = np.ones(1, np.uint64)
_AT = np.uint64(2**26 - 1)
RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_passage_bytes long"
ANCHORS = {"row": pa.int64(), "by_word": pa.bool_(), "at": pa.int32(), "lo": pa.int32(), "hi": pa.int32(), "gram": pa.int64(),
           "span": pa.int64(), "deal": pa.int64(), "copied": pa.bool_()}


def _inverse_powers(n: int) -> np.ndarray:
    global _BACK
    if len(_BACK) < n:
        steps = np.full(max(n, 4096), _INVERSE, np.uint64)
        steps[0] = 1
        _BACK = np.cumprod(steps)
    return _BACK[:n]


def anchors(symbols: np.ndarray, offsets: np.ndarray, least: int = LEAST, gram: int = GRAM, few_words: int | None = None) -> tuple[np.ndarray, ...]:
    """For each anchor: text, position, first and last window that it stands for, k-gram hash and hash of all those windows.

    ``symbols`` are the bytes of all texts, or a 64-bit hash for each of their words.
    Positions count symbols from the start of a text. With ``few_words``, only windows in
    which at most so many words start are looked at.
    """
    n = len(symbols)
    if n < least:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((BYTE_VALUES[symbols] if symbols.dtype == np.uint8 else symbols) * powers(n), out=sums[1:])
    back = _inverse_powers(n)
    hashes = (sums[gram:] - sums[:-gram]) * back[:n - gram + 1]
    grams = mix(hashes)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(grams)]
    low = (grams & ~_AT) | ((np.arange(len(grams)) - offsets[text]).astype(np.uint64) & _AT)
    width, step = least - gram + 1, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if width > step:
        low = np.minimum(low[:len(low) - (width - step)], low[width - step:])
    text = text[:len(low)]
    start = np.arange(len(low))
    inside = start + least <= offsets[text + 1]
    if few_words is not None:
        space = SPACE[symbols]
        begun = np.cumsum(np.concatenate([[False], space[:-1] & ~space[1:]]))
        inside &= begun[start + least - 1] - begun[start] <= few_words
    start, text = start[inside], text[inside]
    at = (low[inside] & _AT).astype(np.int64) + offsets[text]
    if not len(at):
        return at, at, at, at, at.astype(np.uint64), at.astype(np.uint64)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    at, text, lo, hi = at[first], text[first], start[first], start[last]
    span = mix(mix((sums[hi + least] - sums[lo]) * back[lo]) + ((at - lo) * 4096 + hi - lo).astype(np.uint64))
    base = offsets[text]
    return text, at - base, lo - base, hi - base, grams[at], span


def all_anchors(symbols: np.ndarray, offsets: np.ndarray, least: int, gram: int, few_words: int | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """The anchors of ``anchors``, with a very long text cut into overlapping parts."""
    if len(offsets) > 2 or len(symbols) < PART + least:
        yield anchors(symbols, offsets, least, gram, few_words)
        return
    for start in range(0, len(symbols) - least + 1, PART):
        part = symbols[start:start + PART + least - 1]
        text, at, lo, hi, grams, spans = anchors(part, np.array([0, len(part)]), least, gram, few_words)
        yield text, at + start, lo + start, hi + start, grams, spans


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, and the offset of each text in them."""
    starts, ends = runs(~SPACE[data], offsets)
    return starts, ends, hash_runs(data, starts, ends), np.searchsorted(starts, offsets)


def intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Nodes (depth, first, last) of the interval tree of a sorted list, children first; ``shared[i]`` is the common prefix of items i and i+1."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*shared, -1]):
        first = i
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            yield top, first, i
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def maximal_repeats(left: list[bytes], right: list[bytes], least: int, width: int = 1) -> Iterator[tuple[int, int, list[int]]]:
    """Repeats of at least ``least`` symbols around anchors, as (symbols to the left, symbols to the right, occurrences).

    ``left`` holds the text before each anchor, last symbol first, and ``right`` the text
    from the anchor on, with ``width`` bytes to a symbol. In each interval of the sorted
    suffixes, the left extensions are sorted and give a tree of their own: its nodes are
    the groups that extend differently.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    depth = [common(right[a], right[b]) // width for a, b in zip(order, order[1:])]
    for to_right, i, j in intervals(depth):
        inside = sorted(order[i:j + 1], key=left.__getitem__)
        extend = [common(left[a], left[b]) // width for a, b in zip(inside, inside[1:])]
        for to_left, a, b in intervals(extend):
            if to_left + to_right >= least:
                yield to_left, to_right, inside[a:b + 1]


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    same = np.ones(len(columns[0]), bool)
    same[:1] = False
    for c in columns:
        same[1:] &= c[1:] == c[:-1]
    return same


def _find_anchors(docs: DataFrame, units: dict[bool, tuple[int, int]], few_words: int | None) -> DataFrame:
    """All anchors; those that repeat within a batch, surroundings included, are settled here but for one.

    ``deal`` says where an anchor goes to meet its equals: settled ones are spread.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch.column(0).to_numpy(), []
            data, offsets = text_bytes(batch.column(1))
            for i, j in chunks(offsets):
                part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                for by_word, (least, gram) in units.items():
                    symbols, bounds = word_hashes(part, at)[2:] if by_word else (part, at)
                    for text, *places, grams, spans in all_anchors(symbols, bounds, least, gram, None if by_word else few_words):
                        found.append((rows[i:j][text], np.full(len(text), by_word), *places, signed(grams), signed(spans)))
            if not found:
                continue
            row, by_word, at, lo, hi, gram, span = map(np.concatenate, zip(*found))
            order = np.lexsort((span, gram))
            again = _same_as_before(gram[order], span[order])
            settled, copied = np.zeros(len(row), bool), np.zeros(len(row), bool)
            settled[order] = again
            copied[order] = again | np.append(again[1:], False)
            deal = np.where(settled, signed(mix(row.view(np.uint64) + at.astype(np.uint64))), gram)
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip((row, by_word, at, lo, hi, gram, span, deal, copied), ANCHORS.values())],
                                             list(ANCHORS))

    return docs.select("row", "text").mapInArrow(
        find, "row long, by_word boolean, at int, lo int, hi int, gram long, span long, deal long, copied boolean")


def _repeated_anchors(found: DataFrame) -> DataFrame:
    """Anchors that have an equal k-gram elsewhere.

    ``copied`` marks those with equal surroundings too. ``edge`` marks one of each kind of
    surroundings, where more than one kind may exist, and ``alone`` those that have no copy.
    """
    names = ["row", "by_word", "at", "lo", "hi", "gram"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last two rows: one that is judged already, and one that waits for the next

        def judged(table: pa.Table, last: bool) -> pa.RecordBatch:
            deal, span, copied = (table.column(c).to_numpy() for c in ("deal", "span", "copied"))
            gram_before, same_before = _same_as_before(deal), _same_as_before(deal, span)
            gram_after, same_after = np.append(gram_before[1:], False), np.append(same_before[1:], False)
            copied = copied | same_before | same_after
            edge = ~same_before & (gram_before | gram_after)
            keep = copied | edge
            keep[0] = False
            keep[-1] &= last
            kept = table.select(names).append_column("copied", pa.array(copied)).append_column("edge", pa.array(edge))
            return kept.append_column("alone", pa.array(edge & ~copied)).filter(pa.array(keep)).combine_chunks().to_batches()

        for batch in batches:
            if not len(batch):
                continue
            if held is None:  # a row before all others, equal to none
                held = pa.Table.from_batches([batch.slice(0, 1)])
                held = held.set_column(held.column_names.index("deal"), "deal", pa.array([~held.column("deal")[0].as_py()]))
            held = pa.concat_tables([held, pa.Table.from_batches([batch])])
            yield from judged(held, False)
            held = held.slice(len(held) - 2)
        if held is not None:
            yield from judged(held, True)

    return (found.repartition("deal").sortWithinPartitions("deal", "span")
            .mapInArrow(compare, "row long, by_word boolean, at int, lo int, hi int, gram long, copied boolean, edge boolean, alone boolean"))


def _contexts(docs: DataFrame, wanted: DataFrame, units: dict[bool, tuple[int, int]]) -> DataFrame:
    """The text around the anchors in ``wanted`` (row, places: by_word, at, gram, alone, size); a word counts as the 8 bytes of its hash."""
    kinds = [("row", pa.int64()), ("by_word", pa.bool_()), ("at", pa.int32()), ("gram", pa.int64()), ("alone", pa.bool_()), ("size", pa.int64()),
             ("left", pa.binary()), ("right", pa.binary())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (row, places) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                symbols = {False: text_bytes(batch.column(1).slice(i, 1))[0]}
                if any(p["by_word"] for p in places):
                    symbols[True] = word_hashes(symbols[False], np.array([0, len(symbols[False])]))[2]
                out = []
                for p in places:
                    own, at, (least, gram) = symbols[p["by_word"]], p["at"], units[p["by_word"]]
                    out.append((row, p["by_word"], at, p["gram"], p["alone"], p["size"], own[max(0, at - least + gram):at][::-1].tobytes(),
                                own[at:at + least].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*out), kinds)], [name for name, _ in kinds])

    return docs.select("row", "text").join(wanted, "row").select("row", "text", "places").mapInArrow(
        cut, "row long, by_word boolean, at int, gram long, alone boolean, size long, left binary, right binary")


def _repeats_in_blocks(members: DataFrame, units: dict[bool, tuple[int, int]]) -> DataFrame:
    """The longest repeated stretch (row, by_word, start, end) around each anchor that is alone with its surroundings."""
    keys = ["gram", "block_i", "block_j"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, done = None, [], []

        def close() -> None:
            by_word = held[0][1]
            before, after = [0] * len(held), [0] * len(held)
            for to_left, to_right, found in maximal_repeats([h[4] for h in held], [h[5] for h in held], units[by_word][0], 8 if by_word else 1):
                for i in found:
                    before[i], after[i] = max(before[i], to_left), max(after[i], to_right)
            done.extend((h[0], by_word, h[2] - b, h[2] + a) for h, b, a in zip(held, before, after) if a and h[3])

        def result() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 4
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.bool_(), pa.int32(), pa.int32()))],
                                              ["row", "by_word", "start", "end"])

        for batch in batches:
            for *key, row, by_word, at, alone, left, right in zip(*(c.to_pylist() for c in batch.columns)):
                if key != block:
                    if len(held) > 1:
                        close()
                    block, held = key, []
                held.append((row, by_word, at, alone, left, right))
            yield result()
        if len(held) > 1:
            close()
        yield result()

    return (members.select(*keys, "row", "by_word", "at", "alone", "left", "right").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(scan, "row long, by_word boolean, start int, end int"))


@result_table("repeated_spans")
def repeated_spans(docs: DataFrame, least: int = LEAST, gram: int = GRAM, words: int | None = None, few_words: int | None = None) -> DataFrame:
    """Where (row, text) holds strings of ``least`` bytes, or passages of ``words`` words, that also start elsewhere.

    ``row`` identifies a document by content. Returns a row for each document with
    repeats: ``spans`` of them (by_word, start, end), in bytes or words, which may overlap.
    With ``few_words``, strings in which more words start are left out.
    """
    units = {False: (least, gram)} | ({True: (words, min(WORD_GRAM, words))} if words else {})
    shared = written(_repeated_anchors(_find_anchors(docs, units, few_words)), "repeated_anchors")
    length = F.when(F.col("by_word"), words).otherwise(least)
    copied = shared.where("copied").select("row", "by_word", F.col("lo").alias("start"), (F.col("hi") + length).alias("end"))
    edge = shared.where("edge")
    sizes = edge.groupBy("gram").agg(F.count("*").alias("size"), F.max("alone").alias("open")).where("open and size > 1").drop("open")
    places = written(edge.join(sizes, "gram").groupBy("row")
                     .agg(F.collect_list(F.struct("by_word", "at", "gram", "alone", "size")).alias("places")), "repeated_places")
    members = _contexts(docs, places, units).withColumn("member", F.xxhash64("row", "at"))
    found = copied.unionByName(_repeats_in_blocks(in_blocks(members, "gram", "size", "member", BLOCK), units))
    return found.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("by_word", "start", "end"))).alias("spans"))


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted stretches as the maximal runs that they cover together."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, least: int = LEAST, keep_text: bool = True, words: int | None = None, cut_passages: bool = True) -> DataFrame:
    """Remove each byte of ``text`` that a string of ``least`` bytes covers which also starts anywhere else.

    Strings are judged on the input, in the same document too; they never cross
    documents. Adds n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 of
    the remaining bytes and n_passage_bytes, and replaces ``text`` by what remains, without
    characters that were cut in two (or leaves it out, with ``keep_text`` false). A null
    text is empty and stays null. Documents that repeat lose all their long text. Other
    columns pass through, but for those with the names of the results.

    With ``words``, passages of more than that many words that also occur elsewhere are
    looked for too, whatever white space parts their words, and ``n_passage_bytes`` is how many
    bytes they cover; else it is 0. They are removed as well, unless ``cut_passages`` is
    false; strings with so many words then only go as such passages, word by word.
    """
    names = [c.split()[0] for c in RESULT.split(", ")]
    cut_passages = cut_passages and words is not None
    docs = docs.drop(*names, "__row", "__spans").withColumn("__row", row_key("doc_id", "text"))
    shortest = least if words is None else min(least, 2 * words + 1)
    spans = repeated_spans(docs.where(F.octet_length("text") >= shortest).select(F.col("__row").alias("row"), "text"), least,
                           min(GRAM, least), words + 1 if words else None, words + 1 if cut_passages else None)
    spans = spans.withColumnsRenamed({"row": "__row", "spans": "__spans"})
    passed = [f for f in docs.schema if f.name not in ("__row", "text")]
    text = [f for f in docs.schema if f.name == "text" and keep_text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, results = [], []
            for value, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                raw, passages = (value or "").encode(), []
                gone = joined((s["start"], s["end"]) for s in spans or () if not s["by_word"])
                if spans and spans[-1]["by_word"]:
                    starts, ends, *_ = word_hashes(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                    passages = joined((int(starts[s["start"]]), int(ends[s["end"] - 1])) for s in spans if s["by_word"])
                    gone = joined(sorted(gone + passages)) if cut_passages else gone
                kept = b"".join(raw[a:b] for a, b in zip([0, *(e for _, e in gone)], [*(s for s, _ in gone), len(raw)]))
                results.append((len(raw), len(raw) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), sum(e - s for s, e in passages)))
                texts.append(None if value is None else kept.decode(errors="ignore"))
            columns = [batch.column(i + 2) for i in range(len(passed))] + ([pa.array(texts, pa.string())] if text else [])
            kinds = [pa.int64()] * 3 + [pa.string(), pa.int64()]
            columns += [pa.array(c, k) for c, k in zip(zip(*results) if results else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in passed + text] + names)

    return (docs.join(spans, "__row", "left").select("text", "__spans", *[f.name for f in passed])
            .mapInArrow(cut, StructType(passed + text + StructType.fromDDL(RESULT).fields)))
