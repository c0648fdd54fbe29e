"""Document operators against brute force on small made-up texts, with nulls, empty texts and repeated rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from plantpulse.llm import fingerprints, language_id, minhash_dedup, packing, repeated_text, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts with shared passages, near copies, a periodic text, a long one and odd rows."""
    rng = random.Random(3)
    passage, base = words(rng, 120), words(rng, 150).split()
    texts = [words(rng, rng.randint(1, 90)) for _ in range(20)]
    texts += [f"{words(rng, 20)} {passage} {words(rng, 15)}" for _ in range(6)] + [passage[:399], passage[:400], passage[5:410]]
    texts += [" ".join(w if rng.random() > p else words(rng, 1) for w in base) for p in (0, 0, .01, .02, .03, .05, .08, .1, .12)]
    texts += [None, "", " \n\t ", "x", "ÄÖ é", "ab " * 300, words(rng, 9000), "Same Text here", "same text HERE", "same text HERE"]
    out = [(i, t, "aa", "s", None) for i, t in enumerate(texts)]
    return out + [out[0], (7, texts[25], None, None, 5), (None, texts[1], "aa", None, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_text_equals_brute_force(docs, rows, empty):
    raw = [(r[1] or "").encode() for r in rows]
    seen = Counter(b[i:i + 400] for b in raw for i in range(len(b) - 399))
    expected = []
    for row, b in zip(rows, raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((row[0], len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    got = repeated_text.remove_repeats(docs.withColumnRenamed("lang", "n_spans").withColumnRenamed("source", "row"))
    found = got.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, found)) == Counter(expected)
    assert sum(e[2] for e in expected) > 3000
    assert repeated_text.remove_repeats(empty).count() == 0


def test_repeats_in_parts_of_a_long_text(docs, monkeypatch):
    columns = ["doc_id", "n_bytes", "n_spans", "kept_sha256", "n_passage_bytes"]
    whole = {tuple(r) for r in repeated_text.remove_repeats(docs, words=50).select(columns).collect()}
    monkeypatch.setattr(repeated_text, "PART", 700)
    assert whole == {tuple(r) for r in repeated_text.remove_repeats(docs, words=50).select(columns).collect()}


@pytest.mark.parametrize("least", [3, 12])
def test_passages_of_many_words_equal_brute_force(docs, rows, least):
    texts = [[(m.start(), m.end(), m[0]) for m in re.finditer(rb"[^ \t\n\v\f\r]+", (r[1] or "").encode())] for r in rows]
    seen = Counter(tuple(w[2] for w in t[i:i + least]) for t in texts for i in range(len(t) - least + 1))
    expected = Counter()
    for row, t in zip(rows, texts):
        inside = np.zeros(len((row[1] or "").encode()), bool)
        for i in range(len(t) - least + 1):
            if seen[tuple(w[2] for w in t[i:i + least])] > 1:
                inside[t[i][0]:t[i + least - 1][1]] = True
        expected[row[0], int(inside.sum())] += 1
    found = repeated_text.remove_repeats(docs, words=least - 1, cut_passages=False)
    assert Counter(map(tuple, found.select("doc_id", "n_passage_bytes").collect())) == expected


def test_large_groups_of_suffixes_are_cut_into_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in repeated_text.remove_repeats(docs, keep_text=False).select("doc_id", "n_bytes", "kept_sha256").collect()}
    monkeypatch.setattr(repeated_text, "BLOCK", 2)
    assert whole == {tuple(r) for r in repeated_text.remove_repeats(docs, keep_text=False).select("doc_id", "n_bytes", "kept_sha256").collect()}


def test_corpus_loses_repeated_passages_of_over_50_words(spark):
    rng = random.Random(8)
    passages = {n: words(rng, n) for n in (51, 50)} | {60: " ".join(rng.choices("abcdefgh", k=60)), 1: "".join(rng.choices("abcdefgh", k=450))}
    assert len(passages[51]) < 320
    ends = [(words(rng, 80), words(rng, 70)) for _ in range(8)]
    made = [(i, f"{a} {passages[n]} {b}", "aa", "s", 0) for i, ((a, b), n) in enumerate(zip(ends, [51, 51, 50, 50, 60, 60, 1, 1]))]
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_passages(spark, spark.createDataFrame(made, SCHEMA), "").collect()}
    for (i, text, *_), n, (a, b) in zip(made, [51, 51, 50, 50, 60, 60, 1, 1], ends):
        assert found[i] == text if n == 50 else passages[n] not in found[i] and len(a + b) - 12 < len(found[i]) <= len(a + b) + 2


def test_maximal_repeats_name_all_occurrences():
    left, right = [b"cba", b"cbx", b"zzz"], [b"defg", b"defh", b"dexx"]
    assert {(a, b, tuple(sorted(m))) for a, b, m in repeated_text.maximal_repeats(left, right, 2)} == {(2, 3, (0, 1)), (2, 2, (0, 1)), (0, 2, (0, 1, 2))}


@pytest.mark.parametrize("size, block", [(1, 2000), (2, 2000), (5, 2)])
def test_near_duplicates_equal_brute_force(docs, rows, empty, monkeypatch, size, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK", block)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").translate(lower))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for r, g in zip(rows, group):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    expected = Counter((r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, group))
    found = minhash_dedup.near_duplicates(docs, words=size)
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()) == expected
    assert minhash_dedup.near_duplicates(empty).count() == 0


def test_very_short_near_duplicates_share_a_band():
    rng = np.random.default_rng(6)
    for n in (4, 8):
        for _ in range(3000):
            larger = np.unique(rng.integers(0, 2**64, n + 1, dtype=np.uint64))
            smaller = np.delete(larger, 0)  # without the smallest hash
            assert np.intersect1d(minhash_dedup.band_keys(larger), minhash_dedup.band_keys(smaller)).size


def test_short_near_duplicates_equal_brute_force(spark):
    pairs = [[f"w{i}x{k}" for k in range(5)] for i in range(1500)]
    texts = [" ".join(w) for w in pairs] + [" ".join(w[:i % 5] + w[i % 5 + 1:]) for i, w in enumerate(pairs)]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=1)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i % 1500 for i in range(3000)}


def test_fingerprints_follow_the_next_document(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    order = sorted(((r[0] if r[0] is not None else -1, r[1] or "") for r in rows), key=lambda r: (-r[0], r[1]))
    expected = Counter()
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        n = len(text) // 3
        expected[(i, len(text), hashlib.sha256((text[:len(text) - n] + after[:n]).encode()).hexdigest())] += 1
    found = fingerprints.fingerprint_edits(docs).collect()
    assert Counter((-1 if r["doc_id"] is None else r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in found) == expected
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)
    long = [r for r in found if r["n_chars"] > 20_000]
    assert long and all(0.4 < r["near_edited"] < 0.9 and r["near_next"] < 0.1 for r in long)
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_source_mix_meets_targets_and_repeats(docs, spark, empty):
    rng = random.Random(1)
    many = spark.createDataFrame([(i, words(rng, rng.randint(0, 60)), "x", rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(400)], SCHEMA)
    result, pieces = source_mix.mix_sources(many)
    found = result.toPandas()
    assert len(found) == 400 and (found["taken"] <= 3 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    assert (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert np.allclose(by["taken"], by["target"], rtol=0.02, atol=5)
    assert pieces.selectExpr("sum(to_word - from_word)").first()[0] == found["taken"].sum()
    again = source_mix.mix_sources(many.repartition(5))[0].toPandas()
    assert dict(zip(again["doc_id"], again["taken"])) == dict(zip(found["doc_id"], found["taken"]))
    assert source_mix.mix_sources(docs)[0].count() == docs.count() and source_mix.mix_sources(empty)[0].count() == 0


def test_schedule_gives_each_block_one_slot_and_spreads_sources(spark):
    widths = [700, 1, 0, 250, 49]
    ends = np.cumsum(widths)
    lines = spark.createDataFrame([(i, int(e - w), int(e)) for i, (w, e) in enumerate(zip(widths, ends))], "number int, begin long, end long")
    plan = source_mix.scheduled_slots(lines, 1000).toPandas().sort_values("slot")
    assert plan["slot"].is_unique and all(sorted(plan.loc[plan["number"] == i, "nth"]) == list(range(w)) for i, w in enumerate(widths))
    for i, w in enumerate(widths):
        mine = (plan["number"] == i).to_numpy()
        assert plan.loc[mine, "nth"].is_monotonic_increasing
        assert np.abs(np.cumsum(mine) - np.arange(1, 1001) * w / 1000).max() < 4  # every prefix holds its share


def independent_targets(sizes, weights=(5, 2, 1)):
    """Targets by sharing what is left again and again until no source is above three times its size."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    fixed, left = {}, dict(weight)
    while left:
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        above = [s for s in left if share[s] > 3 * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in above}
        left = {s: w for s, w in left.items() if s not in fixed}
    return fixed


def test_source_targets_equal_repeated_sharing(spark):
    rng = random.Random(4)
    for n in (1, 2, 7, 20):
        sizes = {s: int(10 ** rng.uniform(0, 5)) for s in [None, *(f"s{i:02}" for i in range(n))]}
        found = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {r["source"]: r["target"] for r in found} == pytest.approx(independent_targets(sizes))


def test_tiny_sources_beside_a_huge_one_meet_their_targets(spark):
    sizes = [("huge", 50_000)] * 400 + [(f"tiny{i:02}", 100 + i) for i in range(40) for _ in range(2)]
    many = spark.createDataFrame([(i, n, source) for i, (source, n) in enumerate(sizes)], "doc_id long, n int, source string")
    result, pieces = source_mix.mix_sources(many.selectExpr("doc_id", "source", "repeat('w ', n) as text"), slots=1000)
    by = result.groupBy("source").agg({"target": "first", "taken": "sum"}).toPandas().set_index("source")
    assert len(by) == 41 and (abs(by["sum(taken)"] - by["first(target)"]) <= 1).all()
    # Each tenth of the mix holds a tenth of the huge source, and some of the tiny ones.
    tenths = pieces.selectExpr("slot", "source = 'huge' as huge", "to_word - from_word as n").toPandas()
    tenths["part"] = tenths["slot"] * 10 // (tenths["slot"].max() + 1)
    tenths = tenths.groupby(["huge", "part"])["n"].sum()
    assert len(tenths) == 20 and np.allclose(tenths[True], tenths[True].mean(), atol=1000)
    assert tenths[False].min() > 0.5 * tenths[False].mean()


def test_mixing_stage_keeps_every_source(spark):
    made = [(i, f"{'w ' * 100}{i}", "aa", "a", 0) for i in range(3)] + [(9, "v " * 5000, "aa", "c", 0), (10, "u " * 100, "aa", None, 0)]
    found = corpus_pipeline.mixed_to_weights(spark, spark.createDataFrame(made, SCHEMA), "").toPandas()
    assert set(found["source"].fillna("")) == {"a", "c", ""} and (found["doc_id"] == 9).sum() == 1


def test_packing_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    marks = ["<|endoftext|>", "a<|endoftext|>b c", "x  <|endoftext|>\n\n<|endoftext|> y", "<|endoftext| >", "é <|endoftext|>é"]
    marked = [(1000 + i, t, "aa", "s", None) for i, t in enumerate(marks)]
    docs, rows = docs.unionByName(spark.createDataFrame(marked, SCHEMA)), rows + marked
    ranks = packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    found = packing.pack_documents(docs, ranks).toPandas()
    expected = Counter()
    for r in rows:
        ids, at = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], 0
        for n in packing.cut_lengths(len(ids)):
            expected[(r[0] if r[0] is not None else -1, at, n, zlib.crc32(np.array(ids[at:at + n], "<u4").tobytes()), len(ids))] += 1
            at += n
    found["doc_id"] = found["doc_id"].fillna(-1).astype(int)
    assert Counter(found[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].itertuples(index=False, name=None)) == expected
    found = found.sort_values(["sequence_id", "offset"])
    filled = found.groupby("sequence_id")["length"].sum()
    assert (found["offset"] == found.groupby("sequence_id")["length"].cumsum() - found["length"]).all()
    assert (filled < 2048).sum() <= 1 and filled.max() == 2048
    assert packing.pack_documents(empty, ranks).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    rng = random.Random(2)
    alphabets = {"one": "abcdeé", "two": "defghi", "three": "mnopqr"}
    made = [(i, words(rng, rng.randint(3, 60), alphabets[x]), x, "s", 0) for i in range(300) for x in [rng.choice(list(alphabets))]]
    odd = [(1000, None, "one", None, 0), (1001, "", "two", None, 0), (1002, "12 !?", None, None, 0), (1003, "жжж ззз " * 20, None, None, 0)]
    docs = spark.createDataFrame(made + odd, SCHEMA)
    found = {r["doc_id"]: r for r in language_id.identify_language(docs, docs["doc_id"] % 3 != 1).collect()}
    held = [found[i]["lang_pred"] == x for i, _, x, _, _ in made if i % 3 == 1]
    assert sum(held) >= 0.98 * len(held)
    assert all((found[i]["lang_pred"], found[i]["score"], found[i]["rejected"]) == ("und", 0.0, True) for i in (1000, 1001, 1002))
    assert found[1003]["rejected"] and not any(found[i]["rejected"] for i, *_ in made)
    assert language_id.identify_language(empty).count() == 0


def test_languages_are_learnt_from_whole_texts(spark):
    docs = spark.createDataFrame([("one", "ab " * 10_000 + "xyz"), ("one", "ab"), ("two", "cd")], "lang string, text string")
    counts = language_id.count_grams(docs).where("n = 1").groupBy("lang").agg({"gram": "count"}).collect()
    assert {r["lang"]: r[1] for r in counts} == {"one": 6, "two": 3}  # a text ends in a space
