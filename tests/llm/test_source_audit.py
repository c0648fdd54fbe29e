"""The audit of sources against one that counts every term of every pair, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from plantpulse.llm import source_audit

SCHEMA = "text string, lang string, source string, term string"


def expected_audit(rows, least):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        count[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = sorted(s for x, s in groups if x == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own, whole = shares(count[lang, source]), shares(sum((count[lang, s] for s in sources), Counter()))
        pairs = [(s, sum((own[t] - q) ** 2 // (own[t] + q) for t, q in shares(count[lang, s]).items())) for s in sources if s != source]
        terms = [(t, (own[t] - whole[t]) ** 2 // (own[t] + whole[t])) for t in kept if count[lang, source][t] and own[t] > whole[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])}
    return out


@pytest.mark.parametrize("postings", [50, 10**6])
def test_audit_equals_counting_all_terms(spark, monkeypatch, postings):
    monkeypatch.setattr(source_audit.term_runs, "__defaults__", (postings,))
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcABCéж", k=rng.randint(1, 4))) for _ in range(80)]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["x", "x", "y", None]), rng.choice(["a", "a", "b", "c", "é", None])
        part = vocabulary[:40] if source == "a" else vocabulary[20:]
        rows.append((rng.choice([" ", "-", "1\n"]).join(rng.choices(part, k=rng.randint(0, 30))), lang, source, "x"))
    rows += [(None, "x", "silent", "x"), ("few words", "z", "a", "x"), ("", "z", "b", "x"), ("word " * 50_000, "y", "a", "x"), ("tie Tie", "x", "b", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert set(map(tuple, source_audit.audit_sources(docs).collect())) == expected_audit(rows, 10)


def test_counts_beyond_single_precision_stay_exact(spark):
    row = spark.range(1).selectExpr("9007199254740993L as n", "9007199254740993L * 3 as total", "1L as terms")
    found = row.select(source_audit.share(row["n"], "total", "terms")).first()[0]
    assert found == 1 + 10**9 * 9007199254740995 // (9007199254740993 * 3 + 2)


def test_no_document_gives_no_row(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
