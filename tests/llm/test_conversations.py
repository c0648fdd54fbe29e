"""The prefix trie of conversations against a trie built turn by turn from made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from plantpulse.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected_trie(rows, silent=()):
    talks = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        turns = tuple(t[1:] for t in sorted(turns))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for key, own in members.items():
        for d in range(len(key) + 1):
            leaves[key[:d]] += not children[key]
            saved[key[:d]] += (len(own) - 1) * len(key[-1][1]) if key else 0
    return Counter((min(own), len(k), min(members[k[:-1]]) if k else None, len(own), children[k], leaves[k], saved[k],
                    hashlib.sha256(",".join(map(str, sorted(ends[k]))).encode()).hexdigest()) for k, own in members.items())


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_one_built_turn_by_turn(spark, block):
    rng = random.Random(5)
    rows = []
    for conv in range(150):  # made-up chats: few different turns, so that prefixes of all lengths are shared
        shared = rng.choice([0, 2, 5, 11])
        for turn in range(rng.choice([1, 4, 5, 8, 13])):
            rows.append((conv * 7919 - 90_000, turn, "user" if turn % 2 == 0 else "assistant",
                         f"é{turn}" if turn < shared else rng.choice(["yes", "no ü", "x" * 3000])))
    rows += [(10**12 + i, t, "user", f"step {t}") for i in range(12) for t in range(i + 1)]  # growing snapshots of one chat
    rows += [(3, None, None, None), (3, 5, "user", ""), (3, 5, "user", ""), (3, 5, "a", "tie"), (None, 1, "user", "lost"), (4, None, "", None)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "1 as depth", "'x' as key_a")
    silent = [(77,), (78,), (3,), (None,)]
    found = prefix_trie(turns, spark.createDataFrame(silent, "conv_id long"), block)
    assert Counter(map(tuple, found.collect())) == expected_trie(rows, [77, 78])


def test_copies_of_one_conversation_share_their_nodes(spark):
    turns = spark.range(40_000).selectExpr("id * 3 as conv_id", "explode(sequence(0, 5)) as turn", "'user' as role", "'made up' as text")
    found = sorted(map(tuple, prefix_trie(turns).collect()), key=lambda r: r[1])
    ids = hashlib.sha256(",".join(str(3 * i) for i in range(40_000)).encode()).hexdigest()
    assert [r[:7] for r in found] == [(0, d, 0 if d else None, 40_000, int(d < 6), 1, 7 * 39_999 * (6 - max(d - 1, 0))) for d in range(7)]
    assert found[6][7] == ids and found[5][7] == hashlib.sha256(b"").hexdigest()


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
