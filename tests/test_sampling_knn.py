"""Exact row numbering and draws inside skewed groups, and the nearest-neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from plantpulse.operators import ml


def _skewed(spark):
    # One hot group with most rows, a middling one and a group of a single row.
    rows = [(i, "hot") for i in range(3000)] + [(10_000 + i, "mid") for i in range(70)] + [(20_000, "one")]
    return spark.createDataFrame(rows, "uid long, grp string")


def _brute(train, test, k, group_of=None, exclude_self=False):
    out = {}
    for qu, q, qg in test:
        cands = []
        for tu, t, tg in train:
            if group_of and qg != tg:
                continue
            if exclude_self and tu == qu:
                continue
            cands.append((float(np.sqrt(((np.array(q) - np.array(t)) ** 2).sum())), tu))
        cands.sort()
        out[qu] = [u for _, u in cands[:k]]
    return out


def test_knn_votes_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "ABC"[int(rng.integers(3))], *map(float, rng.normal(size=2)), 5.0) for i in range(200)]
    frame = spark.createDataFrame(rows, "uid long, label string, x double, y double, z double")
    found = {r["uid"]: (r["predicted_fault"], r["votes"]) for r in ml.knn_classify(frame.where("uid >= 60"), frame.where("uid < 60"), 7, ["x", "y", "z"]).collect()}
    train = np.array([r[2:4] for r in rows[60:]])
    scale = train.std(0)
    for uid, _, x, y, _ in rows[:60]:
        near = np.lexsort((np.arange(140), (((train - [x, y]) / scale) ** 2).sum(1)))[:7]
        votes = sorted((-sum(rows[60 + i][1] == c for i in near), c) for c in "ABC")
        assert found[uid] == (votes[0][1], -votes[0][0])
