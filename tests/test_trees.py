"""Tree ensembles fitted in one task: the best split against brute force, unseen rows, and scored trials."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from plantpulse.operators import anomaly


def made_up(n, seed):
    x = np.random.default_rng(seed).random((n, 7))
    return x, (x[:, 0] > 0.5).astype(int) + (x[:, 1] > 0.7)


def test_path_lengths_follow_each_row_and_weigh_each_leaf_once(monkeypatch):
    rng = np.random.default_rng(5)
    nodes = pd.concat([anomaly._grow(pd.DataFrame(rng.random((64, 3)), columns=list("abc")).assign(tree=t), list("abc"), 64, 1)
                       for t in range(4)])
    x = rng.random((5000, 3))

    def walk(tree, row, node=0, depth=0):
        n = tree.loc[node]
        if n["leaf"]:
            return depth + leaf_length(n["size"])
        return walk(tree, row, n["left"] if row[n["feature"]] < n["split"] else n["right"], depth + 1)

    leaf_length, asked = anomaly.average_path, []
    monkeypatch.setattr(anomaly, "average_path", lambda n: asked.append(n) or leaf_length(n))
    found = anomaly.path_lengths(nodes, x)
    trees = [t.set_index("node") for _, t in nodes.groupby("tree")]
    assert np.allclose(found[-20:], [np.mean([walk(t, row) for t in trees]) for row in x[-20:]])
    assert len(asked) <= len(nodes)
