"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Fitting: every tree draws its own sample of at most ``sample_size`` complete rows
by hash draws (the rows of a tree are the smallest draws among a slightly larger
candidate set), and ``groupBy(tree).applyInPandas`` grows each tree on its sample
in one task. The model is a node table of at most trees * (2 * sample_size - 1)
rows, small by construction, which is broadcast to an Arrow UDF that scores rows
batch by batch.

Scores follow the usual convention: s = 2^(-E[h(x)] / c(n)); the normality used
downstream is -s, rescaled over the scored rows, so 1 is most normal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.config import DEFAULTS
from plantpulse.functions import columns as C

NODE_SCHEMA = ("tree int, node int, feature int, split double, left int, right int, size int, leaf boolean")


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(pdf: pd.DataFrame, features: list[str], sample_size: int, seed: int) -> pd.DataFrame:
    tree = int(pdf["tree"].iloc[0])
    x = pdf[features].to_numpy(dtype=float)
    rng = np.random.default_rng([seed, tree])
    limit = int(math.ceil(math.log2(max(sample_size, 2))))
    rows = []

    def build(idx, depth):
        node = len(rows)
        rows.append(None)
        data = x[idx]
        if depth >= limit or len(idx) <= 1:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), True)
            return node
        spans = data.max(axis=0) - data.min(axis=0)
        usable = np.nonzero(spans > 0)[0]
        if len(usable) == 0:
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), True)
            return node
        f = int(rng.choice(usable))
        lo, hi = data[:, f].min(), data[:, f].max()
        split = float(rng.uniform(lo, hi))
        go_left = data[:, f] < split
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        rows[node] = (tree, node, f, split, left, right, len(idx), False)
        return node

    build(np.arange(len(x)), 0)
    return pd.DataFrame(rows, columns=["tree", "node", "feature", "split", "left", "right", "size", "leaf"])


def fit_isolation_forest(df: DataFrame, features: Sequence[str], trees: int = DEFAULTS.anomaly_trees,
                         sample_size: int = DEFAULTS.anomaly_sample, seed: int = DEFAULTS.seed) -> DataFrame:
    """The forest as a node table, grown on rows with every feature present."""
    features = list(features)
    complete = df.where(C.all_not_null(features)).select("uid", *features)
    n = complete.count()
    # The trees draw from one pool, large beside a tree's sample, so that only its rows are copied for every tree.
    pool = 200 * sample_size
    if n > pool:
        complete = complete.where(F.pmod(F.xxhash64(F.lit(seed), F.lit("pool"), F.col("uid")), F.lit(1 << 53)) < int(pool / n * 2**53))
        n = pool
    p = min(1.0, 2.0 * sample_size / max(n, 1) + 64.0 / max(n, 1))
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("tree"), F.col("uid")), F.lit(1 << 53)).cast("double")
         / float(1 << 53))
    cand = (complete.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
            .withColumn("_u", u).where(F.col("_u") < p))
    # Each tree keeps its smallest draws: a per-tree top-k limited before the shuffle.
    picked = (cand.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_u", "uid")))
              .where(F.col("_r") <= sample_size).drop("_r", "_u"))
    return picked.groupBy("tree").applyInPandas(lambda pdf: _grow(pdf, features, sample_size, seed), NODE_SCHEMA)


def path_lengths(nodes: pd.DataFrame, x: np.ndarray, rows: int = 4096) -> np.ndarray:
    """Mean path length over the trees for each row of ``x``, ``rows`` of them at once."""
    trees = [_walkable(t.sort_values("node")) for _, t in nodes.groupby("tree")]
    total = np.zeros(len(x))
    for start in range(0, len(x), rows):
        part = np.ascontiguousarray(x[start:start + rows])
        values, first = part.ravel(), np.arange(len(part)) * part.shape[1]
        for feature, split, child, length, steps in trees:
            node = np.zeros(len(part), dtype=np.int64)
            for _ in range(steps):
                right = ~(values[first + feature[node]] < split[node])
                node = child[2 * node + right]
            total[start:start + rows] += length[node]
    return total / len(trees)


def _walkable(tree: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Feature, split, children and path length per node, and the depth; a leaf is its own child, so all rows take equal steps."""
    leaf, own = tree["leaf"].to_numpy(), np.arange(len(tree))
    child = np.stack([np.where(leaf, own, tree[side].to_numpy()) for side in ("left", "right")], axis=1)
    depth = np.zeros(len(tree))
    for node in own[~leaf]:  # a node comes before its children
        depth[child[node]] = depth[node] + 1
    length = depth + np.array([average_path(n) for n in tree["size"]])
    return np.where(leaf, 0, tree["feature"].to_numpy()), tree["split"].to_numpy(), child.ravel(), length, int(depth.max())


def score(df: DataFrame, forest: DataFrame, features: Sequence[str], sample_size: int = DEFAULTS.anomaly_sample,
          null_as: float = 0.0) -> DataFrame:
    """Adds ``anomaly_score``: normality rescaled over the rows to [0, 1], 1 most normal."""
    features = list(features)
    nodes = forest.toPandas()
    norm = average_path(sample_size)

    @F.pandas_udf(T.DoubleType())
    def normality(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        return pd.Series(-np.power(2.0, -path_lengths(nodes, x) / norm))

    raw = df.withColumn("_v", normality(*[F.coalesce(F.col(c).cast("double"), F.lit(null_as)) for c in features]))
    raw = raw.persist()
    mm = raw.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    return raw.withColumn("anomaly_score", (F.col("_v") - mm["lo"]) / (mm["hi"] - mm["lo"] + 1e-12)).drop("_v")


def contamination_sweep(scored: DataFrame, levels=(0.01, 0.02, 0.05, 0.08, 0.10, 0.15),
                        truth: str = "machine_failure") -> DataFrame:
    """Binary F1 of flagging the lowest-scoring share of rows, per contamination level; the best is marked."""
    from plantpulse.functions.quantiles import exact_quantiles
    q = exact_quantiles(scored.select("anomaly_score"), ["anomaly_score"], list(levels))
    pos = F.col(truth) == 1
    aggs = [F.count_if(pos).alias("_p")]
    for i, lv in enumerate(levels):
        flag = F.col("anomaly_score") <= q[("anomaly_score", lv)]
        aggs += [F.count_if(flag & pos).alias(f"tp{i}"), F.count_if(flag).alias(f"f{i}")]
    row = scored.agg(*aggs).first()
    rows = []
    for i, lv in enumerate(levels):
        tp, flagged, p = row[f"tp{i}"], row[f"f{i}"], row["_p"]
        prec = tp / flagged if flagged else 0.0
        rec = tp / p if p else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        rows.append((lv, q[("anomaly_score", lv)], int(flagged), prec, rec, f1))
    best = max(rows, key=lambda r: (r[5], -r[0]))[0]
    return scored.sparkSession.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "contamination double, threshold double, flagged bigint, precision double, recall double, f1 double, "
        "best boolean")
