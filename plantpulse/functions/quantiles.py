"""Exact quantiles (linear interpolation between order statistics) at any table size.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's
memory. Here each wanted order statistic is found by histogram refinement: every
pass is one partial aggregate of bucket counts over the current candidate range of
each target, and the range shrinks to the bucket that holds the target rank. When
a range holds few enough rows, those values are fetched and the order statistic
is read off exactly. Only bucket counts and the final small candidate sets reach
the driver, and all columns, groups and targets share each pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048
FETCH_LIMIT = 50_000  # values that one pass may fetch, for all targets together


def _long_form(df: DataFrame, columns: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """(name, group columns..., v) rows of the non-null, non-NaN values."""
    arr = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in columns])
    long = df.select(*groups, F.explode(arr).alias("_e")).select("_e.name", *groups, "_e.v")
    return long.where(F.col("v").isNotNull() & ~F.isnan("v"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    groups: Sequence[str] = ()) -> dict:
    """Return {(column, *group values, p): quantile} over non-null values.

    Matches numpy's default (linear) quantile. Groups must be few (for example the
    fault classes); the per-target ranges travel to the executors as a small table.
    """
    groups = list(groups)
    # Every refinement pass reads the same values: keep them (spilling to disk if needed).
    long = _long_form(df, columns, groups).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_quantiles(df, long, columns, probs, groups)
    finally:
        long.unpersist()


def order_statistics(df: DataFrame, column: str, ranks_for, groups: Sequence[str] = ()) -> dict:
    """The value at 0-based rank(s) of ``column`` within each group: {(group values..., rank): value}.

    ``ranks_for(n)`` gives the wanted ranks of a group with ``n`` non-null values.
    """
    groups = list(groups)
    long = _long_form(df, [column], groups).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = long.groupBy("name", *groups).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                                                  F.max("v").alias("hi")).collect()
        targets = _targets(stats, groups, lambda n: ranks_for(n))
        _solve(df.sparkSession, long, groups, targets)
        return {(*key[1:], rank): s["value"] for (key, rank), s in targets.items()}
    finally:
        long.unpersist()


def _targets(stats, groups, ranks_for):
    # state per (key, rank): candidate range lo..hi, rows known below lo, value once found
    targets = {}
    for r in stats:
        key = (r["name"], *[r[g] for g in groups])
        for rank in ranks_for(r["n"]):
            targets[(key, rank)] = {"lo": r["lo"], "hi": r["hi"], "below": 0, "value": None, "lo_incl": True}
            if r["lo"] == r["hi"]:
                targets[(key, rank)]["value"] = r["lo"]
    return targets


def _exact_quantiles(df, long, columns, probs, groups):
    stats = long.groupBy("name", *groups).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                                              F.max("v").alias("hi")).collect()
    spark = df.sparkSession

    def ranks_for(n):
        out = set()
        for p in probs:
            h = (n - 1) * p
            out |= {math.floor(h), math.ceil(h)}
        return out

    targets = _targets(stats, groups, ranks_for)
    counts_by_key = {(r["name"], *[r[g] for g in groups]): r["n"] for r in stats}
    _solve(spark, long, groups, targets)
    out = {}
    for r in stats:
        key = (r["name"], *[r[g] for g in groups])
        n = counts_by_key[key]
        for p in probs:
            h = (n - 1) * p
            a, b = targets[(key, math.floor(h))]["value"], targets[(key, math.ceil(h))]["value"]
            out[(*key, p)] = a + (h - math.floor(h)) * (b - a)
    return out


def _solve(spark, long, groups, targets):
    while pending := {t: s for t, s in targets.items() if s["value"] is None}:
        # Ranges that are small enough are fetched; the rest are refined by a histogram.
        small, large = [], []
        for t, s in pending.items():
            (small if s.get("rows", math.inf) <= FETCH_LIMIT // len(pending) else large).append(t)
        if small:
            _fetch(spark, long, groups, small, targets)
        if large:
            _refine(spark, long, groups, large, targets)


def _range_table(spark, groups, tids, targets):
    rows = []
    for i, t in enumerate(tids):
        key, _ = t
        s = targets[t]
        rows.append((i, key[0], *key[1:], float(s["lo"]), float(s["hi"]), bool(s["lo_incl"])))
    schema = ["tid", "name", *groups, "lo", "hi", "lo_incl"]
    return spark.createDataFrame(rows, schema)


def _in_range():
    v = F.col("v")
    return F.when(F.col("lo_incl"), v >= F.col("lo")).otherwise(v > F.col("lo")) & (v <= F.col("hi"))


def _refine(spark, long, groups, tids, targets):
    ranges = _range_table(spark, groups, tids, targets)
    joined = long.join(F.broadcast(ranges), ["name", *groups]).where(_in_range())
    width = (F.col("hi") - F.col("lo")) / BUCKETS
    bucket = F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(BUCKETS - 1)).cast("int")
    hist = joined.groupBy("tid", bucket.alias("b")).agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"),
                                                        F.max("v").alias("mx")).collect()
    by_tid = {}
    for r in hist:
        by_tid.setdefault(r["tid"], []).append((r["b"], r["c"], r["mn"], r["mx"]))
    for i, t in enumerate(tids):
        s = targets[t]
        need = t[1] - s["below"]
        acc = 0
        for b, c, mn, mx in sorted(by_tid.get(i, [])):
            if acc + c > need:
                s["below"] += acc
                if mn == mx:
                    s["value"] = mn
                else:
                    # The next range is exactly the values of this bucket: [mn, mx].
                    s["lo"], s["hi"], s["lo_incl"], s["rows"] = mn, mx, True, c
                break
            acc += c


def _fetch(spark, long, groups, tids, targets):
    ranges = _range_table(spark, groups, tids, targets)
    rows = (long.join(F.broadcast(ranges), ["name", *groups]).where(_in_range())
            .select("tid", "v").collect())
    vals = {}
    for r in rows:
        vals.setdefault(r["tid"], []).append(r["v"])
    for i, t in enumerate(tids):
        s = targets[t]
        v = sorted(vals.get(i, []))
        s["value"] = v[t[1] - s["below"]]
