"""Fault classifiers: exact stratified split sizes and hold-out quality above the always-Normal baseline."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from plantpulse.operators import ml
from plantpulse.plans import ml as P


def _macro_f1_always_normal(test):
    counts = {r["label"]: r["n"] for r in test.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    rec = 1.0
    prec = counts.get("Normal", 0) / total
    f_normal = 2 * prec * rec / (prec + rec)
    return f_normal / len(counts)


def test_split_sizes_are_exact_per_class(spark, small):
    split = P.stratified_split(spark, small)
    rows = split.groupBy("fault_type", "split").agg(F.count(F.lit(1)).alias("n")).collect()
    by = {}
    for r in rows:
        by.setdefault(r["fault_type"], {})[r["split"]] = r["n"]
    for cls, parts in by.items():
        n = sum(parts.values())
        assert parts.get("test", 0) == math.floor(0.2 * n + 0.5), cls


def test_forest_and_logistic_beat_the_baseline(spark, small):
    """The forest must clear always-Normal by 0.2 macro F1; the balanced linear model must beat it."""
    data = P.labelled(spark, small)
    test = data.where(F.col("split") == "test")
    base = _macro_f1_always_normal(test)
    train = data.where(F.col("split") == "train")
    for model, margin in ((ml.fit_forest(train), 0.2), (ml.fit_logistic(train), 0.0)):
        pred = ml.predict(model, test)
        assert ml.macro_f1(pred)["f1_macro"] > base + margin
        conf = pred.agg(F.min("fault_confidence"), F.max("fault_confidence")).first()
        assert 1 / 6 - 1e-9 <= conf[0] and conf[1] <= 1.0


def test_saved_models_score_new_readings_without_a_fit(spark, tiny, tmp_path, monkeypatch):
    from plantpulse.operators import anomaly
    from plantpulse.plans import health
    first = {r["uid"]: r for r in health.score_new_readings(spark, tiny, out=str(tmp_path / "first")).collect()}

    def refit(*args, **kwargs):
        raise AssertionError("a model was fitted while scoring")

    monkeypatch.setattr(ml, "fit_forest", refit)
    monkeypatch.setattr(anomaly, "fit_isolation_forest", refit)
    later = {r["uid"]: r for r in health.score_new_readings(spark, tiny, "2024-12-15", str(tmp_path / "first"), str(tmp_path / "second")).collect()}
    assert later and set(later) < set(first)
    assert all(r["fault_type"] == first[u]["fault_type"] and abs(r["confidence"] - first[u]["confidence"]) < 1e-12 for u, r in later.items())
    assert {r["fault_type"] for r in first.values()} <= {"Normal", "TWF", "HDF", "PWF", "OSF", "RNF"}
    rejected = spark.read.parquet(str(tmp_path / "first" / "rejected"))
    assert rejected.where("size(violations) = 0").count() == 0 and not {r["uid"] for r in rejected.collect()} & set(first)


def test_kernel_machines_are_fitted_one_after_the_other(spark, monkeypatch):
    """Fits side by side would each keep a copy of the widened rows."""
    running, most, fit = [], [], ml.LinearSVC._fit

    def counted(self, dataset):
        running.append(1)
        most.append(len(running))
        try:
            return fit(self, dataset)
        finally:
            running.pop()

    monkeypatch.setattr(ml.LinearSVC, "_fit", counted)
    rows = [(i, "abc"[i % 3], 1.0, i % 3 + i / 100, i % 7 / 7) for i in range(60)]
    ml.fit_svm(spark.createDataFrame(rows, "uid long, label string, weight double, x double, y double"), dims=4, features=["x", "y"])
    assert len(most) == 3 and max(most) == 1


def test_batch_run_fits_on_kept_rows(spark, tiny, tmp_path, monkeypatch):
    from plantpulse.plans import health

    def stop(train, *args, **kwargs):
        raise InterruptedError("kept" if "InMemoryTableScan" in train._jdf.queryExecution().executedPlan().toString() else "read anew")

    monkeypatch.setattr(ml, "fit_forest", stop)
    with pytest.raises(InterruptedError, match="kept"):
        health.batch_health_run(spark, tiny, str(tmp_path))
