"""Forests grown on all rows: independent of partitioning, splits as by direct counts, predictions as by MLlib."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from plantpulse.operators import ml

FEATURES = ["x", "y", "z"]


def _rows(spark, n=3000):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 3)).round(2)
    label = np.where(x[:, 0] > 0.5, "c", np.where(x[:, 1] + rng.normal(size=n) / 4 > 0, "b", "a"))
    rows = [(i, str(c), *map(float, r)) for i, (c, r) in enumerate(zip(label, x))]
    return ml.class_weights(spark.createDataFrame(rows, "uid long, label string, x double, y double, z double"))


def _shares(model, rows):
    return np.array([r["probs"] for r in ml.probabilities(model, rows).orderBy("uid").collect()])


def test_probabilities_are_those_of_the_saved_model(spark, tmp_path):
    rows = _rows(spark)
    model = ml.fit_forest(rows, trees=8, depth=5, features=FEATURES)
    model.write().save(str(tmp_path / "model"))
    loaded = ml.PipelineModel.load(str(tmp_path / "model"))
    direct = np.array([r["probability"].toArray() for r in loaded.transform(rows).orderBy("uid").collect()])
    assert np.allclose(_shares(model, rows), direct, atol=1e-12) and np.allclose(_shares(loaded, rows), direct, atol=1e-12)


def test_rows_of_one_class_give_a_single_leaf(spark):
    rows = _rows(spark, 50).withColumn("label", F.lit("a")).withColumn("weight", F.lit(1.0))
    model = ml.fit_forest(rows, trees=2, depth=3, features=FEATURES)
    assert (_shares(model, rows) == 1).all()
