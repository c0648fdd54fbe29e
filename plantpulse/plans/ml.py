"""Fault-classifier jobs: split, weights, training and prediction, validation and feature analysis."""

from __future__ import annotations

import os

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.config import DEFAULTS, SENSOR_DOUBLES
from plantpulse.functions import columns as C
from plantpulse.operators import evaluation as E
from plantpulse.operators import ml, models
from plantpulse.plans.readings import output_folder, readings
from plantpulse.sources.tables import Store


def labelled(spark: SparkSession, base: str) -> DataFrame:
    """The model frame of the reading log (one row per uid) with its 80/20 split and balanced weights."""
    return split_frame(readings(spark, base))


def split_frame(log: DataFrame) -> DataFrame:
    frame = ml.sized(ml.model_frame(log))  # finding the split reads it several times
    split = ml.sized(ml.class_weights(ml.stratified_split(frame)))
    frame.unpersist()
    return split


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    frame = ml.model_frame(readings(spark, base))
    return ml.stratified_split(frame).select("uid", F.col("label").alias("fault_type"), "split")


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    frame = ml.model_frame(readings(spark, base))
    return ml.class_weights(frame).select("uid", F.col("label").alias("fault_type"), "weight")


def _holdout_report(pred: DataFrame) -> DataFrame:
    pairs = pred.where(F.col("split") == "test").select(F.col("label").alias("true_class"),
                                                        F.col("predicted_fault").alias("predicted_class"))
    return E.classification_report(pairs)


def fault_classifier_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Train the balanced fault forest on the stratified 80%, save it with its hold-out report, predict all."""
    return fit_fault_forest(readings(spark, base), out or output_folder(spark, "fault_classifier_run", base))


def fit_fault_forest(log: DataFrame, out: str) -> DataFrame:
    data = split_frame(log)
    model = ml.fit_forest(data.where(F.col("split") == "train"))
    model.write().overwrite().save(os.path.join(out, "model"))
    pred = ml.predict(model, data).join(data.select("uid", "split"), "uid")
    _holdout_report(pred).write.mode("overwrite").parquet(os.path.join(out, "holdout_report"))
    return pred.select("uid", "predicted_fault", "fault_confidence")


def retrain_run(spark: SparkSession, base: str, champion: str | None = None, champion_until: str = "2024-07-01",
                since: str = "2024-12-01", out: str | None = None) -> DataFrame:
    """Challenge the saved production forest with one fitted on all readings before ``since``; promote the better one.

    Both classify the readings recorded from ``since`` on, which neither has seen. The
    registry with the new version is written next to the models. Without a ``champion``
    folder, one is first fitted on the readings before ``champion_until`` and saved.
    """
    out = out or output_folder(spark, "retrain_run", base)
    log = readings(spark, base)
    before = lambda day: log.where(F.col("recorded_at") < F.lit(day).cast("timestamp"))
    if champion is None:
        champion = os.path.join(out, "champion")
        fit_fault_forest(before(champion_until), champion)
    challenger = os.path.join(out, "challenger")
    fit_fault_forest(before(since), challenger)
    new = log.where(F.col("recorded_at") >= F.lit(since).cast("timestamp"))
    compared = new.select("uid", C.fault_label().alias("fault_type"))
    for name, folder in (("champion_fault", champion), ("challenger_fault", challenger)):
        found = ml.classify(PipelineModel.load(os.path.join(folder, "model")), new)
        compared = compared.join(found.select("uid", F.col("predicted_fault").alias(name)), "uid")
    path = os.path.join(out, "compared")
    compared.write.mode("overwrite").parquet(path)
    compared = spark.read.parquet(path)
    old, fresh = (_scores(compared, name) for name in ("champion_fault", "challenger_fault"))
    promoted = fresh["f1_macro"] > old["f1_macro"]
    params = {"n_estimators": DEFAULTS.forest_trees, "max_depth": DEFAULTS.forest_depth}
    registry = models.register_version(Store(spark, base).model_runs, "random_forest", params, fresh, promoted)
    registry.write.mode("overwrite").parquet(os.path.join(out, "model_registry"))
    return compared.withColumn("promoted", F.lit(promoted))


def _scores(compared: DataFrame, predicted: str) -> dict[str, float]:
    """Accuracy, macro and weighted F1 of one column of predictions; 0 without any rows."""
    report = E.classification_report(compared.select(F.col("fault_type").alias("true_class"), F.col(predicted).alias("predicted_class")))
    f1 = {r["class"]: r["f1"] or 0.0 for r in report.collect()}
    return {"accuracy": f1["accuracy"], "f1_macro": f1["macro avg"], "f1_weighted": f1["weighted avg"]}


def train_gradient_boosting(spark: SparkSession, base: str) -> DataFrame:
    data = labelled(spark, base)
    model = ml.fit_gbt(data.where(F.col("split") == "train"))
    return ml.predict(model, data, "probability").select("uid", "predicted_fault", "probability")


def train_logistic(spark: SparkSession, base: str) -> DataFrame:
    data = labelled(spark, base)
    model = ml.fit_logistic(data.where(F.col("split") == "train"))
    return ml.predict(model, data, "probability").select("uid", "predicted_fault", "probability")


def train_svm(spark: SparkSession, base: str) -> DataFrame:
    data = labelled(spark, base)
    model = ml.fit_svm(data.where(F.col("split") == "train"))
    return ml.predict_svm(model, data).select("uid", "predicted_fault", "probability")


def knn_classify(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """Nearest-neighbour vote for the test readings of the common split; training readings have none."""
    data = ml.sized(ml.stratified_split(ml.model_frame(readings(spark, base))))
    voted = ml.knn_classify(data.where("split = 'train'"), data.where("split = 'test'"), k)
    return data.select("uid", "split").join(voted, "uid", "left")


def ensemble_vote(spark: SparkSession, base: str, soft: bool = True, parallelism: int = 5,
                  out: str | None = None) -> DataFrame:
    """Soft (mean probability) or hard (majority) vote of forest, boosting, logistic, kernel machine and kNN.

    The five models are fitted side by side on the 80% training split; each one's
    probabilities for every reading are written, then combined.
    """
    from plantpulse.operators import selection as S
    out = out or output_folder(spark, "ensemble_vote", base)
    data = labelled(spark, base)
    labels = sorted(r["label"] for r in data.select("label").distinct().collect())
    train = data.where(F.col("split") == "train")

    def fit(name):
        def go():
            S.fit_predict(name, train, data, labels).write.mode("overwrite").parquet(
                os.path.join(out, "probabilities", f"model={name}"))
        return go

    S.run_parallel([fit(n) for n in S.BASE_MODELS], parallelism)
    probs = spark.read.parquet(os.path.join(out, "probabilities")).withColumn("fold", F.lit(0)).join(
        data.select("uid", "label"), "uid")
    kind = "soft_vote" if soft else "hard_vote"
    voted = S.votes(probs, S.BASE_MODELS, labels).where(F.col("model") == kind)
    return ml.decode(voted.select("uid", "label", "probs"), labels).select(
        "uid", "predicted_fault", F.col("fault_confidence").alias("probability"))


def cross_validate(spark: SparkSession, base: str, folds: int = 5) -> DataFrame:
    """Stratified k-fold accuracy, macro F1 and weighted F1 of the balanced forest: mean and deviation."""
    frame = ml.sized(ml.class_weights(ml.stratified_folds(ml.model_frame(readings(spark, base)), folds)))
    scores = []
    for f in range(folds):
        model = ml.fit_forest(frame.where(F.col("fold") != f))
        pred = ml.predict(model, frame.where(F.col("fold") == f))
        scores.append(ml.macro_f1(pred))
    rows = []
    for metric in ("accuracy", "f1_macro", "f1_weighted"):
        vals = np.array([s[metric] for s in scores])
        rows.append((metric, float(vals.mean()), float(vals.std()), folds))
    return spark.createDataFrame(rows, "metric string, mean double, std double, folds int")


def impurity_importance(spark: SparkSession, base: str) -> DataFrame:
    data = labelled(spark, base)
    model = ml.fit_forest(data.where(F.col("split") == "train"))
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(zip(ml.FEATURES, [float(x) for x in imp]), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def pca_variance(spark: SparkSession, base: str, target: float = 0.9) -> DataFrame:
    """Eigenvalue shares of the standardised sensors' covariance (the correlation matrix of complete rows)."""
    r = readings(spark, base).dropna(subset=list(SENSOR_DOUBLES))
    cols = list(SENSOR_DOUBLES)
    aggs = [F.covar_pop(a, b).alias(f"{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = r.agg(*aggs).first()
    cov = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            cov[i, j] = cov[j, i] = row[f"{i}_{j}"] or 0.0
    sd = np.sqrt(np.diag(cov))
    sd[sd == 0] = 1.0
    corr = cov / np.outer(sd, sd)
    ev = np.sort(np.linalg.eigvalsh(corr))[::-1]
    ratio = ev / ev.sum()
    cum = np.cumsum(ratio)
    need = int(np.searchsorted(cum, target - 1e-12) + 1)
    return spark.createDataFrame([(i + 1, float(ratio[i]), float(cum[i]), need) for i in range(len(ev))],
                                 "component int, variance_ratio double, cumulative double, n_for_90 int")


def _principal_axes(r: DataFrame, cols: list[str]):
    """Means, deviations and eigen-decomposition of the correlation matrix (a small d x d table)."""
    aggs = [F.covar_pop(a, b).alias(f"{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = r.agg(*aggs, *[F.avg(c).alias(f"m_{c}") for c in cols]).first()
    cov = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            cov[i, j] = cov[j, i] = row[f"{i}_{j}"] or 0.0
    sd = np.sqrt(np.diag(cov))
    sd[sd == 0] = 1.0
    vals, vecs = np.linalg.eigh(cov / np.outer(sd, sd))
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order]
    # Fix each axis's sign: its largest loading is positive.
    vecs = vecs * np.sign(vecs[np.argmax(np.abs(vecs), axis=0), range(vecs.shape[1])])
    return [row[f"m_{c}"] for c in cols], sd, vals[order], vecs


def pca_projection(spark: SparkSession, base: str, components: int = 2) -> DataFrame:
    """Every complete reading projected on the first principal axes of the standardised sensors, with its fault type."""
    cols = list(SENSOR_DOUBLES)
    r = ml.model_frame(readings(spark, base), cols).select("uid", "label")
    full = readings(spark, base).dropna(subset=cols).select("uid", *cols)
    means, sd, _, vecs = _principal_axes(full, cols)
    z = [(F.col(c) - means[i]) / float(sd[i]) for i, c in enumerate(cols)]
    pcs = [sum((z[i] * float(vecs[i, k]) for i in range(len(cols))), F.lit(0.0)).alias(f"pc{k + 1}")
           for k in range(components)]
    return full.select("uid", *pcs).join(r, "uid").select("uid", F.col("label").alias("fault_type"),
                                                           *[f"pc{k + 1}" for k in range(components)])


def learning_curve(spark: SparkSession, base: str, steps: int = 10, gap: float = 0.05,
                   parallelism: int = 4) -> DataFrame:
    """Training and validation macro F1 of the forest on nested hash samples of 10% to 100% of the training rows."""
    data = labelled(spark, base).withColumn("_u", ml.hash_unit(7, "uid", F.lit("curve")))
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    from plantpulse.operators.selection import run_parallel

    def point(i):
        def go():
            frac = i / steps
            part = train.where(F.col("_u") < frac)
            model = ml.fit_forest(part)
            tr = ml.macro_f1(ml.predict(model, part))["f1_macro"]
            va = ml.macro_f1(ml.predict(model, test))["f1_macro"]
            return frac, part.count(), tr, va
        return go

    # The ten fits are independent; they run side by side as separate Spark jobs.
    rows = run_parallel([point(i) for i in range(1, steps + 1)], parallelism)
    final_gap = rows[-1][2] - rows[-1][3]
    return spark.createDataFrame([(*r, final_gap > gap) for r in rows],
                                 "fraction double, train_rows bigint, train_f1 double, validation_f1 double, "
                                 "overfitting boolean")


def permutation_selection(spark: SparkSession, base: str, repeats: int = 5, keep: int = 15,
                          bucket_rows: int = 2000, parallelism: int = 8) -> DataFrame:
    """Mean and deviation of the hold-out macro-F1 drop when each feature is shuffled, best first.

    A shuffle is a cyclic shift of the feature's values within random buckets of
    about ``bucket_rows`` rows (ordered by a second draw), so every row receives
    another row's value and no column is gathered in one task.
    """
    from pyspark.sql import Window
    data = labelled(spark, base)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    model = ml.fit_forest(train)
    base_f1 = ml.macro_f1(ml.predict(model, test))["f1_macro"]
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    buckets = max(1, round(test.count() / bucket_rows))
    from plantpulse.operators.selection import run_parallel

    def drop(feat, rep):
        def go():
            b = (ml.hash_unit(rep, "uid", F.lit(feat)) * buckets).cast("int")
            w = Window.partitionBy("_b").orderBy("_k", "uid")
            shuffled = (test.withColumns({"_b": b, "_k": ml.hash_unit(rep + 1000, "uid", F.lit(feat))})
                        .withColumn(feat, F.coalesce(F.lead(feat, 1).over(w),
                                                     F.first(feat).over(w.rowsBetween(Window.unboundedPreceding,
                                                                                      Window.unboundedFollowing))))
                        .drop("_b", "_k"))
            return feat, base_f1 - ml.macro_f1(ml.predict(model, shuffled))["f1_macro"]
        return go

    # Each shuffled scoring is an independent job; they run side by side.
    drops = {}
    for feat, d in run_parallel([drop(f, r) for f in ml.FEATURES for r in range(repeats)], parallelism):
        drops.setdefault(feat, []).append(d)
    rows = [(feat, float(np.mean(drops[feat])), float(np.std(drops[feat]))) for feat in ml.FEATURES]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, m, s, i + 1, i < keep) for i, (f, m, s) in enumerate(rows)],
                                 "feature string, mean_drop double, std_drop double, rank int, kept boolean")
