"""Fault classification on MLlib: model frame, stratified split, class weights, classifiers and metrics.

Randomness is a hash of (seed, uid), so splits and folds do not depend on
partitioning. Exact per-class split sizes come from order statistics of that hash
(see :func:`plantpulse.functions.quantiles.order_statistics`), never from sorting a
class in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression, OneVsRest,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.config import DEFAULTS, PROCESS_SENSORS
from plantpulse.functions import columns as C
from plantpulse.functions.quantiles import order_statistics
from plantpulse.operators import forest
from plantpulse.operators.neighbours import nearest_neighbours
from plantpulse.session import checkpoint_root

FEATURES = PROCESS_SENSORS + ("power_W", "temp_diff_K")


def hash_unit(seed: int, *cols) -> Column:
    """A reproducible uniform draw in [0, 1) from (seed, cols); independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[C.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def model_inputs(readings: DataFrame, *kept: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """uid, the columns ``kept`` and the features with NULL/NaN read as 0."""
    d = readings.withColumns({"power_W": C.power_w(), "temp_diff_K": C.temp_diff_k()})
    return d.select("uid", *kept,
                    *[F.when(F.col(c).isNull() | F.isnan(c), 0.0).otherwise(F.col(c)).alias(c) for c in features])


def model_frame(readings: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """uid, label (first failure flag or Normal), machine_failure and the features with NULL/NaN read as 0."""
    return model_inputs(readings.withColumn("label", C.fault_label()), "label", "machine_failure", features=features)


def sized(df: DataFrame, rows_per_partition: int = 250_000) -> DataFrame:
    """The frame persisted in about ceil(rows / rows_per_partition) partitions.

    Iterative learners launch one Spark job per pass; on a small training set
    most of that time is per-task overhead, on a large one the partitions stay
    bounded in size, so the count follows the data either way.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    have = df.rdd.getNumPartitions()
    if parts == have:
        return df
    out = df.coalesce(parts) if parts < have else df.repartition(parts)
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    df.unpersist()
    return out


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core: a forest grows many trees per pass, so its passes are compute-bound."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _round_half_up(x: float) -> int:
    return int(math.floor(x + 0.5))


def stratified_split(df: DataFrame, label: str = "label", test_size: float = 0.2, seed: int = DEFAULTS.seed) -> DataFrame:
    """Adds ``split`` ('test' or 'train'): exactly round(test_size*n) rows of each class go to test.

    Test rows are those with the smallest hash draws of their class; the cut-off is
    the class's order statistic of the draw, found with distributed histograms.
    """
    d = df.withColumn("_u", hash_unit(seed, "uid"))
    return d.join(F.broadcast(_class_cutoffs(d, label, lambda n: [_round_half_up(test_size * n)])),
                  label, "left").withColumn(
        "split", F.when(_below_cut(0), "test").otherwise("train")).drop("_u", "_cut0", "_take0")


def _class_cutoffs(d: DataFrame, label: str, sizes_for) -> DataFrame:
    """Per class and wanted prefix size s_i: the draw value of rank s_i-1 and how many ties at it to take."""
    spark = d.sparkSession
    stats = order_statistics(d.select(label, "_u"), "_u", lambda n: [s - 1 for s in sizes_for(n) if s > 0],
                             groups=[label])
    counts = {r[label]: r["n"] for r in d.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for cls, n in counts.items():
        sizes = sizes_for(n)
        row = [cls]
        for s in sizes:
            cut = stats.get((cls, s - 1)) if s > 0 else None
            row += [cut, s]
        rows.append(tuple(row))
    k = len(sizes_for(1))
    schema = f"{label} string, " + ", ".join(f"_cut{i} double, _size{i} long" for i in range(k))
    table = spark.createDataFrame(rows, schema)
    # Draws tied at a cut-off are resolved by uid (ties of 53-bit draws are rare and few).
    takes = []
    for i in range(k):
        less = d.join(F.broadcast(table), label).where(F.col("_u") < F.col(f"_cut{i}")).groupBy(label).agg(
            F.count(F.lit(1)).alias("less")).collect()
        less = {r[label]: r["less"] for r in less}
        ties = (d.join(F.broadcast(table), label).where(F.col("_u") == F.col(f"_cut{i}"))
                .select(label, "uid").collect())
        chosen = {}
        for r in sorted(ties, key=lambda r: r["uid"]):
            chosen.setdefault(r[label], []).append(r["uid"])
        for cls, n in counts.items():
            s = sizes_for(n)[i]
            need = s - less.get(cls, 0)
            takes += [(cls, i, u) for u in chosen.get(cls, [])[:max(need, 0)]]
    take_rows = {}
    for cls, i, u in takes:
        take_rows.setdefault((cls, i), []).append(u)
    out = []
    for r in rows:
        cls = r[0]
        out.append((*r, *[take_rows.get((cls, i), []) for i in range(k)]))
    schema2 = schema + ", " + ", ".join(f"_take{i} array<bigint>" for i in range(k))
    return spark.createDataFrame(out, schema2).drop(*[f"_size{i}" for i in range(k)])


def _below_cut(i: int) -> Column:
    return (F.col("_u") < F.col(f"_cut{i}")) | ((F.col("_u") == F.col(f"_cut{i}"))
                                               & F.array_contains(F.col(f"_take{i}"), F.col("uid")))


def stratified_folds(df: DataFrame, k: int = 5, label: str = "label", seed: int = DEFAULTS.seed) -> DataFrame:
    """Adds ``fold`` 0..k-1: within each class, fold i holds the draws between the i/k and (i+1)/k cuts."""
    d = df.withColumn("_u", hash_unit(seed, "uid", F.lit("fold")))
    cuts = _class_cutoffs(d, label, lambda n: [_round_half_up(n * (i + 1) / k) for i in range(k - 1)])
    j = d.join(F.broadcast(cuts), label, "left")
    fold = F.lit(k - 1)
    for i in reversed(range(k - 1)):
        fold = F.when(_below_cut(i), F.lit(i)).otherwise(fold)
    return j.withColumn("fold", fold.cast("int")).drop("_u", *[c for c in j.columns if c.startswith(("_cut", "_take"))])


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Adds ``weight`` = n / (classes * class count): balanced weights (a small per-class table)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    w = counts.select(label, (F.sum("_nc").over(Window.partitionBy(F.lit(0)))
                              / (F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))) * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label)


def _indexer() -> StringIndexer:
    return StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc", handleInvalid="error")


def _fitted(stages: Sequence, train: DataFrame) -> PipelineModel:
    """A model of exactly the classes in ``train``; rows of other classes can still be predicted."""
    model = Pipeline(stages=[_indexer(), *stages]).fit(train)
    model.stages[0].setHandleInvalid("keep")
    return model


def _assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def fit_forest(train: DataFrame, trees: int = DEFAULTS.forest_trees, depth: int = DEFAULTS.forest_depth,
               seed: int = DEFAULTS.seed, weight: str | None = "weight", features: Sequence[str] = FEATURES) -> PipelineModel:
    """A forest on all rows of ``train``; ``weight`` names a column that holds one weight per class."""
    indexer = _indexer().fit(train)
    model = forest.fit_forest(indexer.transform(train), features, trees, depth, seed, weight)
    return PipelineModel([indexer.setHandleInvalid("keep"), _assembler(features), model])


def fit_deep_forest(train: DataFrame, trees: int, depth: int, seed: int = DEFAULTS.seed, weight: str | None = "weight",
                    features: Sequence[str] = FEATURES, **params) -> PipelineModel:
    """A forest by MLlib, which also grows trees of many levels: it counts the rows of some of a level's nodes at a time."""
    # More memory per pass and cached node ids cut the number of passes over the data for deep forests.
    params = {"maxMemoryInMB": 1024, "cacheNodeIds": True, **params}
    rf = RandomForestClassifier(featuresCol="features", labelCol="label_idx", numTrees=trees, maxDepth=depth,
                                seed=seed, **params)
    if weight:
        rf.setWeightCol(weight)
    return _fitted([_assembler(features), rf], spread(train))


def fit_gbt(train: DataFrame, stages: int = 100, depth: int = 5, rate: float = 0.1, seed: int = DEFAULTS.seed,
            parallelism: int = 6, features: Sequence[str] = FEATURES, **params) -> PipelineModel:
    """Multiclass boosting as one binary boosted-tree model per class, fitted in parallel."""
    gbt = GBTClassifier(maxIter=stages, maxDepth=depth, stepSize=rate, seed=seed, **params)
    ovr = OneVsRest(classifier=gbt, featuresCol="features", labelCol="label_idx", parallelism=parallelism)
    return _fitted([_assembler(features), ovr], train)


def fit_logistic(train: DataFrame, iterations: int = 500, weight: str | None = "weight",
                 features: Sequence[str] = FEATURES, c: float = 1.0) -> PipelineModel:
    """Multinomial logistic regression on standardised features with an L2 penalty of inverse strength ``c``.

    A penalty 1/2 |w|^2 next to c times the summed (weighted) loss equals Spark's
    mean loss plus regParam/2 |w|^2 with regParam = 1 / (c * n).
    """
    n = train.count()
    lr = LogisticRegression(featuresCol="scaled", labelCol="label_idx", family="multinomial", maxIter=iterations,
                            regParam=1.0 / (c * max(n, 1)))
    if weight:
        lr.setWeightCol(weight)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    return _fitted([_assembler(features), scaler, lr], train)


def _forest_shares(model: PipelineModel, df: DataFrame) -> Column:
    return forest.class_shares(model.stages[-1], df.sparkSession, model.stages[-2].getInputCols())


def probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """uid, label and the class probability array in the model's alphabetical label order."""
    last = model.stages[-1]
    if isinstance(last, RandomForestClassificationModel):
        return df.select("uid", "label", _forest_shares(model, df).alias("probs"))
    out = model.transform(df)
    if type(last).__name__ == "OneVsRestModel":
        # Per-class boosted margins m give P(class) = 1/(1+exp(-2m)); normalised over classes.
        raw = vector_to_array("rawPrediction")
        p = F.transform(raw, lambda m: 1 / (1 + F.exp(-2 * m)))
        total = F.aggregate(p, F.lit(0.0), lambda a, x: a + x)
        prob = F.transform(p, lambda x: x / total)
    else:
        prob = vector_to_array("probability")
    return out.select("uid", "label", prob.alias("probs"))


def labels_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def decode(probs: DataFrame, labels: Sequence[str], prob_name: str = "fault_confidence") -> DataFrame:
    """Predicted label (highest probability, lowest index on ties) and its probability."""
    arr = F.array(*[F.lit(x) for x in labels])
    best = F.array_max("probs")
    idx = F.array_position("probs", best)
    return probs.select("*", F.element_at(arr, idx.cast("int")).alias("predicted_fault"), best.alias(prob_name))


def classify(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """(uid, predicted_fault, fault_confidence) of readings that need no failure flags, by a fitted or loaded model."""
    rows = model_inputs(readings)
    return decode(rows.select("uid", _forest_shares(model, rows).alias("probs")), labels_of(model)).drop("probs")


def predict(model: PipelineModel, df: DataFrame, prob_name: str = "fault_confidence") -> DataFrame:
    return decode(probabilities(model, df), labels_of(model), prob_name)


# --------------------------------------------------------------- kernel machine

def fourier_features(df: DataFrame, stats: dict, dims: int = 64, gamma: float | None = None,
                     seed: int = DEFAULTS.seed, features: Sequence[str] = FEATURES) -> DataFrame:
    """Random Fourier features of the standardised inputs, approximating an RBF kernel (Rahimi and Recht)."""
    rng = np.random.default_rng(seed)
    p = len(features)
    gamma = gamma or 1.0 / p
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(dims, p))
    b = rng.uniform(0, 2 * math.pi, size=dims)
    z = [(F.col(c) - stats[c][0]) / (stats[c][1] or 1.0) for c in features]
    cols = []
    for j in range(dims):
        dot = sum((float(w[j, i]) * z[i] for i in range(p)), F.lit(float(b[j])))
        cols.append((math.sqrt(2.0 / dims) * F.cos(dot)).alias(f"_rff{j}"))
    return df.select("*", *cols)


def fit_svm(train: DataFrame, dims: int = 64, seed: int = DEFAULTS.seed, parallelism: int = 1,
            features: Sequence[str] = FEATURES):
    """Class-balanced linear SVMs on random Fourier features, one per class, calibrated by a logistic layer.

    Each fit keeps its own copy of the widened rows, so ``parallelism`` fits side by side need as many copies.
    """
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}")
                                                                     for c in features]).first()
    stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in features}
    rff = fourier_features(train, stats, dims, seed=seed, features=features)
    cols = [f"_rff{j}" for j in range(dims)]
    svc = LinearSVC(maxIter=100, regParam=0.01, weightCol="weight")
    ovr = OneVsRest(classifier=svc, featuresCol="features", labelCol="label_idx", weightCol="weight",
                    parallelism=parallelism)
    margins = _fitted([VectorAssembler(inputCols=cols, outputCol="features"), ovr], rff)
    scored = margins.transform(rff).select("label_idx", "weight", F.col("rawPrediction").alias("margins"))
    calib = LogisticRegression(featuresCol="margins", labelCol="label_idx", family="multinomial", maxIter=100,
                               weightCol="weight").fit(scored)
    return {"stats": stats, "dims": dims, "seed": seed, "margins": margins, "calibration": calib,
            "features": list(features)}


def predict_svm(model: dict, df: DataFrame) -> DataFrame:
    rff = fourier_features(df, model["stats"], model["dims"], seed=model["seed"], features=model["features"])
    m = model["margins"].transform(rff).withColumnRenamed("rawPrediction", "margins").drop(
        "probability", "prediction")
    p = model["calibration"].transform(m).select("uid", "label", vector_to_array("probability").alias("probs"))
    return decode(p, labels_of(model["margins"]), "probability")


# --------------------------------------------------------------- nearest neighbours

def standardise(train: DataFrame, others: Sequence[DataFrame], features: Sequence[str]):
    """Scale features by the training mean and population deviation (NULL read as 0 beforehand)."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    z = {c: (F.col(c) - row[f"m_{c}"]) / (row[f"s_{c}"] or 1.0) for c in features}
    return [df.withColumns(z) for df in (train, *others)]


def knn_classify(train: DataFrame, test: DataFrame, k: int = 7, features: Sequence[str] = FEATURES) -> DataFrame:
    """Vote of the k nearest standardised training rows; the most frequent label wins, ties alphabetical."""
    tr, te = standardise(train, [test], features)
    nb = nearest_neighbours(tr, te, k, features)
    votes = nb.groupBy("uid", "t_label").agg(F.count(F.lit(1)).alias("votes"))
    wv = Window.partitionBy("uid").orderBy(F.desc("votes"), "t_label")
    return (votes.withColumn("_r", F.row_number().over(wv)).where("_r = 1")
            .select("uid", F.col("t_label").alias("predicted_fault"), F.col("votes").cast("int").alias("votes")))


# --------------------------------------------------------------- metrics

def macro_f1(pred: DataFrame, truth: str = "label", predicted: str = "predicted_fault") -> dict:
    """Accuracy, macro and weighted F1 from confusion counts (a small table)."""
    rows = pred.groupBy(truth, predicted).agg(F.count(F.lit(1)).alias("n")).collect()
    classes = sorted({r[truth] for r in rows} | {r[predicted] for r in rows if r[predicted] is not None})
    tp = {c: 0 for c in classes}
    t_count = {c: 0 for c in classes}
    p_count = {c: 0 for c in classes}
    total = 0
    for r in rows:
        t, p, n = r[truth], r[predicted], r["n"]
        total += n
        t_count[t] = t_count.get(t, 0) + n
        if p is not None:
            p_count[p] = p_count.get(p, 0) + n
        if t == p:
            tp[t] += n
    f1s, weighted = [], 0.0
    for c in classes:
        prec = tp[c] / p_count[c] if p_count[c] else 0.0
        rec = tp[c] / t_count[c] if t_count[c] else 0.0
        f = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        f1s.append(f)
        weighted += f * t_count[c]
    return {"accuracy": sum(tp.values()) / total if total else 0.0,
            "f1_macro": sum(f1s) / len(f1s) if f1s else 0.0,
            "f1_weighted": weighted / total if total else 0.0}
