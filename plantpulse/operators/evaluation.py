"""Evaluating fault and anomaly predictions: reports, confusion counts, ROC and precision-recall.

Curves are built from counts per distinct score (stored anomaly scores have four
decimals, so there are at most about ten thousand points); each point's trapezoid or
precision step is computed from its own and cumulative counts, without a lag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions import columns as C


def prediction_pairs(scores: DataFrame, readings: DataFrame, require: str = "fault_type") -> DataFrame:
    """Stored scores joined to the reading taken for their inspection (smallest uid if several).

    ``readings`` is the reading log reduced to one row per uid.
    """
    s = scores.where(F.col("inspection_id").isNotNull())
    if require == "fault_type":
        s = s.where(F.col("fault_type").isNotNull() & (F.col("fault_type") != ""))
    else:
        s = s.where(F.col(require).isNotNull())
    per_insp = (readings.where(F.col("inspection_id").isNotNull())
                .groupBy("inspection_id").agg(F.min_by(F.struct("uid", C.fault_label().alias("true_class"),
                                                                "machine_failure"), F.col("uid")).alias("_r")))
    return s.join(per_insp, "inspection_id").select(
        "score_id", F.col("_r.uid").alias("uid"), F.col("_r.true_class").alias("true_class"),
        F.col("fault_type").alias("predicted_class"), F.col("_r.machine_failure").alias("machine_failure"),
        "anomaly_score")


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    g = pairs.groupBy("true_class", "predicted_class").agg(F.count(F.lit(1)).alias("n"))
    per_true = Window.partitionBy("true_class")
    return (g.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(per_true))
            .orderBy("true_class", "predicted_class"))


def classification_report(pairs: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    t = pairs.groupBy(F.col("true_class").alias("class")).agg(F.count(F.lit(1)).alias("support"))
    p = pairs.groupBy(F.col("predicted_class").alias("class")).agg(F.count(F.lit(1)).alias("_pred"))
    tp = (pairs.where(F.col("true_class") == F.col("predicted_class"))
          .groupBy(F.col("true_class").alias("class")).agg(F.count(F.lit(1)).alias("_tp")))
    per = (t.join(p, "class", "full").join(tp, "class", "left")
           .select("class", F.coalesce("support", F.lit(0)).alias("support"), F.coalesce("_pred", F.lit(0)).alias("_pred"),
                   F.coalesce("_tp", F.lit(0)).alias("_tp")))
    prec = F.when(F.col("_pred") > 0, F.col("_tp") / F.col("_pred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("_tp") / F.col("support")).otherwise(0.0)
    per = per.withColumns({"precision": prec, "recall": rec})
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(0.0))
    rows = per.select("class", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))
    total = per.agg(F.sum("support").alias("n"), F.sum("_tp").alias("tp"),
                    F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                    F.sum(F.col("precision") * F.col("support")).alias("wp"),
                    F.sum(F.col("recall") * F.col("support")).alias("wr"),
                    F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.col("tp") / F.col("n")
    extra = total.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), (F.col("wp") / F.col("n")).alias("precision"),
                 (F.col("wr") / F.col("n")).alias("recall"), (F.col("wf") / F.col("n")).alias("f1"),
                 F.col("n").alias("support")))).alias("_e")).select("_e.*")
    return rows.unionByName(extra.select("class", "precision", "recall", "f1", F.col("support").cast("long")))


def roc_curve(pairs: DataFrame) -> DataFrame:
    """ROC points (threshold descending, from (0, 0)) with the trapezoid AUC on every row."""
    return _curve(pairs, "roc")


def precision_recall_curve(pairs: DataFrame) -> DataFrame:
    return _curve(pairs, "pr")


def _curve(pairs: DataFrame, kind: str) -> DataFrame:
    d = pairs.select((1 - F.col("anomaly_score")).alias("score"),
                     F.when(F.col("machine_failure") == 1, 1).otherwise(0).alias("pos"))
    per = d.groupBy("score").agg(F.sum("pos").alias("tp_here"), F.count(F.lit(1)).alias("n_here"))
    per = per.withColumn("fp_here", F.col("n_here") - F.col("tp_here"))
    # One row per distinct score; cumulative counts from the highest score down.
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy(F.lit(0))
    cum = per.select("score", "tp_here", "fp_here", F.sum("tp_here").over(w).alias("tp"),
                     F.sum("fp_here").over(w).alias("fp"), F.sum("tp_here").over(every).alias("P"),
                     F.sum("fp_here").over(every).alias("N"))
    defined = (F.col("P") > 0) & (F.col("N") > 0)
    if kind == "roc":
        fpr, tpr = F.col("fp") / F.col("N"), F.col("tp") / F.col("P")
        trap = (F.col("fp_here") / F.col("N")) * (2 * F.col("tp") - F.col("tp_here")) / (2 * F.col("P"))
        pts = cum.select(F.col("score").alias("threshold"), F.when(defined, fpr).alias("fpr"),
                         F.when(defined, tpr).alias("tpr"), F.when(defined, trap).alias("_t"))
        origin = F.when(defined, F.lit(0.0))  # no curve, and no area, while a class is absent
        first = per.agg(F.sum("tp_here").alias("P"), F.sum("fp_here").alias("N")).select(
            F.lit(float("inf")).alias("threshold"), origin.alias("fpr"), origin.alias("tpr"), origin.alias("_t"))
        allp = pts.unionByName(first)
        return (allp.withColumn("auc", F.sum("_t").over(Window.partitionBy(F.lit(0))))
                .select("threshold", "fpr", "tpr", "auc").orderBy(F.desc("threshold")))
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    rec = F.col("tp") / F.col("P")
    step = (F.col("tp_here") / F.col("P")) * prec
    pts = cum.select(F.col("score").alias("threshold"), F.when(defined, prec).alias("precision"),
                     F.when(defined, rec).alias("recall"), F.when(defined, step).alias("_s"))
    return (pts.withColumn("average_precision", F.sum("_s").over(Window.partitionBy(F.lit(0))))
            .select("threshold", "precision", "recall", "average_precision").orderBy(F.desc("threshold")))
