"""Bearing-fault classification of vibration captures from the features of their segments."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators import evaluation, ml
from plantpulse.operators.signal import SEGMENT_FEATURES

FEATURES = SEGMENT_FEATURES.fieldNames()


def split_captures(segments: DataFrame) -> DataFrame:
    """One row per capture: its label and ``split``, a fifth of each label 'test', the others 'train', unlabelled ones 'new'."""
    captures = segments.groupBy("signal_id").agg(F.first("label").alias("fault_label"))
    known = captures.where(F.col("fault_label").isNotNull()).select(F.col("signal_id").alias("uid"), "fault_label")
    split = ml.stratified_split(known, "fault_label").select(F.col("uid").alias("signal_id"), "split")
    return captures.join(split, "signal_id", "left").withColumn("split", F.coalesce("split", F.lit("new")))


def diagnose_captures(segments: DataFrame, model_path: str, report_path: str) -> DataFrame:
    """Fit a class-balanced forest on the segments of training captures and diagnose every capture.

    A capture gets the label with the highest mean probability over its segments. All segments
    of a capture are on one side of the split, so the report measures unseen captures. Without
    any labelled capture there is no model, and the diagnosis is NULL.
    """
    captures = split_captures(segments).persist()
    clean = segments.select("signal_id", "label", *[F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).alias(c) for c in FEATURES])
    train = clean.join(captures.where("split = 'train'").select("signal_id"), "signal_id", "left_semi")
    if train.isEmpty():
        none = F.lit(None)
        return captures.select("signal_id", "fault_label", "split", none.cast("string").alias("predicted_label"),
                               none.cast("double").alias("confidence"))
    model = ml.fit_forest(ml.sized(ml.class_weights(train)), features=FEATURES)
    model.write().overwrite().save(model_path)
    labels = ml.labels_of(model)
    scored = model.transform(clean.withColumn("label", F.lit(labels[0]))).select("signal_id", vector_to_array("probability").alias("p"))
    mean = scored.groupBy("signal_id").agg(F.array(*[F.avg(F.col("p")[i]) for i in range(len(labels))]).alias("probs"))
    found = captures.join(ml.decode(mean, labels, "confidence"), "signal_id").select(
        "signal_id", "fault_label", "split", F.col("predicted_fault").alias("predicted_label"), "confidence")
    tested = found.where("split = 'test'").select(F.col("fault_label").alias("true_class"), F.col("predicted_label").alias("predicted_class"))
    evaluation.classification_report(tested).write.mode("overwrite").parquet(report_path)
    return found
