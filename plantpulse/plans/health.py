"""Anomaly model, health scoring run and the whole batch run over the reading log."""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.config import PROCESS_SENSORS
from plantpulse.operators import anomaly, cleaning, health, ml, outlook, windows
from plantpulse.operators import store as ST
from plantpulse.plans.ml import fit_fault_forest
from plantpulse.plans.readings import output_folder, readings
from plantpulse.sources.tables import Store


def _forest(spark: SparkSession, frame: DataFrame, out: str) -> DataFrame:
    forest = anomaly.fit_isolation_forest(frame, PROCESS_SENSORS)
    path = os.path.join(out, "isolation_forest")
    forest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def anomaly_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit (and save) the isolation forest on complete readings and score every reading."""
    out = out or output_folder(spark, "anomaly_scores", base)
    r = readings(spark, base, "uid", *PROCESS_SENSORS)
    return anomaly.score(r, _forest(spark, r, out), PROCESS_SENSORS).select("uid", "anomaly_score")


def contamination_sweep(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or output_folder(spark, "contamination_sweep", base)
    r = readings(spark, base, "uid", "machine_failure", *PROCESS_SENSORS)
    return anomaly.contamination_sweep(anomaly.score(r, _forest(spark, r, out), PROCESS_SENSORS))


def score_health(spark: SparkSession, frame: DataFrame, out: str) -> DataFrame:
    """Anomaly, component and health scores, status and action for readings (vibration proxies when absent)."""
    d = cleaning.proxy_vibration(frame)
    d = anomaly.score(d, _forest(spark, d, out), PROCESS_SENSORS)
    d = health.combine_health(health.component_scores(d))
    d = d.withColumn("health_status", health.C.health_status("health_score"))
    return d.withColumn("recommendation", health.recommend_action())


def health_scoring_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or output_folder(spark, "health_scoring_run", base)
    r = readings(spark, base, "uid", "asset_id", "recorded_at", *PROCESS_SENSORS)
    return score_health(spark, r, out).select(
        "uid", "asset_id", "rms", "kurtosis", "crest_factor", "anomaly_score", "rms_score", "kurtosis_score",
        "crest_score", "health_score", "health_status", "recommendation")


def batch_health_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest, clean, rolling features, health scoring, fault classification and the store load, in one run.

    Stage outputs are written under ``out`` so that later stages read a cut lineage.
    """
    out = out or output_folder(spark, "batch_health_run", base)
    s = Store(spark, base)
    latest = cleaning.check_ranges(cleaning.latest_delivery(s.sensor_log)).withColumnRenamed("ok", "valid")
    latest.write.mode("overwrite").parquet(os.path.join(out, "ingested"))
    ingested = spark.read.parquet(os.path.join(out, "ingested"))
    fills = cleaning.fit_impute(ingested, PROCESS_SENSORS)
    filled = cleaning.apply_impute(ingested, fills)
    rolled = windows.rolling_stats(filled.select("uid", "asset_id", "recorded_at", *PROCESS_SENSORS))
    rolled.write.mode("overwrite").parquet(os.path.join(out, "rolling_features"))
    scored = score_health(spark, filled, out).persist(StorageLevel.MEMORY_AND_DISK)
    frame = ml.class_weights(ml.stratified_split(ml.model_frame(filled))).persist(StorageLevel.MEMORY_AND_DISK)
    model = ml.fit_forest(frame.where(F.col("split") == "train"))
    model.write().overwrite().save(os.path.join(out, "fault_forest"))
    pred = ml.predict(model, frame).select("uid", "predicted_fault", "fault_confidence")
    result = (scored.join(pred, "uid", "left")
              .select("uid", "asset_id", "inspection_id", "recorded_at", "anomaly_score", "health_score",
                      "health_status", "recommendation", F.col("predicted_fault").alias("fault_type"),
                      "fault_confidence"))
    result.write.mode("overwrite").parquet(os.path.join(out, "scored"))
    result = spark.read.parquet(os.path.join(out, "scored"))
    ST.append_new(spark, ST.new_assets_for(result, s.assets), os.path.join(out, "store_assets_added"), ["asset_id"])
    ST.append_new(spark, ST.scores_for_load(result), os.path.join(out, "store_health_scores"), ["score_id"])
    return result


def save_models(spark: SparkSession, log: DataFrame, out: str) -> str:
    """Fit the fault forest and the anomaly forest on readings (one row per uid) and save both under ``out``."""
    fit_fault_forest(log, out)
    _forest(spark, log, out)
    return out


def score_with_models(spark: SparkSession, log: DataFrame, models: str) -> DataFrame:
    """Fault type and confidence, anomaly score, health, status and action of readings, by the models saved under ``models``.

    Nothing is fitted here. The anomaly score is rescaled over the readings given; all else
    depends on the reading alone.
    """
    faults = ml.classify(PipelineModel.load(os.path.join(models, "model")), log)
    forest = spark.read.parquet(os.path.join(models, "isolation_forest"))
    normal = anomaly.score(log.select("uid", *PROCESS_SENSORS), forest, PROCESS_SENSORS).select("uid", "anomaly_score")
    return (health.score_readings(log, faults).join(normal, "uid")
            .select("uid", "asset_id", "fault_type", "confidence", "anomaly_score", "health_score", "health_status", "recommendation",
                    "power_W", "temp_diff_K"))


def score_new_readings(spark: SparkSession, base: str, since: str = "2024-12-01", models: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Score the readings recorded from ``since`` (UTC) on with saved models.

    Without a folder of ``models``, they are first fitted on the earlier readings and saved.
    Readings outside the accepted limits are written with their violations and not scored.
    """
    out = out or output_folder(spark, "score_new_readings", base)
    log = readings(spark, base)
    new = F.col("recorded_at") >= F.lit(since).cast("timestamp")
    models = models or save_models(spark, log.where(~new), out)
    checked = cleaning.check_ranges(log.where(new))
    checked.where("not ok").select("uid", "asset_id", "recorded_at", "violations").write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    return score_with_models(spark, checked.where("ok").drop("ok", "violations"), models)


def asset_outlook_run(spark: SparkSession, base: str, start: dt.datetime = dt.datetime(2024, 12, 1, tzinfo=dt.UTC)) -> DataFrame:
    """Expected health and failure risk of every known asset in the 30 days from ``start``."""
    s = Store(spark, base)
    return outlook.asset_outlook(s.sensor_log, s.health_scores, start)
