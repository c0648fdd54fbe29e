"""Jobs over the raw reading log: ingest, cleaning, projections, window features and scoring.

Every job starts from the log reduced to the latest delivery of each reading
unless it is about the raw deliveries themselves (duplicates, NULL profile,
range checks of every row).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from plantpulse.config import PROCESS_SENSORS, SENSOR_DOUBLES
from plantpulse.operators import cleaning, health, windows
from plantpulse.session import checkpoint_root
from plantpulse.sources.tables import Store

RAW_COLUMNS = ["uid", "asset_id", "recorded_at", "ingested_at", *SENSOR_DOUBLES, "machine_failure"]


def output_folder(spark: SparkSession, job: str, base: str) -> str:
    """A stable output folder per job and input store under the shared checkpoint root; reruns overwrite it."""
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:10]
    return os.path.join(checkpoint_root(spark), "plantpulse-out", job, tag)


def readings(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The reading log with one row per uid, the latest delivery; only ``columns`` are read if some are named."""
    log = Store(spark, base).sensor_log
    if not columns:
        return cleaning.latest_delivery(log)
    return cleaning.latest_delivery(log.select(*dict.fromkeys(["uid", "ingested_at", *columns]))).select(*columns)


def ingest_sensor_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the log with its declared schema, keep the latest delivery per uid, check limits,
    write accepted readings and a quarantine (overwriting a previous run) and return both."""
    out = out or output_folder(spark, "ingest_sensor_log", base)
    checked = cleaning.check_ranges(readings(spark, base, *RAW_COLUMNS, "inspection_id"))
    checked = checked.withColumnRenamed("ok", "valid")
    checked.where("valid").write.mode("overwrite").parquet(os.path.join(out, "readings"))
    checked.where("NOT valid").write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    cols = ["uid", "asset_id", "recorded_at", "ingested_at", *PROCESS_SENSORS, "machine_failure", "valid",
            "violations"]
    return (spark.read.parquet(os.path.join(out, "readings")).select(*cols)
            .unionByName(spark.read.parquet(os.path.join(out, "quarantine")).select(*cols)))


def clean_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or output_folder(spark, "clean_readings", base)
    log = Store(spark, base).sensor_log.select(*RAW_COLUMNS, "TWF", "HDF", "PWF", "OSF", "RNF")
    return cleaning.clean_readings(log, os.path.join(out, "fitted_stats"), os.path.join(out, "cleaned"))


def drop_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.drop_duplicates(Store(spark, base).sensor_log.select(*RAW_COLUMNS))


def impute_missing(spark: SparkSession, base: str, strategy: str = "median") -> DataFrame:
    log = Store(spark, base).sensor_log.select("uid", "ingested_at", *SENSOR_DOUBLES)
    return cleaning.impute_missing(log, SENSOR_DOUBLES, strategy)


def forward_fill(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base, "uid", "asset_id", "recorded_at", *SENSOR_DOUBLES)
    return windows.forward_fill(r, SENSOR_DOUBLES).select("uid", "asset_id", "recorded_at", *SENSOR_DOUBLES)


def flag_outliers_iqr(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base, "uid", *PROCESS_SENSORS)
    return cleaning.flag_outliers_iqr(r, PROCESS_SENSORS, 3.0).select("uid", "is_outlier")


def scale_minmax(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or output_folder(spark, "scale_minmax", base)
    r = readings(spark, base, "uid", *PROCESS_SENSORS)
    stats = cleaning.fit_minmax(r)
    cleaning.save_stats(spark, stats, os.path.join(out, "minmax_stats"))
    return cleaning.apply_minmax(r, stats)


def scale_standard(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or output_folder(spark, "scale_standard", base)
    r = readings(spark, base, "uid", *PROCESS_SENSORS)
    stats = cleaning.fit_standard(r)
    cleaning.save_stats(spark, stats, os.path.join(out, "standard_stats"))
    return cleaning.apply_standard(r, stats)


def derive_tabular_features(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.derive_tabular_features(readings(spark, base)).select(
        "uid", "power_W", "temp_diff_K", "fault_type", "label_binary")


def proxy_vibration(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base, "uid", "rotational_speed_rpm", "torque_Nm")
    return cleaning.proxy_vibration(r).select("uid", "rms", "kurtosis", "crest_factor")


def validate_table(spark: SparkSession, base: str, fail: bool = True) -> DataFrame:
    s = Store(spark, base)
    report = (cleaning.validate_table("sensor_log", s.sensor_log,
                                      ["uid", "asset_id", "recorded_at", *PROCESS_SENSORS])
              .unionByName(cleaning.validate_table("inspections", s.inspections,
                                                   ["inspection_id", "asset_id", "inspect_date"]))
              .unionByName(cleaning.validate_table("health_scores", s.health_scores,
                                                   ["score_id", "asset_id", "score_date", "health_score",
                                                    "health_status"])))
    if fail:
        cleaning.require_valid(report)
    return report


def check_ranges(spark: SparkSession, base: str) -> DataFrame:
    log = Store(spark, base).sensor_log.select("uid", "ingested_at", *PROCESS_SENSORS)
    return cleaning.check_ranges(log).select("uid", "ingested_at", "ok", "violations")


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.feature_matrix(readings(spark, base))


def cross_features(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.cross_features(readings(spark, base, "uid", *PROCESS_SENSORS))


def rolling_sensor_features(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base, "uid", "asset_id", "recorded_at", *PROCESS_SENSORS)
    out = windows.rolling_stats(r, PROCESS_SENSORS, 50)
    return out.select("uid", "asset_id", "recorded_at",
                      *[f"{c}_roll_{s}" for c in PROCESS_SENSORS for s in ("mean", "std", "max")])


def rolling_multi(spark: SparkSession, base: str) -> DataFrame:
    return windows.rolling_multi(readings(spark, base), "torque_Nm", (10, 50, 200))


def physical_features(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base, "uid", "asset_id", "recorded_at", *PROCESS_SENSORS)
    return windows.physical_features(r)


def rolling_zscore(spark: SparkSession, base: str) -> DataFrame:
    return windows.rolling_zscore(readings(spark, base), "torque_Nm", 50)


def moving_average(spark: SparkSession, base: str, width: int = 10) -> DataFrame:
    return windows.moving_average(Store(spark, base).health_scores, width)


def score_readings(spark: SparkSession, base: str) -> DataFrame:
    return health.score_readings(readings(spark, base))


def score_readings_simple(spark: SparkSession, base: str) -> DataFrame:
    return health.score_readings_simple(readings(spark, base))


def feature_health(spark: SparkSession, base: str) -> DataFrame:
    return health.feature_health(Store(spark, base).feature_records)

