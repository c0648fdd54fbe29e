"""Streaming jobs over a store folder, run to completion of the files present (restartable)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import reconcile as R
from plantpulse.plans.readings import output_folder, readings
from plantpulse.streaming import jobs


def stream_ingest_sensor_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return jobs.ingest_sensor_log(spark, base, out or output_folder(spark, "stream_ingest_sensor_log", base))


def stream_score_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return jobs.score_readings(spark, base, out or output_folder(spark, "stream_score_readings", base))


def stream_latest_health(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return jobs.latest_health(spark, base, out or output_folder(spark, "stream_latest_health", base))


def stream_alerts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return jobs.daily_alerts(spark, base, out or output_folder(spark, "stream_alerts", base))


def stream_daily_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return jobs.daily_readings(spark, base, out or output_folder(spark, "stream_daily_readings", base))


def reconcile_readings_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply corrections that came after a reading was accepted to the table that the stream has built.

    The repaired readings and the withdrawn ones, with their violations, are written as new
    tables, so a failed run leaves the stream's own table as it was. Returns how health changes.
    """
    out = out or output_folder(spark, "reconcile_readings_run", base)
    stored = jobs.ingest_sensor_log(spark, base, os.path.join(out, "stream"))
    changes = os.path.join(out, "changes")
    R.late_changes(stored, readings(spark, base, *jobs.INGEST_COLUMNS)).write.mode("overwrite").parquet(changes)
    found = spark.read.parquet(changes)
    R.repaired(stored, found).write.mode("overwrite").parquet(os.path.join(out, "readings"))
    (found.where("change = 'withdrawn'").select("uid", "new.*", "violations")
     .write.mode("overwrite").parquet(os.path.join(out, "quarantine")))
    return R.health_changes(found)
