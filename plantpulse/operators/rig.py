"""Degradation histories of run-to-failure tests, from the raw files of a test rig."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.signal import condition
from plantpulse.operators.store import rig_file_ids

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def channel_features(files: DataFrame) -> DataFrame:
    """Vibration features and condition per rig file and channel with at least one value.

    Samples are folded into moments where they are parsed, so only one small row per file
    and channel is shuffled. Fields that hold no number are left out.
    """
    lines = files.select("test_run", "file_path", F.explode(F.split("content", "\n")).alias("line"))
    cells = lines.select("test_run", "file_path", F.posexplode(F.split("line", "\t")).alias("column", "field"))
    values = cells.where(F.col("field").rlike(NUMBER)).select(
        "test_run", "file_path", (F.col("column") + 1).cast("int").alias("channel"), F.col("field").cast("double").alias("x"))
    x = F.col("x")
    found = values.groupBy("test_run", "file_path", "channel").agg(
        F.sqrt(F.avg(x * x)).alias("rms"), (F.kurtosis(x) + 3).alias("kurtosis"), F.skewness(x).alias("skewness"),
        F.max(F.abs(x)).alias("peak"), (F.max(x) - F.min(x)).alias("peak_to_peak"))
    found = found.withColumn("crest_factor", F.when(F.col("rms") > 0, F.col("peak") / F.col("rms")).otherwise(0.0))
    return found.join(rig_file_ids(files), ["test_run", "file_path"]).select(
        "file_path", "test_run", "file_id", "channel", "rms", "kurtosis", "skewness", "crest_factor", "peak_to_peak",
        condition().alias("condition"))


def with_growth(features: DataFrame) -> DataFrame:
    """Add ``rms_growth``: RMS against the channel's earliest file in the same run, NULL if that was silent."""
    start = features.groupBy("test_run", "channel").agg(F.min_by("rms", "file_id").alias("first_rms"))
    return features.join(start, ["test_run", "channel"]).withColumn(
        "rms_growth", F.when(F.col("first_rms") > 0, F.col("rms") / F.col("first_rms"))).select(
        *features.columns, "rms_growth")
