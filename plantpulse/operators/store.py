"""Loading into the maintenance store: idempotent inserts, quarantines, bulk score loads and exports.

Parquet tables have no keys, so "insert if absent" is an anti-join on the natural
key before an append; running a load twice therefore adds nothing. One writer per
table is assumed.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.functions import columns as C


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows whose key is not yet in the table at ``path``; returns the rows added."""
    existing = read_written(spark, path)
    new = rows if existing is None else rows.join(existing.select(*key), key, "left_anti")
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    new.write.mode("append").parquet(path)
    return new


def register_assets(assets: DataFrame, inspections: DataFrame) -> DataFrame:
    """The asset register, with all its columns, after inserting every asset id named by inspections and not yet registered."""
    cand = (inspections.select("asset_id").where(F.col("asset_id").isNotNull()).distinct()
            .join(assets.select("asset_id"), "asset_id", "left_anti"))
    new = cand.select("asset_id", F.col("asset_id").alias("asset_name"))
    return assets.unionByName(new, allowMissingColumns=True)


def classify_facts(batch: DataFrame, assets: DataFrame, key: str = "inspection_id") -> DataFrame:
    """Mark each incoming row accepted when its asset is registered (exact match); default the method."""
    known = assets.select("asset_id").distinct().withColumn("_known", F.lit(True))
    return (batch.join(known, "asset_id", "left")
            .withColumn("accepted", F.coalesce("_known", F.lit(False))).drop("_known")
            .withColumn("method", F.coalesce(F.col("method"), F.lit("vibration"))))


def append_facts(spark: SparkSession, batch: DataFrame, assets: DataFrame, store_path: str, quarantine_path: str,
                 key: str = "inspection_id") -> DataFrame:
    """Append accepted rows to the store and rejected ones, with a reason, to a quarantine (idempotent)."""
    marked = classify_facts(batch, assets, key).persist(StorageLevel.MEMORY_AND_DISK)
    append_new(spark, marked.where("accepted").drop("accepted"), store_path, [key])
    append_new(spark, marked.where("NOT accepted").drop("accepted").withColumn("reason", F.lit("unknown asset")),
               quarantine_path, [key])
    return marked


def new_assets_for(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Assets named by readings but not registered, as 'Asset <id>' of type 'Unknown'."""
    return (readings.select("asset_id").where(F.col("asset_id").isNotNull()).distinct()
            .join(assets.select("asset_id"), "asset_id", "left_anti")
            .select("asset_id", F.concat(F.lit("Asset "), F.col("asset_id")).alias("asset_name"),
                    F.lit("Unknown").alias("asset_type")))


def scores_for_load(scored: DataFrame) -> DataFrame:
    """One store score per scored reading; missing scores load as 0 with status 'Unknown'.

    The store numbers its own scores from 0 up, so loaded ones take the negative
    numbers that follow from the reading's uid.
    """
    return scored.select(
        (-1 - F.col("uid")).alias("score_id"), "asset_id", F.col("inspection_id"),
        F.col("recorded_at").alias("score_date"),
        F.coalesce("health_score", F.lit(0.0)).alias("health_score"),
        F.when(F.col("health_score").isNull(), "Unknown").otherwise(F.col("health_status")).alias("health_status"),
        F.col("anomaly_score"), F.col("fault_type"), F.col("fault_confidence"))


def export_datasets(datasets: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each dataset as a CSV folder with a header (replacing the previous export) and a manifest."""
    spark = next(iter(datasets.values())).sparkSession
    rows = []
    for name, df in datasets.items():
        flat = df.select(*[F.to_json(F.col(c)).alias(c) if str(t).startswith(("array", "map", "struct")) else F.col(c)
                           for c, t in df.dtypes])
        kept = flat.persist(StorageLevel.MEMORY_AND_DISK)
        kept.write.mode("overwrite").option("header", True).csv(os.path.join(folder, name))
        rows.append((name, kept.count()))
        kept.unpersist()
    manifest = spark.createDataFrame(rows, "dataset string, rows bigint")
    manifest.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(folder, "_manifest"))
    return manifest


def rig_file_ids(files: DataFrame) -> DataFrame:
    """``file_id``: the 0-based position of each rig file by path in its run."""
    return files.select("test_run", "file_path").withColumn(
        "file_id", (F.row_number().over(Window.partitionBy("test_run").orderBy("file_path")) - 1).cast("int"))


def read_vibration_files(files: DataFrame) -> DataFrame:
    """Long table (file, channel, sample index, value) from headerless tab-separated rig files.

    The line index comes from the position in the file; a trailing newline and CR
    line ends add nothing. ``file_id`` is the file's 0-based position by path in its run.
    """
    ids = rig_file_ids(files)
    lines = files.select("file_path", "test_run", F.posexplode(F.split("content", "\n")).alias("sample_idx", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", "\r$", "")).where(F.length("line") > 0)
    cells = lines.select("file_path", "test_run", "sample_idx", F.posexplode(F.split("line", "\t")).alias("c", "field"))
    return (cells.join(ids, ["test_run", "file_path"])
            .select("file_path", "test_run", "file_id", F.col("sample_idx").cast("int").alias("sample_idx"),
                    (F.col("c") + 1).cast("int").alias("channel"), F.col("field").cast("double").alias("value")))


def fixed_scale_scores(readings: DataFrame) -> DataFrame:
    """Fixed-scale health and status for each reading (NULL health when an input is missing)."""
    h = C.fixed_scale_health()
    return readings.withColumns({"health_score": F.round(h, 2), "health_status": C.health_status(h)})
