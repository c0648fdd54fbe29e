"""Structured Streaming jobs: ingest, stateless scoring, current health per asset and daily alerts.

Each job reads a table folder as a file stream, keeps its progress in a checkpoint
and writes its sink so that replaying a micro-batch after a failure rewrites the
same output instead of adding to it (batch-id partitions or Spark's file sink log).
``run_available`` processes what is there and stops (``availableNow``), so a batch
scheduler can run a job repeatedly; a long-running deployment would use a
processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.config import PROCESS_SENSORS
from plantpulse.functions import columns as C
from plantpulse.operators.alerts import priority_of
from plantpulse.operators.store import read_written
from plantpulse.session import ensure_utc, ship_package
from plantpulse.sources.schemas import TABLES
from plantpulse.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one store table in ``folder``, be it one file or a folder of part files, with each row's file position."""
    ensure_utc(spark)
    ship_package(spark)
    reader = spark.readStream.schema(TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern may match a file or a folder; a plain path would have to be a folder.
    return reader.parquet(table_path(folder, table) + "*").withColumns({
        "_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})


def run_available(stream_writer) -> None:
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


INGEST_COLUMNS = ["uid", "asset_id", "recorded_at", "ingested_at", *PROCESS_SENSORS]


def ingest_sensor_log(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Accept the first valid delivery of each uid in stream order; quarantine invalid deliveries.

    The accepted table is the de-duplication state: a batch keeps its earliest valid
    delivery per uid (by file and row position) and drops uids accepted by earlier
    batches. Outputs go to ``batch_id=N`` folders, overwritten on replay.
    """
    accepted_root, quarantine_root = os.path.join(out, "accepted"), os.path.join(out, "quarantine")
    stream = table_stream(spark, folder, "sensor_log", max_files).select(*INGEST_COLUMNS, "_file", "_row")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("violations", C.limit_violations())
        valid = checked.where(F.size("violations") == 0)
        first = (valid.groupBy("uid").agg(F.min_by(F.struct(*INGEST_COLUMNS), F.struct("_file", "_row")).alias("r"))
                 .select("r.*"))
        earlier = read_written(spark, accepted_root)
        if earlier is not None:
            first = first.join(earlier.where(F.col("batch_id") < batch_id).select("uid"), "uid", "left_anti")
        first.write.mode("overwrite").parquet(_batch_path(accepted_root, batch_id))
        (checked.where(F.size("violations") > 0).drop("_file", "_row")
         .write.mode("overwrite").parquet(_batch_path(quarantine_root, batch_id)))

    run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out, "checkpoint")))
    return spark.read.parquet(accepted_root).select(*INGEST_COLUMNS)


def score_readings(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Validate and score each delivery as it arrives (stateless); the file sink is exactly-once."""
    stream = table_stream(spark, folder, "sensor_log", max_files)
    h = C.fixed_scale_health()
    scored = (stream.where(C.all_valid())
              .select("uid", "asset_id", "ingested_at", F.round(h, 2).alias("health_score"),
                      C.health_status(h).alias("health_status")))
    sink = os.path.join(out, "scores")
    run_available(scored.writeStream.format("parquet").option("path", sink)
                  .option("checkpointLocation", os.path.join(out, "checkpoint")).outputMode("append"))
    return spark.read.parquet(sink)


def latest_health(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Current score per asset: greatest score_date, then greatest score_id, over everything seen.

    The streaming aggregate keeps one state entry per asset, so a late score never
    replaces a newer one; each batch rewrites the current table.
    """
    stream = table_stream(spark, folder, "health_scores", max_files)
    current = stream.groupBy("asset_id").agg(
        F.max_by(F.struct("score_id", "score_date", "health_score", "health_status"),
                 F.struct("score_date", "score_id")).alias("s")).select("asset_id", "s.*")
    target = os.path.join(out, "current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_available(current.writeStream.outputMode("complete").foreachBatch(handle)
                  .option("checkpointLocation", os.path.join(out, "checkpoint")))
    return spark.read.parquet(target)


def daily_alerts(spark: SparkSession, folder: str, out: str, max_files: int | None = None,
                 lateness: str = "1 day") -> DataFrame:
    """At most one alert per asset and calendar day from Critical or Degraded scores.

    The (asset, day) key is de-duplicated within a one-day watermark; rows older
    than the watermark are dropped as late. Alerts go to ``batch_id=N`` outbox folders.
    """
    stream = table_stream(spark, folder, "health_scores", max_files)
    due = (stream.where(F.col("health_status").isin("Critical", "Degraded"))
           .withWatermark("score_date", lateness)
           .withColumn("alert_date", F.to_date("score_date"))
           .dropDuplicatesWithinWatermark(["asset_id", "alert_date"])
           .select("asset_id", "alert_date", "score_id", priority_of("health_status").alias("priority")))
    outbox = os.path.join(out, "outbox")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(outbox, batch_id))

    run_available(due.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out, "checkpoint")))
    sent = read_written(spark, outbox)
    if sent is None:
        return spark.createDataFrame([], "asset_id string, alert_date date, score_id bigint, priority string")
    return sent.select("asset_id", "alert_date", "score_id", "priority")


def daily_readings(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Summary per machine and day, kept up to date from the stream; each reading counts once, by its latest delivery.

    The stream's state keeps, per reading, the latest delivery and every (machine, day) that
    its deliveries have named. A batch writes the changed readings into the days they touch,
    also those they have left, and recomputes only these days. Replaying a batch rewrites
    the same folders.

    A stream's own plans are not adaptive and would write a file per task and day. So a batch
    is written as it comes and then sorted into days by the caller's session, in few files a day.
    """
    cell = F.struct("asset_id", F.to_date("recorded_at").alias("day"))
    columns = ["asset_id", "recorded_at", *PROCESS_SENSORS, "machine_failure"]
    current = table_stream(spark, folder, "sensor_log", max_files).groupBy("uid").agg(
        F.max(F.struct("ingested_at", *columns)).alias("r"), F.collect_set(cell).alias("cells"))
    arrived, changed_root, summary_root = (os.path.join(out, name) for name in ("arrived", "changed", "summary"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select("uid", "r", F.explode("cells").alias("cell"))
                .select("uid", "cell.*", F.struct("r.asset_id", F.to_date("r.recorded_at").alias("day")).eqNullSafe(F.col("cell")).alias("here"),
                        *[f"r.{c}" for c in (*PROCESS_SENSORS, "machine_failure")]))
        rows.write.mode("overwrite").parquet(arrived)
        written = spark.read.parquet(arrived)
        days = [r["day"] for r in written.select("day").distinct().collect()]
        written.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(_batch_path(changed_root, batch_id))
        if not days:
            return
        touched = spark.read.parquet(changed_root).where((F.col("batch_id") <= batch_id) & F.col("day").isin(days))
        newest = touched.groupBy("day", "asset_id", "uid").agg(
            F.max_by(F.struct("here", *PROCESS_SENSORS, "machine_failure"), "batch_id").alias("r")).select("day", "asset_id", "r.*")
        (summarise_day(newest).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(summary_root))

    run_available(current.writeStream.outputMode("update").foreachBatch(handle)
                  .option("checkpointLocation", os.path.join(out, "checkpoint")))
    summary = read_written(spark, summary_root)
    if summary is None:
        measures = ", ".join(f"avg_{c} double, max_{c} double" for c in PROCESS_SENSORS)
        return spark.createDataFrame([], f"asset_id string, day date, readings long, rejected long, failures long, {measures}")
    return summary.where("readings > 0").select("asset_id", "day", *[c for c in summary.columns if c not in ("asset_id", "day")])


def summarise_day(rows: DataFrame) -> DataFrame:
    """Counts and sensor figures per machine and day of the rows that are ``here``; days that all readings have left count 0."""
    valid = F.col("here") & C.all_valid()
    figures = [f(F.when(valid, F.col(c))).alias(f"{name}_{c}") for c in PROCESS_SENSORS for name, f in (("avg", F.avg), ("max", F.max))]
    return rows.groupBy("asset_id", "day").agg(
        F.count_if("here").alias("readings"), F.count_if(F.col("here") & ~C.all_valid()).alias("rejected"),
        F.count_if(F.col("here") & (F.col("machine_failure") == 1)).alias("failures"), *figures)
