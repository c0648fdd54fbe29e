"""Fleet questions over the maintenance store: latest health, backlog, inspections and trends.

Every query is a plain function of DataFrames. Per-asset "latest" rows are found
with partial aggregates (``max``/``max_by`` per asset) and an equi-join on
(asset_id, score_date), never with a window over a whole asset, so an asset that
holds a large share of the scores does not land in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import days_between, safe_div
from plantpulse.operators import sequence as seq



def priority_order() -> F.Column:
    """Sort key: High, then Medium, then anything else (other spellings and NULL)."""
    return F.when(F.col("priority") == "High", 0).when(F.col("priority") == "Medium", 1).otherwise(2)


def status_order() -> F.Column:
    """Sort key: Critical, Degraded, Warning, Good, then other statuses."""
    return (F.when(F.col("health_status") == "Critical", 0).when(F.col("health_status") == "Degraded", 1)
            .when(F.col("health_status") == "Warning", 2).when(F.col("health_status") == "Good", 3)
            .otherwise(4))


def _ts(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp")


def scores_at_latest_date(scores: DataFrame) -> DataFrame:
    """Every score at its asset's greatest score_date (ties kept)."""
    latest = scores.groupBy("asset_id").agg(F.max("score_date").alias("score_date"))
    return scores.join(latest, on=["asset_id", "score_date"], how="inner")


def latest_score(scores: DataFrame, columns=None) -> DataFrame:
    """Exactly one score per asset: greatest score_date, then greatest score_id."""
    columns = columns or [c for c in scores.columns if c != "asset_id"]
    return seq.last_per_key(scores, ["asset_id"], ["score_date", "score_id"], columns)


def latest_health(assets: DataFrame, scores: DataFrame) -> DataFrame:
    """Registered assets with every score tied at their latest date, worst first."""
    s = scores_at_latest_date(scores.select("score_id", "asset_id", "score_date", "health_score",
                                            "health_status", "fault_type", "fault_confidence"))
    a = assets.select("asset_id", "asset_name", "asset_type", "location")
    return (s.join(a, "asset_id", "inner")
            .select("score_id", "asset_id", "asset_name", "asset_type", "location",
                    F.col("score_date").alias("last_checked"), "health_score", "health_status",
                    "fault_type", "fault_confidence")
            .orderBy(F.col("health_score").asc_nulls_last(), "score_id"))


def fleet_kpis(scores: DataFrame) -> DataFrame:
    """One-row health card over the scores at each asset's latest date."""
    s = scores_at_latest_date(scores.select("asset_id", "score_date", "health_score", "health_status"))
    st = F.col("health_status")
    good, warn = F.count_if(st == "Good"), F.count_if(st == "Warning")
    return s.agg(
        F.count_distinct("asset_id").alias("total_assets"),
        F.round(F.avg("health_score"), 1).alias("avg_health_score"),
        F.count_if(st == "Critical").alias("critical_count"),
        F.count_if(st == "Degraded").alias("degraded_count"),
        warn.alias("warning_count"),
        good.alias("good_count"),
        F.round(safe_div(100.0 * (good + warn), F.count(F.lit(1))), 1).alias("healthy_pct"),
    )


def status_share(scores: DataFrame) -> DataFrame:
    """Count and percent of latest scores per stored status, Critical first."""
    s = scores_at_latest_date(scores.select("asset_id", "score_date", "health_status"))
    g = s.groupBy("health_status").agg(F.count(F.lit(1)).alias("asset_count"))
    total = F.sum("asset_count").over(Window.partitionBy(F.lit(0)))
    return (g.withColumn("pct", F.round(100.0 * F.col("asset_count") / total, 1))
            .orderBy(status_order(), "health_status"))


def asset_history(assets: DataFrame, scores: DataFrame, asset_id: str) -> DataFrame:
    s = scores.where(F.col("asset_id") == asset_id)
    a = assets.where(F.col("asset_id") == asset_id).select("asset_id", "asset_name", "location")
    return (s.join(a, "asset_id", "left")
            .select("score_id", "score_date", "health_score", "health_status", "anomaly_score", "fault_type",
                    "asset_name", "location")
            .orderBy("score_date", "score_id"))


def latest_deliveries_for(sensor_log: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Latest delivery of each reading whose ``key`` value appears in ``wanted``.

    Only readings that can match are deduplicated, so a query about one asset does
    not shuffle the whole log.
    """
    from plantpulse.operators.cleaning import latest_delivery
    uids = sensor_log.join(wanted.select(key).distinct(), key, "left_semi").select("uid").distinct()
    return latest_delivery(sensor_log.join(uids, "uid", "left_semi"))


def asset_sensor_history(inspections: DataFrame, sensor_log: DataFrame, asset_id: str) -> DataFrame:
    insp = inspections.where(F.col("asset_id") == asset_id).select("inspection_id", "inspect_date", "method")
    readings = latest_deliveries_for(sensor_log.where(F.col("inspection_id").isNotNull()), insp, "inspection_id")
    return (insp.join(readings, "inspection_id", "inner")
            .select("inspection_id", "inspect_date", "method", "uid", "air_temp_K", "process_temp_K",
                    "rotational_speed_rpm", "torque_Nm", "tool_wear_min", "current_A", "vibration_velocity")
            .orderBy("inspect_date", "inspection_id", "uid"))


def asset_feature_history(inspections: DataFrame, features: DataFrame, asset_id: str) -> DataFrame:
    insp = inspections.where(F.col("asset_id") == asset_id).select("inspection_id", "inspect_date")
    return (insp.join(features, "inspection_id", "inner")
            .select("feature_id", "inspection_id", "inspect_date", "rms", "kurtosis", "crest_factor", "skewness",
                    "fft_peak_freq", "spectral_entropy", "band_energy_high")
            .orderBy("inspect_date", "feature_id"))


def health_drops(assets: DataFrame, scores: DataFrame, min_drop: float = 10.0,
                 chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Scores at least ``min_drop`` below the asset's previous score, largest fall first."""
    s = seq.number_rows(scores.select("score_id", "asset_id", "score_date", "health_score"),
                        ["asset_id"], ["score_date", "score_id"])
    s = seq.windowed(s, ["asset_id"], 1, 0,
                     lambda framed, ordered: {"prev_score": F.lag("health_score", 1).over(ordered)},
                     chunk_rows=chunk_rows)
    d = s.withColumn("delta", F.col("health_score") - F.col("prev_score")).where(F.col("delta") <= -min_drop)
    return (d.join(assets.select("asset_id", "asset_name"), "asset_id", "inner")
            .select("score_id", "asset_id", "asset_name", "score_date", "prev_score", "health_score",
                    F.round("delta", 1).alias("change"), "delta")
            .orderBy("delta", "score_id").drop("delta"))


def anomaly_buckets(scores: DataFrame) -> DataFrame:
    a = F.col("anomaly_score")
    bucket = (F.when(a >= 0.8, "0.8-1.0 (Normal)").when(a >= 0.6, "0.6-0.8 (Near-Normal)")
              .when(a >= 0.4, "0.4-0.6 (Borderline)").when(a >= 0.2, "0.2-0.4 (Anomalous)")
              .otherwise("0.0-0.2 (Highly Anomalous)"))
    return (scores.where(a.isNotNull()).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy("bucket"))


def fault_summary(scores: DataFrame) -> DataFrame:
    s = scores.where(F.col("fault_type").isNotNull() & (F.col("fault_type") != ""))
    g = s.groupBy("fault_type").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.round(F.avg("health_score"), 1).alias("avg_health_score"),
        F.round(F.avg("fault_confidence"), 3).alias("avg_confidence"))
    total = F.sum("occurrences").over(Window.partitionBy(F.lit(0)))
    return (g.withColumn("pct", F.round(100.0 * F.col("occurrences") / total, 2))
            .select("fault_type", "occurrences", "pct", "avg_health_score", "avg_confidence")
            .orderBy(F.desc("occurrences"), "fault_type"))


def critical_assets(assets: DataFrame, scores: DataFrame) -> DataFrame:
    """Assets whose one latest score is Critical or Degraded, worst first."""
    last = latest_score(scores.join(assets.select("asset_id"), "asset_id", "left_semi"),
                        ["score_id", "score_date", "health_score", "health_status", "fault_type"])
    return (last.where(F.col("health_status").isin("Critical", "Degraded"))
            .join(assets.select("asset_id", "asset_name"), "asset_id", "inner")
            .select("asset_id", "asset_name", "score_id", "score_date", "health_score", "health_status",
                    "fault_type")
            .orderBy("health_score", "asset_id"))


def _open(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("status") == "Open")


def open_recommendations(recs: DataFrame, assets: DataFrame, scores: DataFrame) -> DataFrame:
    r = _open(recs).join(assets.select("asset_id", "asset_name", "location"), "asset_id", "inner")
    s = scores.select("score_id", "health_score", "health_status")
    return (r.join(s, "score_id", "left")
            .select("rec_id", "asset_name", "location", "priority", "action", "rec_date", "due_date",
                    "health_score", "health_status")
            .orderBy(priority_order(), F.col("due_date").asc_nulls_last(), "rec_id"))


def top_recommendations(recs: DataFrame, assets: DataFrame, priority: str = "High", limit: int = 50) -> DataFrame:
    """The first ``limit`` open actions of one priority, NULL due dates first (a top-k report)."""
    r = (_open(recs).where(F.col("priority") == priority)
         .join(assets.select("asset_id", "asset_name", "location"), "asset_id", "inner"))
    top = r.orderBy(F.col("due_date").asc_nulls_first(), "rec_id").limit(limit)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("due_date").asc_nulls_first(), "rec_id")
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "rec_id", "asset_id", "asset_name", "location", "priority", "action", "due_date",
                    "rec_date")
            .orderBy("rank"))


def overdue_actions(recs: DataFrame, assets: DataFrame, as_of) -> DataFrame:
    asof = _ts(as_of)
    r = (_open(recs).where(F.col("due_date").isNotNull() & (F.col("due_date") < F.to_date(asof)))
         .join(assets.select("asset_id", "asset_name"), "asset_id", "inner"))
    return (r.select("rec_id", "asset_name", "priority", "action", "due_date",
                     days_between(asof, F.col("due_date")).alias("days_overdue"))
            .orderBy(F.desc("days_overdue"), "rec_id"))


def monthly_closures(recs: DataFrame) -> DataFrame:
    r = recs.where((F.col("status") == "Closed") & F.col("closed_date").isNotNull())
    days = (F.unix_micros("closed_date") - F.unix_micros("rec_date")) / 86_400_000_000.0
    return (r.groupBy(F.date_format("closed_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("closed"), F.round(F.avg(days), 1).alias("avg_days_to_close"))
            .orderBy("month"))


def recommendation_backlog(recs: DataFrame, assets: DataFrame, scores: DataFrame, as_of) -> DataFrame:
    asof = _ts(as_of)
    r = recs.join(assets.select("asset_id", "asset_name"), "asset_id", "inner")
    r = r.join(scores.select("score_id", "health_score"), "score_id", "left")
    late = (F.col("status") == "Open") & F.col("due_date").isNotNull() & (F.col("due_date") < F.to_date(asof))
    return (r.select("rec_id", "asset_id", "asset_name", "priority", "status", "due_date", "health_score",
                     F.when(late, days_between(asof, F.col("due_date"))).otherwise(F.lit(0)).cast("int")
                     .alias("days_overdue"))
            .orderBy("rec_id"))


def backlog_kpis(recs: DataFrame, as_of) -> DataFrame:
    asof = _ts(as_of)
    o = _open(recs)
    g = o.groupBy("priority").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("due_date").isNotNull() & (F.col("due_date") < F.to_date(asof))).alias("_late"))
    everything = Window.partitionBy(F.lit(0))
    return (g.select("priority", "n",
                     F.sum("n").over(everything).alias("total_open"),
                     F.coalesce(F.sum(F.when(F.col("priority") == "High", F.col("n"))).over(everything),
                                F.lit(0)).cast("long").alias("high_open"),
                     F.sum("_late").over(everything).alias("overdue"))
            .orderBy(F.col("priority").asc_nulls_first()))


def _month(c: str) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def monthly_inspections(inspections: DataFrame) -> DataFrame:
    return (inspections.groupBy(_month("inspect_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("inspections"), F.count_distinct("asset_id").alias("unique_assets"))
            .orderBy("month"))


def inspections_by_method(inspections: DataFrame) -> DataFrame:
    return (inspections.groupBy(_month("inspect_date").alias("month"), "method")
            .agg(F.count(F.lit(1)).alias("inspections"), F.count_distinct("asset_id").alias("unique_assets"))
            .orderBy("month", F.col("method").asc_nulls_first()))


def inspection_recency(assets: DataFrame, inspections: DataFrame, as_of) -> DataFrame:
    asof = _ts(as_of)
    last = inspections.groupBy("asset_id").agg(F.max("inspect_date").alias("last_inspection"))
    return (assets.select("asset_id", "asset_name", "location").join(last, "asset_id", "left")
            .withColumn("days_since", days_between(asof, F.col("last_inspection")))
            .orderBy(F.col("days_since").desc_nulls_first(), "asset_id"))


def inspector_activity(inspections: DataFrame) -> DataFrame:
    i = inspections.where(F.col("inspector").isNotNull() & (F.col("inspector") != ""))
    return (i.groupBy("inspector").agg(
        F.count(F.lit(1)).alias("inspections_done"), F.count_distinct("asset_id").alias("unique_assets"),
        F.min("inspect_date").alias("first_inspection"), F.max("inspect_date").alias("latest_inspection"))
        .orderBy(F.desc("inspections_done"), "inspector"))


def daily_health_trend(scores: DataFrame) -> DataFrame:
    return (scores.groupBy("asset_id", F.to_date("score_date").alias("day"))
            .agg(F.round(F.avg("health_score"), 2).alias("avg_score"), F.min("health_score").alias("min_score"),
                 F.max("health_score").alias("max_score"), F.count(F.lit(1)).alias("n"))
            .orderBy("asset_id", "day"))


def features_by_fault(scores: DataFrame, inspections: DataFrame, features: DataFrame) -> DataFrame:
    s = scores.where(F.col("inspection_id").isNotNull()).select("inspection_id", "fault_type")
    j = (s.join(inspections.select("inspection_id"), "inspection_id", "inner")
         .join(features.select("inspection_id", "rms", "kurtosis", "crest_factor", "spectral_entropy",
                               "fft_peak_freq"), "inspection_id", "inner"))
    return (j.groupBy("fault_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rms").alias("avg_rms"), F.avg("kurtosis").alias("avg_kurtosis"),
        F.avg("crest_factor").alias("avg_crest_factor"), F.avg("spectral_entropy").alias("avg_spectral_entropy"),
        F.avg("fft_peak_freq").alias("avg_fft_peak_freq"))
        .orderBy(F.col("fault_type").asc_nulls_first()))


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row (no Cartesian join)."""
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p, allowMissingColumns=True)
    return u.agg(*[F.max(c).alias(c) for c in u.columns])


def store_summary(assets: DataFrame, inspections: DataFrame, recs: DataFrame, scores: DataFrame) -> DataFrame:
    last = latest_score(scores.select("asset_id", "score_date", "score_id", "health_status"), ["health_status"])
    st = F.col("health_status")
    return one_row(
        assets.agg(F.count(F.lit(1)).alias("total_assets")),
        inspections.agg(F.count(F.lit(1)).alias("total_inspections")),
        recs.agg(F.count_if(F.col("status") == "Open").alias("open_recommendations")),
        last.agg(F.count_if(st == "Critical").alias("critical"), F.count_if(st == "Degraded").alias("degraded"),
                 F.count_if(st == "Warning").alias("warning"), F.count_if(st == "Good").alias("good")),
        scores.agg(F.avg("health_score").alias("avg_health")),
    ).select("total_assets", "total_inspections", "open_recommendations", "critical", "degraded", "warning",
             "good", "avg_health")


def asset_detail(assets: DataFrame, scores: DataFrame, inspections: DataFrame, recs: DataFrame) -> DataFrame:
    last = latest_score(scores.select("asset_id", "score_date", "score_id", "health_score", "health_status"),
                        ["health_score", "health_status", "score_date"])
    n_insp = inspections.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_inspections"))
    n_open = _open(recs).groupBy("asset_id").agg(F.count(F.lit(1)).alias("open_actions"))
    return (assets.select("asset_id", "asset_name", "asset_type")
            .join(last, "asset_id", "left").join(n_insp, "asset_id", "left").join(n_open, "asset_id", "left")
            .select("asset_id", "asset_name", "asset_type", F.col("health_score").alias("latest_score"),
                    F.col("health_status").alias("latest_status"), F.col("score_date").alias("latest_date"),
                    F.coalesce("n_inspections", F.lit(0)).alias("n_inspections"),
                    F.coalesce("open_actions", F.lit(0)).alias("open_actions"))
            .orderBy("asset_id"))


def recent_scores(scores: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` scores per asset (a top-k report; Spark limits each map task before the shuffle)."""
    w = Window.partitionBy("asset_id").orderBy(F.desc("score_date"), F.desc("score_id"))
    return (scores.select("asset_id", "score_id", "score_date", "health_score", "health_status")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
            .select("asset_id", F.col("rank").cast("int").alias("rank"), "score_id", "score_date",
                    "health_score", "health_status"))


def asset_trend_flag(scores: DataFrame) -> DataFrame:
    g = scores.groupBy("asset_id").agg(
        F.max_by("health_score", F.struct("score_date", "score_id")).alias("current"),
        F.avg("health_score").alias("mean_score"), F.min("health_score").alias("min_score"))
    return (g.withColumn("trend", F.when(F.col("current") < F.col("mean_score"), "Declining").otherwise("Stable"))
            .orderBy("asset_id"))


def health_change_30d(scores: DataFrame, as_of) -> DataFrame:
    d = F.to_date(_ts(as_of))
    day = F.to_date("score_date")
    in_base = (day >= F.date_sub(d, 59)) & (day <= F.date_sub(d, 30))
    g = scores.groupBy("asset_id").agg(
        F.max(F.struct("score_date", "health_score")).alias("_top"),
        F.max(F.when(in_base, F.col("health_score"))).alias("baseline"))
    latest = F.col("_top.health_score")
    change = F.when(F.col("baseline").isNull(), latest).otherwise(latest - F.col("baseline"))
    return (g.select("asset_id", latest.alias("latest"), "baseline", change.alias("change"))
            .withColumn("change_pct", F.when(F.col("baseline").isNull() | (F.col("baseline") == 0), F.lit(0.0))
                        .otherwise(F.try_divide(F.col("change"), F.col("baseline"))))
            .orderBy("asset_id"))


def fault_kpis(scores: DataFrame, readings: DataFrame) -> DataFrame:
    """Fault rate, most common named fault and wear-based MTBF.

    ``readings`` is the reading log already reduced to its latest delivery per uid.
    """
    ft = F.col("fault_type")
    not_normal = ft.isNull() | (ft != "Normal")
    rate = scores.agg(F.count_if(not_normal).alias("_faults"), F.count(F.lit(1)).alias("_rows"))
    named = (scores.where(ft.isNotNull() & (ft != "") & (ft != "Normal"))
             .groupBy("fault_type").agg(F.count(F.lit(1)).alias("_n")))
    top = (named.withColumn("_r", F.row_number().over(Window.partitionBy(F.lit(0))
                                                      .orderBy(F.desc("_n"), "fault_type")))
           .where("_r = 1").select(F.col("fault_type").alias("most_common_fault")))
    wear = readings.agg(F.sum("tool_wear_min").alias("_wear"))
    r = one_row(rate, top, wear)
    return r.select(
        F.when(F.col("_rows") > 0, 100.0 * F.col("_faults") / F.col("_rows")).otherwise(0.0).alias("fault_rate_pct"),
        "most_common_fault",
        F.when(F.col("_faults") > 0, F.coalesce(F.col("_wear"), F.lit(0.0)) / F.col("_faults")).otherwise(0.0)
        .alias("mtbf"))


def faults_by_asset_type(scores: DataFrame, assets: DataFrame) -> DataFrame:
    return (scores.select("asset_id", "fault_type").join(assets.select("asset_id", "asset_type"), "asset_id")
            .groupBy("asset_type", "fault_type").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("asset_type").asc_nulls_first(), F.col("fault_type").asc_nulls_first()))
