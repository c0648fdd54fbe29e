"""Store maintenance jobs: registering assets, appending facts, loading scores, exports,
rig-file parsing, alert runs, model reports and evaluation of stored predictions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import alerts as A
from plantpulse.operators import evaluation as E
from plantpulse.operators import fleet, models
from plantpulse.operators import maintenance as M
from plantpulse.operators import store as ST
from plantpulse.plans.readings import output_folder, readings
from plantpulse.sources.tables import Store


def register_assets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Insert unregistered asset ids named by inspections; writing the same register again changes nothing."""
    out = out or output_folder(spark, "register_assets", base)
    s = Store(spark, base)
    reg = ST.register_assets(s.assets, s.inspections)
    path = os.path.join(out, "assets")
    reg.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("asset_id", "asset_name", "asset_type", "location")


def append_facts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Append the inspection batch: registered assets to the store, orphans to a quarantine."""
    out = out or output_folder(spark, "append_facts", base)
    s = Store(spark, base)
    marked = ST.append_facts(spark, s.inspections, s.assets, os.path.join(out, "inspections"),
                             os.path.join(out, "inspections_quarantine"))
    return marked.select("inspection_id", "asset_id", "method", "accepted")


def load_health_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bulk-load fixed-scale scores of every reading; returns the assets created for unknown ids."""
    out = out or output_folder(spark, "load_health_scores", base)
    s = Store(spark, base)
    r = readings(spark, base)
    new_assets = ST.new_assets_for(r, s.assets)
    ST.append_new(spark, new_assets, os.path.join(out, "assets_added"), ["asset_id"])
    scored = ST.fixed_scale_scores(r).withColumns({
        "anomaly_score": F.lit(None).cast("double"), "fault_type": F.lit(None).cast("string"),
        "fault_confidence": F.lit(None).cast("double")})
    ST.append_new(spark, ST.scores_for_load(scored), os.path.join(out, "health_scores_added"), ["score_id"])
    return new_assets


def export_bi_bundle(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """CSV export of the store tables, two views and six dashboard aggregates, with a manifest."""
    out = out or output_folder(spark, "export_bi_bundle", base)
    s = Store(spark, base)
    datasets = {
        "assets": s.assets, "inspections": s.inspections, "readings": readings(spark, base),
        "feature_records": s.feature_records, "health_scores": s.health_scores,
        "recommendations": s.recommendations,
        "latest_health": fleet.latest_health(s.assets, s.health_scores),
        "open_recommendations": fleet.open_recommendations(s.recommendations, s.assets, s.health_scores),
        "fleet_kpis": fleet.fleet_kpis(s.health_scores),
        "health_trend_daily": fleet.daily_health_trend(s.health_scores),
        "fault_summary": fleet.fault_summary(s.health_scores),
        "inspections_monthly": fleet.inspections_by_method(s.inspections),
        "recommendations_backlog": fleet.recommendation_backlog(s.recommendations, s.assets, s.health_scores,
                                                                "2025-01-15"),
        "feature_stats_by_fault": fleet.features_by_fault(s.health_scores, s.inspections, s.feature_records),
    }
    return ST.export_datasets(datasets, out)


def read_vibration_files(spark: SparkSession, base: str) -> DataFrame:
    return ST.read_vibration_files(Store(spark, base).vibration_files)


def alert_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Alerts warranted by the latest scores and the store's sent log, written once to the outbox.

    The returned rows are every alert due against the store's log. The outbox and the
    sent log only receive those of assets that no earlier run alerted on that date.
    """
    out = out or output_folder(spark, "alert_run", base)
    s = Store(spark, base)
    due = A.alert_outbox(A.select_alerts(s.health_scores, s.assets, s.alert_log))
    sent_days = s.alert_log.select("asset_id", "sent_at")
    earlier = ST.read_written(spark, os.path.join(out, "alert_log_added"))
    if earlier is not None:
        sent_days = sent_days.unionByName(earlier.select("asset_id", "sent_at"))
    fresh = A.alert_outbox(A.select_alerts(s.health_scores, s.assets, sent_days)).persist()
    fresh.count()  # taken before the log it depends on grows
    ST.append_new(spark, fresh, os.path.join(out, "outbox"), ["asset_id", "channel", "score_id"])
    sent = fresh.select("asset_id", F.col("score_date").alias("sent_at"), "channel", "priority", "health_status",
                      "subject")
    ST.append_new(spark, sent, os.path.join(out, "alert_log_added"), ["asset_id", "sent_at", "channel"])
    return due.select("asset_id", "channel", "priority", "health_status", "health_score", "subject", "score_date")


def alert_outbox(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the messages of the alerts now due, one per channel, for a sender to pick up.

    The sent log stays as it is, since nothing is sent here; messages that an earlier run wrote are not written again.
    """
    out = out or output_folder(spark, "alert_outbox", base)
    s = Store(spark, base)
    due = A.pending_messages(A.select_alerts(s.health_scores, s.assets, s.alert_log))
    ST.append_new(spark, due, os.path.join(out, "outbox"), ["asset_id", "channel", "score_id"]).unpersist()
    return due.select("asset_id", "channel", "priority", "subject", "asset_name", "health_status", "health_score",
                      "fault_type", "action", "score_date")


def maintenance_plan_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Open a maintenance action for every asset that needs one and has none unfinished.

    Returns the actions due by the store's table. Those of assets for which an earlier run
    opened an action that is still unfinished are not appended again.
    """
    out = out or output_folder(spark, "maintenance_plan_run", base)
    s = Store(spark, base)
    due = M.due_actions(s.health_scores, s.assets, s.feature_records, s.recommendations)
    path = os.path.join(out, "recommendations_added")
    earlier = ST.read_written(spark, path)
    fresh = due if earlier is None else due.join(
        earlier.where(~F.col("status").eqNullSafe("Closed")).select("asset_id"), "asset_id", "left_anti")
    ST.append_new(spark, M.as_recommendations(fresh, s.recommendations.schema), path, ["rec_id"]).unpersist()
    return due.select("asset_id", "score_id", "priority", "action", "due_date")


def maintenance_effect(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return M.maintenance_effect(s.recommendations, s.health_scores)


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return models.model_leaderboard(Store(spark, base).model_runs)


def trial_analysis(spark: SparkSession, base: str) -> DataFrame:
    return models.trial_analysis(Store(spark, base).tuning_trials)


def param_importance(spark: SparkSession, base: str) -> DataFrame:
    return models.param_importance(Store(spark, base).tuning_trials)


def _pairs(spark, base, require):
    r = readings(spark, base, "uid", "inspection_id", "machine_failure", "TWF", "HDF", "PWF", "OSF", "RNF")
    return E.prediction_pairs(Store(spark, base).health_scores, r, require)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return E.classification_report(_pairs(spark, base, "fault_type"))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return E.confusion_matrix(_pairs(spark, base, "fault_type"))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return E.roc_curve(_pairs(spark, base, "anomaly_score"))


def precision_recall(spark: SparkSession, base: str) -> DataFrame:
    return E.precision_recall_curve(_pairs(spark, base, "anomaly_score"))
