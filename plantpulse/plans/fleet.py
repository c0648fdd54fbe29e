"""Fleet reports over a store folder. Each function takes (spark, base folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import cleaning, fleet
from plantpulse.sources.tables import Store

REPORT_DATE = "2025-01-15"
WATCHED_ASSET = "A00-CMP-000001"


def latest_health(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return fleet.latest_health(s.assets, s.health_scores)


def fleet_kpis(spark: SparkSession, base: str) -> DataFrame:
    return fleet.fleet_kpis(Store(spark, base).health_scores)


def status_share(spark: SparkSession, base: str) -> DataFrame:
    return fleet.status_share(Store(spark, base).health_scores)


def asset_history(spark: SparkSession, base: str, asset_id: str = WATCHED_ASSET) -> DataFrame:
    s = Store(spark, base)
    return fleet.asset_history(s.assets, s.health_scores, asset_id)


def asset_sensor_history(spark: SparkSession, base: str, asset_id: str = WATCHED_ASSET) -> DataFrame:
    s = Store(spark, base)
    return fleet.asset_sensor_history(s.inspections, s.sensor_log, asset_id)


def asset_feature_history(spark: SparkSession, base: str, asset_id: str = WATCHED_ASSET) -> DataFrame:
    s = Store(spark, base)
    return fleet.asset_feature_history(s.inspections, s.feature_records, asset_id)


def health_drops(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return fleet.health_drops(s.assets, s.health_scores)


def anomaly_buckets(spark: SparkSession, base: str) -> DataFrame:
    return fleet.anomaly_buckets(Store(spark, base).health_scores)


def fault_summary(spark: SparkSession, base: str) -> DataFrame:
    return fleet.fault_summary(Store(spark, base).health_scores)


def critical_assets(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return fleet.critical_assets(s.assets, s.health_scores)


def open_recommendations(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return fleet.open_recommendations(s.recommendations, s.assets, s.health_scores)


def top_recommendations(spark: SparkSession, base: str, priority: str = "High", limit: int = 50) -> DataFrame:
    s = Store(spark, base)
    return fleet.top_recommendations(s.recommendations, s.assets, priority, limit)


def overdue_actions(spark: SparkSession, base: str, as_of: str = REPORT_DATE) -> DataFrame:
    s = Store(spark, base)
    return fleet.overdue_actions(s.recommendations, s.assets, as_of)


def monthly_closures(spark: SparkSession, base: str) -> DataFrame:
    return fleet.monthly_closures(Store(spark, base).recommendations)


def recommendation_backlog(spark: SparkSession, base: str, as_of: str = REPORT_DATE) -> DataFrame:
    s = Store(spark, base)
    return fleet.recommendation_backlog(s.recommendations, s.assets, s.health_scores, as_of)


def backlog_kpis(spark: SparkSession, base: str, as_of: str = REPORT_DATE) -> DataFrame:
    return fleet.backlog_kpis(Store(spark, base).recommendations, as_of)


def monthly_inspections(spark: SparkSession, base: str) -> DataFrame:
    return fleet.monthly_inspections(Store(spark, base).inspections)


def inspections_by_method(spark: SparkSession, base: str) -> DataFrame:
    return fleet.inspections_by_method(Store(spark, base).inspections)


def inspection_recency(spark: SparkSession, base: str, as_of: str = REPORT_DATE) -> DataFrame:
    s = Store(spark, base)
    return fleet.inspection_recency(s.assets, s.inspections, as_of)


def inspector_activity(spark: SparkSession, base: str) -> DataFrame:
    return fleet.inspector_activity(Store(spark, base).inspections)


def daily_health_trend(spark: SparkSession, base: str) -> DataFrame:
    return fleet.daily_health_trend(Store(spark, base).health_scores)


def features_by_fault(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return fleet.features_by_fault(s.health_scores, s.inspections, s.feature_records)


def store_summary(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return fleet.store_summary(s.assets, s.inspections, s.recommendations, s.health_scores)


def asset_detail(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return fleet.asset_detail(s.assets, s.health_scores, s.inspections, s.recommendations)


def recent_scores(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    return fleet.recent_scores(Store(spark, base).health_scores, limit)


def asset_trend_flag(spark: SparkSession, base: str) -> DataFrame:
    return fleet.asset_trend_flag(Store(spark, base).health_scores)


def health_change_30d(spark: SparkSession, base: str, as_of: str = REPORT_DATE) -> DataFrame:
    return fleet.health_change_30d(Store(spark, base).health_scores, as_of)


def fault_kpis(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    readings = cleaning.latest_delivery(s.sensor_log.select("uid", "ingested_at", "tool_wear_min"))
    return fleet.fault_kpis(s.health_scores, readings)


def faults_by_asset_type(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return fleet.faults_by_asset_type(s.health_scores, s.assets)
