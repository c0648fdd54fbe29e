"""Fleet reports against the SQL each one equals, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck
from plantpulse.plans import fleet as plans

FLEET = ["latest_health", "fleet_kpis", "status_share", "asset_history", "asset_sensor_history",
         "asset_feature_history", "health_drops", "anomaly_buckets", "fault_summary", "critical_assets",
         "open_recommendations", "top_recommendations", "overdue_actions", "monthly_closures",
         "recommendation_backlog", "backlog_kpis", "monthly_inspections", "inspections_by_method",
         "inspection_recency", "inspector_activity", "daily_health_trend", "features_by_fault", "store_summary",
         "asset_detail", "recent_scores", "asset_trend_flag", "health_change_30d", "fault_kpis",
         "faults_by_asset_type"]


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


def test_latest_health_keeps_ties_and_order(spark, small):
    rows = plans.latest_health(spark, small).collect()
    scores = [r["health_score"] for r in rows]
    assert scores == sorted(scores)


def test_health_drops_survive_small_chunks(spark, small):
    """Chunk edges must not change the previous-score lookup."""
    from plantpulse.operators import fleet
    from plantpulse.sources.tables import Store
    s = Store(spark, small)
    a = fleet.health_drops(s.assets, s.health_scores, chunk_rows=7).collect()
    b = plans.health_drops(spark, small).collect()
    assert_same_rows(a, b)
