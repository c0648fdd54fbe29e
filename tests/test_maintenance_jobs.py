"""Maintenance plans and their effect, alert messages, daily summaries, repairs, outlooks and retraining."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from compare import assert_same_rows
from conftest import duck
from plantpulse.config import PROCESS_SENSORS
from plantpulse.operators import cleaning, diagnosis, maintenance, reconcile, rig
from plantpulse.operators import sql as refsql
from plantpulse.operators.outlook import asset_outlook
from plantpulse.plans import ml, store, streams
from plantpulse.sources.schemas import SENSOR_LOG
from plantpulse.sources.tables import Store
from plantpulse.streaming import jobs

UTC = dt.timezone.utc


@pytest.mark.parametrize("job", [store.maintenance_effect, store.maintenance_plan_run, store.alert_outbox])
def test_jobs_match_their_sql(spark, small, job):
    expected = duck(small).execute(refsql.load(job.__name__))
    found = job(spark, small)
    assert found.columns == [d[0] for d in expected.description]
    assert_same_rows(found.collect(), expected.fetchall())


def test_effect_is_the_same_across_chunk_edges(spark, small):
    s = Store(spark, small)
    assert_same_rows(maintenance.maintenance_effect(s.recommendations, s.health_scores, chunk_rows=2).collect(),
                     store.maintenance_effect(spark, small).collect())


def test_a_second_plan_and_outbox_add_nothing(spark, tiny, tmp_path):
    for job, table in ((store.maintenance_plan_run, "recommendations_added"), (store.alert_outbox, "outbox")):
        out = str(tmp_path / job.__name__)
        due = job(spark, tiny, out).count()
        job(spark, tiny, out)
        assert spark.read.parquet(os.path.join(out, table)).count() == due > 0


def deliveries(spark, rows):
    """Made-up deliveries for the test: uid, machine, reading and arrival (day, hour), torque, failure."""
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, tzinfo=UTC)
    full = [{"uid": u, "asset_id": a, "recorded_at": at(*rec), "ingested_at": at(*arr), "air_temp_K": 300.0, "process_temp_K": 310.0,
             "rotational_speed_rpm": 1500.0, "torque_Nm": torque, "tool_wear_min": 10.0, "machine_failure": failed}
            for u, a, rec, arr, torque, failed in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in SENSOR_LOG) for r in full], SENSOR_LOG)


FIRST = [(1, "a", (1, 1), (1, 2), 40.0, 0), (2, "a", (1, 3), (1, 4), 50.0, 1), (3, "b", (2, 1), (2, 2), 30.0, 0)]
LATER = [(1, "a", (1, 1), (3, 1), 40.0, 0),    # a repeat
         (2, "b", (2, 3), (3, 2), 60.0, 1),    # moved to another machine and day
         (3, "b", (2, 1), (3, 3), 500.0, 0),   # withdrawn: torque out of its limits
         (4, "a", (1, 5), (3, 4), None, 0)]


def test_daily_summary_follows_corrections(spark, tmp_path):
    base, out = str(tmp_path / "store"), str(tmp_path / "out")
    log = os.path.join(base, "sensor_log.parquet")
    deliveries(spark, FIRST).coalesce(1).write.parquet(log)
    jobs.daily_readings(spark, base, out)
    deliveries(spark, LATER).coalesce(1).write.mode("append").parquet(log)
    for _ in range(2):  # the second run is a restart without new rows
        found = {(r["asset_id"], r["day"].day): r for r in jobs.daily_readings(spark, base, out).collect()}
        assert {k: (r["readings"], r["rejected"], r["failures"], r["max_torque_Nm"]) for k, r in found.items()} == {
            ("a", 1): (2, 1, 0, 40.0), ("b", 2): (2, 1, 1, 60.0)}


def test_a_batch_writes_few_files_a_day(spark, tmp_path):
    log, out = str(tmp_path / "store" / "sensor_log.parquet"), tmp_path / "out"
    deliveries(spark, [(i, f"m{i % 50}", (1 + i % 4, 1), (5, 1), 40.0, 0) for i in range(400)]).write.parquet(log)
    assert jobs.daily_readings(spark, str(tmp_path / "store"), str(out)).count() == 100
    for table in ("changed", "summary"):
        assert len(list((out / table).rglob("day=*/*.parquet"))) == 4


def test_daily_summary_matches_its_sql(spark, tiny, tmp_path):
    expected = duck(tiny).execute(refsql.load("stream_daily_readings"))
    found = streams.stream_daily_readings(spark, tiny, str(tmp_path))
    assert found.columns == [d[0] for d in expected.description]
    assert_same_rows(found.collect(), expected.fetchall())


def test_repair_brings_the_table_to_the_latest_valid_deliveries(spark, small, tmp_path):
    changed = streams.reconcile_readings_run(spark, small, str(tmp_path)).collect()
    assert {r["change"] for r in changed} <= {"corrected", "withdrawn"} and changed
    latest = cleaning.latest_delivery(Store(spark, small).sensor_log.select(*jobs.INGEST_COLUMNS))
    table = spark.read.parquet(str(tmp_path / "readings"))
    columns = ["uid", "asset_id", "recorded_at", *PROCESS_SENSORS]
    valid = cleaning.check_ranges(latest).where("ok")
    assert_same_rows(table.select(*columns).collect(), valid.select(*columns).collect())
    assert reconcile.late_changes(table, latest).isEmpty()


def test_repair_tells_corrections_from_withdrawals(spark):
    stored = deliveries(spark, FIRST).select(*jobs.INGEST_COLUMNS)
    changes = reconcile.late_changes(stored, deliveries(spark, LATER).select(*jobs.INGEST_COLUMNS))
    found = {r["uid"]: r for r in reconcile.health_changes(changes).collect()}
    assert {u: r["change"] for u, r in found.items()} == {2: "corrected", 3: "withdrawn"}
    assert found[3]["new_health"] is None and found[3]["new_status"] is None and found[2]["new_health"] < found[2]["old_health"]


def test_rig_history_equals_direct_moments(spark):
    x = np.random.default_rng(5).normal(size=200)
    text = lambda v: "\r\n".join(f"{a!r}\t0.5" for a in map(float, v)) + "\r\n"
    files = spark.createDataFrame([("r/2", "r", text(3 * x)), ("r/1", "r", text(x)), ("r/3", "r", "\tnone\t7\n"), ("r/4", "r", None)],
                                  "file_path string, test_run string, content string")
    found = {(r["file_path"], r["channel"]): r for r in rig.with_growth(rig.channel_features(files)).collect()}
    assert set(found) == {("r/1", 1), ("r/1", 2), ("r/2", 1), ("r/2", 2), ("r/3", 3)}
    row, d = found["r/1", 1], x - x.mean()
    assert row["rms"] == pytest.approx(np.sqrt(np.mean(x ** 2))) and row["kurtosis"] == pytest.approx(np.mean(d ** 4) / np.mean(d ** 2) ** 2)
    assert row["skewness"] == pytest.approx(np.mean(d ** 3) / np.mean(d ** 2) ** 1.5)
    assert row["rms_growth"] == 1.0 and found["r/2", 1]["rms_growth"] == pytest.approx(3.0)
    assert found["r/1", 2]["kurtosis"] is None and found["r/1", 2]["crest_factor"] == 1.0


def test_captures_are_diagnosed_by_what_sets_them_apart(spark, tmp_path):
    """Made-up segments: the RMS alone tells the two labels apart; one capture has no label."""
    rng = np.random.default_rng(1)
    label = lambda i: None if i == 40 else ("inner_race" if i % 2 else "normal")
    rows = [(i, s, *(float((5.0 if i % 2 else 1.0) + rng.normal(0, 0.1)) if f == "rms" else None for f in diagnosis.FEATURES), label(i))
            for i in range(41) for s in range(3)]
    schema = "signal_id long, segment int, " + ", ".join(f"{f} double" for f in diagnosis.FEATURES) + ", label string"
    found = diagnosis.diagnose_captures(spark.createDataFrame(rows, schema), str(tmp_path / "model"), str(tmp_path / "report")).collect()
    assert len(found) == 41 and all(r["predicted_label"] == ("inner_race" if r["signal_id"] % 2 else "normal") for r in found)
    assert sorted(r["split"] for r in found).count("test") == 8 and [r["signal_id"] for r in found if r["split"] == "new"] == [40]
    assert spark.read.parquet(str(tmp_path / "report")).where("class = 'accuracy'").first()["f1"] == 1.0


def test_outlook_ignores_what_arrives_later(spark, small):
    s, start = Store(spark, small), dt.datetime(2024, 12, 1, tzinfo=UTC)
    early = s.sensor_log.where("ingested_at <= '2024-12-01'"), s.health_scores.where("created_at <= '2024-12-01'")
    found = asset_outlook(s.sensor_log, s.health_scores, start).collect()
    assert_same_rows(found, asset_outlook(*early, start).collect())
    assert all(0 <= r["failure_risk"] <= 1 and (r["expected_health"] is None) == (r["last_health"] is None) for r in found)
    assert all(r["expected_health"] is None or 0 <= r["expected_health"] <= 100 for r in found)


def test_retraining_leaves_the_champion_alone(spark, tiny, tmp_path):
    first = ml.retrain_run(spark, tiny, out=str(tmp_path / "one")).collect()
    saved = str(tmp_path / "one" / "champion")
    again = ml.retrain_run(spark, tiny, champion=saved, since="2024-11-01", out=str(tmp_path / "two")).collect()
    champion = {r["uid"]: r["champion_fault"] for r in again}
    assert first and all(champion[r["uid"]] == r["champion_fault"] for r in first)
    assert not os.path.exists(tmp_path / "two" / "champion") and len({r["promoted"] for r in first}) == 1
