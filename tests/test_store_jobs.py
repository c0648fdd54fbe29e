"""Streams over one file and over part files, repeated alert runs, loads and evaluation edges."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from plantpulse.functions.spectral import envelope
from plantpulse.operators import evaluation
from plantpulse.plans import readings, store
from plantpulse.streaming import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job, table", [(jobs.ingest_sensor_log, "sensor_log"), (jobs.score_readings, "sensor_log"),
                                        (jobs.latest_health, "health_scores"), (jobs.daily_alerts, "health_scores")])
def test_streams_read_one_file_and_part_files_alike(spark, tiny, tmp_path, job, table):
    parts = str(tmp_path / "store")
    source = spark.read.parquet(os.path.join(tiny, f"{table}.parquet"))
    source.coalesce(1).write.option("maxRecordsPerFile", max(1, source.count() // 3)).parquet(os.path.join(parts, f"{table}.parquet"))
    one = job(spark, tiny, str(tmp_path / "one"))
    many = job(spark, parts, str(tmp_path / "many"))
    again = job(spark, parts, str(tmp_path / "many"))  # a restart adds nothing
    assert one.count() > 0
    assert rows(one) == rows(many) == rows(again)


def test_forward_and_backward_filter_halves_the_band_edge():
    fs, n = 20480.0, 20480
    tone = np.cos(2 * np.pi * 2000 * np.arange(n) / fs)
    assert np.median(envelope(tone, fs)) == pytest.approx(0.5, abs=0.01)


def test_curve_is_undefined_without_both_classes(spark):
    pairs = spark.createDataFrame([(0.2, 1), (0.7, 1)], "anomaly_score double, machine_failure int")
    assert {(r["fpr"], r["tpr"], r["auc"]) for r in evaluation.roc_curve(pairs).collect()} == {(None, None, None)}
    both = pairs.unionByName(spark.createDataFrame([(0.9, 0)], pairs.schema))
    assert {r["auc"] for r in evaluation.roc_curve(both).collect()} == {1.0}


def test_a_second_score_on_an_alerted_day_sends_nothing(spark, tiny, tmp_path):
    base, out = str(tmp_path / "store"), str(tmp_path / "out")
    for t in ("assets", "alert_log", "health_scores"):
        spark.read.parquet(os.path.join(tiny, f"{t}.parquet")).write.parquet(os.path.join(base, f"{t}.parquet"))
    day = dt.datetime(2030, 1, 1, 8)  # later than all stored scores
    scores = spark.read.parquet(os.path.join(tiny, "health_scores.parquet"))
    add = lambda i, t: spark.createDataFrame([(10**9 + i, "new-asset", t, 5.0, "Critical")],
                                             "score_id long, asset_id string, score_date timestamp, health_score double, health_status string")
    for i in range(2):
        full = add(i, day + dt.timedelta(hours=i))
        for f in scores.schema:
            if f.name not in full.columns:
                full = full.selectExpr("*", f"cast(null as {f.dataType.simpleString()}) as {f.name}")
        full.select(scores.columns).write.mode("append").parquet(os.path.join(base, "health_scores.parquet"))
        store.alert_run(spark, base, out)
    sent = spark.read.parquet(os.path.join(out, "outbox")).where("asset_id = 'new-asset'")
    assert sorted(r["channel"] for r in sent.collect()) == ["email", "slack"]


def test_loaded_scores_do_not_reuse_store_ids(spark, tiny, tmp_path):
    store.load_health_scores(spark, tiny, str(tmp_path)).count()
    added = spark.read.parquet(str(tmp_path / "health_scores_added")).select("score_id")
    stored = spark.read.parquet(os.path.join(tiny, "health_scores.parquet")).select("score_id")
    assert added.count() == added.distinct().count() > 0
    assert added.join(stored, "score_id").count() == 0


def test_validation_fails_the_run_when_a_rule_fails(spark, tiny, tmp_path):
    for t in ("sensor_log", "inspections", "health_scores"):
        df = spark.read.parquet(os.path.join(tiny, f"{t}.parquet"))
        if t == "sensor_log":
            df = df.selectExpr("* except (torque_Nm)", "cast(null as double) as torque_Nm")
        df.write.parquet(str(tmp_path / f"{t}.parquet"))
    assert readings.validate_table(spark, tiny).count() > 0
    with pytest.raises(Exception):
        readings.validate_table(spark, str(tmp_path)).count()
