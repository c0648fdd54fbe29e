"""Cleaning, windows, signals, bearings, statistics and reliability against separate pandas and NumPy calculations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from plantpulse.operators import bearing, cleaning, health, signal, windows

SENSORS = list(cleaning.PROCESS_SENSORS)
START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def table():
    """Made-up readings of two machines with missing values, ties in time and one constant column."""
    rng = np.random.default_rng(3)
    n = 90
    d = pd.DataFrame({"uid": np.arange(n), "asset_id": np.where(np.arange(n) % 3 == 0, "a", "b"),
                      "recorded_at": [START + dt.timedelta(minutes=int(i) // 2) for i in range(n)]})
    for c, (low, high) in {"air_temp_K": (295, 305), "process_temp_K": (305, 315), "rotational_speed_rpm": (1200, 2900),
                           "torque_Nm": (5, 75), "tool_wear_min": (1, 250)}.items():
        d[c] = rng.uniform(low, high, n).round(1)
    d.loc[[4, 7, 30], "torque_Nm"] = None
    d.loc[[0, 50], "torque_Nm"] = [400.0, -5.0]
    for i, flag in enumerate(["TWF", "HDF", "PWF", "OSF", "RNF"]):
        d[flag] = (np.arange(n) % 17 == i).astype(int)
    d["machine_failure"] = d[["TWF", "HDF", "PWF", "OSF", "RNF"]].max(axis=1)
    return d


@pytest.fixture(scope="module")
def frame(spark, table):
    fields = ["uid long", "asset_id string", "recorded_at timestamp", *[f"{c} double" for c in SENSORS],
              *[f"{c} int" for c in ("TWF", "HDF", "PWF", "OSF", "RNF", "machine_failure")]]
    return spark.createDataFrame(table, ", ".join(fields)).persist()


def by_uid(df):
    return df.toPandas().sort_values("uid").reset_index(drop=True)


def same(got, want):
    assert np.allclose(np.asarray(got, float), np.asarray(want, float), rtol=1e-9, atol=1e-9, equal_nan=True)


def test_cleaning(frame, table):
    torque = table["torque_Nm"]
    same(by_uid(cleaning.impute_missing(frame, SENSORS))["torque_Nm"], torque.fillna(torque.median()))
    same(by_uid(cleaning.impute_missing(frame, SENSORS, "mean"))["torque_Nm"], torque.fillna(torque.mean()))
    q1, q3 = torque.quantile(0.25), torque.quantile(0.75)
    outside = (torque < q1 - 3 * (q3 - q1)) | (torque > q3 + 3 * (q3 - q1))
    assert outside.any() and list(by_uid(cleaning.flag_outliers_iqr(frame))["is_outlier"]) == list(outside)
    same(by_uid(cleaning.apply_minmax(frame, cleaning.fit_minmax(frame)))["torque_Nm"],
         (torque - torque.min()) / (torque.max() - torque.min()))
    same(by_uid(cleaning.apply_standard(frame, cleaning.fit_standard(frame)))["torque_Nm"],
         (torque - torque.mean()) / torque.std(ddof=0))
    assert cleaning.drop_duplicates(frame.unionByName(frame)).count() == len(table)
    bad = by_uid(cleaning.check_ranges(frame))
    assert [list(v) for v in bad["violations"]] == [["torque_Nm"] if not 0 <= t <= 100 else [] for t in torque]


def test_derived_columns(frame, table):
    d = by_uid(cleaning.derive_tabular_features(frame))
    same(d["power_W"], table["torque_Nm"] * table["rotational_speed_rpm"] * math.pi / 30)
    same(d["temp_diff_K"], table["process_temp_K"] - table["air_temp_K"])
    flags = ["TWF", "HDF", "PWF", "OSF", "RNF"]
    assert list(d["fault_type"]) == [next((f for f in flags if r[f] == 1), "Normal") for _, r in table.iterrows()]
    pairs = cleaning.cross_features(frame.where("uid = 1")).toPandas().set_index(["a", "b"])
    assert len(pairs) == 10
    assert pairs.loc[("air_temp_K", "torque_Nm"), "product"] == pytest.approx(table.air_temp_K[1] * table.torque_Nm[1])
    matrix = by_uid(cleaning.feature_matrix(frame))
    assert matrix["features"][4][3] == 0.0 and matrix["label"][17] == "TWF"


def test_latest_delivery_wins(spark):
    log = spark.createDataFrame([(1, 1, 5.0), (1, 2, None), (2, 1, 7.0), (2, 1, 7.0)], "uid long, ingested_at int, x double")
    assert sorted(map(tuple, cleaning.latest_delivery(log).collect())) == [(1, 2, None), (2, 1, 7.0)]


@pytest.mark.parametrize("chunk", [50, 200_000])
def test_windows(frame, table, chunk):
    ordered = table.sort_values(["recorded_at", "uid"])
    groups = ordered.groupby("asset_id")["torque_Nm"]
    roll = lambda w, f: getattr(groups.rolling(w, min_periods=1), f)().droplevel(0).sort_index()
    got = by_uid(windows.rolling_stats(frame, ["torque_Nm"], 10, chunk_rows=chunk))
    same(got["torque_Nm_roll_mean"], roll(10, "mean"))
    same(got["torque_Nm_roll_std"], roll(10, "std").fillna(0))
    same(got["torque_Nm_roll_max"], roll(10, "max"))
    several = windows.rolling_multi(frame, widths=(3, 12), chunk_rows=chunk).toPandas()
    for w in (3, 12):
        part = several[several.width == w].sort_values("uid")
        same(part["roll_min"], roll(w, "min"))
        same(part["diff1"], groups.diff().sort_index().fillna(0))
    same(by_uid(windows.forward_fill(frame, ["torque_Nm"], chunk_rows=chunk))["torque_Nm"], groups.ffill().sort_index())
    z = by_uid(windows.rolling_zscore(frame, window=10, chunk_rows=chunk))["z"]
    same(z, (table["torque_Nm"] - roll(10, "mean")) / roll(10, "std").fillna(1).replace(0, np.nan))
    ripple = by_uid(windows.physical_features(frame, chunk_rows=chunk))["torque_ripple"]
    same(ripple, (roll(20, "std") / (roll(20, "mean").abs() + 1e-9)).fillna(0))
    scores = frame.selectExpr("uid as score_id", "asset_id", "recorded_at as score_date", "tool_wear_min as health_score")
    centred = windows.moving_average(scores, 5, chunk_rows=chunk).toPandas().sort_values("score_id")["ma"]
    want = ordered.groupby("asset_id")["tool_wear_min"].rolling(5, center=True, min_periods=1).mean().droplevel(0)
    same(centred, want.sort_index())


@pytest.fixture(scope="module")
def captures(spark):
    """Made-up captures: a tone on a bin, noise, and one sample."""
    rng, t = np.random.default_rng(5), np.arange(1200) / 12000
    rows = [(1, "m", 12000.0, 1800.0, "ok", (2 * np.sin(2 * np.pi * 500 * t)).tolist()),
            (2, "m", 12000.0, None, "ok", rng.normal(size=1000).tolist()), (3, "m", 12000.0, 1800.0, "ok", [1.0])]
    return spark.createDataFrame(rows, "signal_id long, asset_id string, fs double, shaft_rpm double, fault_label string, "
                                       "samples array<double>").persist()


def test_signals(captures):
    x = {r["signal_id"]: np.array(r["samples"]) for r in captures.collect()}
    spectrum = signal.fft_spectrum(captures).toPandas()
    assert set(spectrum.signal_id) == {1, 2}
    top = spectrum[spectrum.signal_id == 1].sort_values("amp").iloc[-1]
    assert (top.freq, top.amp) == (500.0, pytest.approx(2.0))
    same(spectrum[spectrum.signal_id == 2].sort_values("k").amp, np.abs(np.fft.rfft(x[2])) * 2 / 1000)
    padded = signal.fft_spectrum_padded(captures.where("signal_id = 2")).toPandas().sort_values("k")
    assert len(padded) == 513 and padded.freq.iloc[-1] == 6000
    t = signal.time_features(captures).toPandas().set_index("signal_id").rename(columns={"kurtosis": "peakedness"})
    centred = x[2] - x[2].mean()
    assert t.peakedness[2] == pytest.approx((centred ** 4).mean() / (centred ** 2).mean() ** 2)
    assert t.rms[1] == pytest.approx(math.sqrt(2)) and t.crest_factor[3] == 1.0 and np.isnan(t.peakedness[3])
    parts = {(r["signal_id"], r["segment"]): r["samples"] for r in signal.segment_signal(captures).collect()}
    assert sorted(parts) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)] and parts[(1, 1)] == x[1][256:768].tolist()
    frames = signal.spectrogram(captures.where("signal_id = 1")).toPandas()
    assert set(frames.frame) == {0, 1, 2} and abs(frames.loc[frames.db.idxmax(), "freq"] - 500) < 12000 / 512
    peak = signal.spectral_peaks(captures.where("signal_id = 1")).where("rank = 1").first()
    assert (peak["freq"], peak["amp"]) == (500.0, 2.0)


def test_bearings(spark, captures):
    assets = spark.createDataFrame([("m", "SKF 6205-2RS"), ("x", None), ("y", "none")], "asset_id string, bearing_model string")
    found = {r["asset_id"]: r["model"] for r in bearing.bearing_lookup(assets).collect()}
    assert found == {"m": "6205", "x": None, "y": None}
    tones = bearing.fault_frequencies(captures, assets)
    r, ratio = {r["signal_id"]: r for r in tones.collect()}[1], 7.94 / 38.5
    assert (r["bpfo"], r["bpfi"]) == (round(30 * 4.5 * (1 - ratio), 4), round(30 * 4.5 * (1 + ratio), 4))
    assert r["ftf"] == round(15 * (1 - ratio), 4)
    peaks = spark.createDataFrame([(1, r["bpfo"] * k * 1.01, 1.0) for k in (1, 2, 3)], "signal_id long, freq double, amp double")
    said = {x["signal_id"]: x for x in bearing.diagnose_bearing(bearing.match_fault_tones(peaks, tones), tones).collect()}
    assert said[1]["diagnosis"] == "outer_race" and said[3]["diagnosis"] == "normal"
    orders = bearing.order_spectrum(captures).toPandas()
    assert set(orders.signal_id) == {1} and orders.loc[orders.amp.idxmax(), "order"] == pytest.approx(500 / 30)


def test_reading_scores_follow_the_fixed_scale(frame, table):
    got = health.score_readings(frame).toPandas().set_index("uid")["health_score"]
    t = table.dropna().set_index("uid")
    raw = (0.3 * (1 - t.torque_Nm / 80) + 0.4 * (1 - (t.tool_wear_min / 250).clip(upper=1))
           + 0.3 * (1 - (t.rotational_speed_rpm - 1400).clip(lower=0) / 600))
    assert len(got) == len(t)
    assert np.allclose(got.sort_index(), 100 * raw.clip(0, 1), atol=0.006)
