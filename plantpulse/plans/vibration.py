"""Vibration capture jobs: segmentation, features, spectra, envelopes and bearing diagnosis."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import bearing as B
from plantpulse.operators import diagnosis as D
from plantpulse.operators import rig
from plantpulse.operators import signal as S
from plantpulse.plans.readings import output_folder
from plantpulse.sources.tables import Store


def _captures(spark: SparkSession, base: str) -> DataFrame:
    return Store(spark, base).vibration_captures


def segment_signal(spark: SparkSession, base: str) -> DataFrame:
    return S.segment_signal(_captures(spark, base)).select("signal_id", "segment", "samples")


def time_features(spark: SparkSession, base: str) -> DataFrame:
    return S.time_features(_captures(spark, base))


def fft_spectrum(spark: SparkSession, base: str) -> DataFrame:
    return S.fft_spectrum(_captures(spark, base))


def fft_spectrum_padded(spark: SparkSession, base: str) -> DataFrame:
    return S.fft_spectrum_padded(_captures(spark, base))


def spectral_features(spark: SparkSession, base: str) -> DataFrame:
    return S.spectral_features(_captures(spark, base))


def envelope_spectrum(spark: SparkSession, base: str) -> DataFrame:
    return S.envelope_spectrum(_captures(spark, base))


def spectrogram(spark: SparkSession, base: str) -> DataFrame:
    return S.spectrogram(_captures(spark, base))


def vibration_feature_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Segment every capture, compute twelve features per segment and write the feature table."""
    out = out or output_folder(spark, "vibration_feature_run", base)
    path = os.path.join(out, "segment_features")
    S.segment_features(_captures(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vibration_condition(spark: SparkSession, base: str) -> DataFrame:
    return S.vibration_condition(_captures(spark, base))


def spectral_peaks(spark: SparkSession, base: str) -> DataFrame:
    return S.spectral_peaks(_captures(spark, base))


def bearing_lookup(spark: SparkSession, base: str) -> DataFrame:
    return B.bearing_lookup(Store(spark, base).assets)


def fault_frequencies(spark: SparkSession, base: str) -> DataFrame:
    s = Store(spark, base)
    return B.fault_frequencies(s.vibration_captures, s.assets)


def fault_harmonics(spark: SparkSession, base: str) -> DataFrame:
    return B.fault_harmonics(fault_frequencies(spark, base))


def match_fault_tones(spark: SparkSession, base: str) -> DataFrame:
    freqs = fault_frequencies(spark, base)
    caps = _captures(spark, base).join(freqs.select("signal_id"), "signal_id", "left_semi")
    return B.match_fault_tones(S.spectral_peaks(caps), freqs)


def diagnose_bearing(spark: SparkSession, base: str) -> DataFrame:
    return B.diagnose_bearing(match_fault_tones(spark, base), fault_frequencies(spark, base))


def order_spectrum(spark: SparkSession, base: str) -> DataFrame:
    return B.order_spectrum(_captures(spark, base))


def bearing_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The bearing feature table: band energies, peaks, tone count and diagnosis per capture (written)."""
    out = out or output_folder(spark, "bearing_features", base)
    freqs = fault_frequencies(spark, base)
    caps = _captures(spark, base).join(freqs.select("signal_id"), "signal_id", "left_semi")
    table = B.bearing_features(S.fft_spectrum(caps), freqs, diagnose_bearing(spark, base))
    path = os.path.join(out, "bearing_features")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def envelope_tones(spark: SparkSession, base: str) -> DataFrame:
    freqs = fault_frequencies(spark, base)
    caps = _captures(spark, base).join(freqs.select("signal_id"), "signal_id", "left_semi")
    return B.envelope_tones(S.envelope_spectrum(caps), freqs)


def bearing_severity(spark: SparkSession, base: str) -> DataFrame:
    return B.bearing_severity(S.time_features(_captures(spark, base)), envelope_tones(spark, base))


def rig_history_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Degradation history of run-to-failure tests: features, condition and growth since the start, written as a table."""
    out = out or output_folder(spark, "rig_history_run", base)
    features, history = os.path.join(out, "features"), os.path.join(out, "history")
    rig.channel_features(Store(spark, base).vibration_files).write.mode("overwrite").parquet(features)
    rig.with_growth(spark.read.parquet(features)).write.mode("overwrite").parquet(history)
    return spark.read.parquet(history)


def vibration_classifier_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Train a bearing-fault forest on the segments of labelled captures, save it with its test report, diagnose all captures."""
    out = out or output_folder(spark, "vibration_classifier_run", base)
    path = os.path.join(out, "segment_features")
    S.segment_features(_captures(spark, base)).write.mode("overwrite").parquet(path)
    return D.diagnose_captures(spark.read.parquet(path), os.path.join(out, "model"), os.path.join(out, "test_report"))
