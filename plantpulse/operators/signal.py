"""Signal processing over a table of vibration captures (signal_id, fs, samples array).

Segmentation and time-domain indicators are array expressions that stay in the
JVM. Spectra, envelopes and spectrogram frames need an FFT, so one Arrow-batched
pandas UDF per capture computes the whole array and Spark explodes it into rows;
every capture crosses to Python once per result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions import spectral as K

_ARR = T.ArrayType(T.DoubleType())


@F.pandas_udf(_ARR)
def amplitude_udf(samples: pd.Series) -> pd.Series:
    return pd.Series([K.amplitude_spectrum(np.asarray(x, dtype=float)) for x in samples])


@F.pandas_udf(_ARR)
def padded_udf(samples: pd.Series) -> pd.Series:
    return pd.Series([K.padded_spectrum(np.asarray(x, dtype=float)) for x in samples])


@F.pandas_udf(_ARR)
def envelope_spectrum_udf(samples: pd.Series, fs: pd.Series) -> pd.Series:
    out = []
    for x, rate in zip(samples, fs):
        env = K.envelope(np.asarray(x, dtype=float), float(rate))
        out.append(K.amplitude_spectrum(env))
    return pd.Series(out)


@F.pandas_udf(T.ArrayType(_ARR))
def psd_frames_udf(samples: pd.Series, fs: pd.Series) -> pd.Series:
    return pd.Series([K.psd_frames(np.asarray(x, dtype=float), float(r)).tolist() for x, r in zip(samples, fs)])


# Exploding a deterministic result makes the optimizer add a filter that computes it a second time.
amplitude_udf, padded_udf = amplitude_udf.asNondeterministic(), padded_udf.asNondeterministic()
envelope_spectrum_udf, psd_frames_udf = envelope_spectrum_udf.asNondeterministic(), psd_frames_udf.asNondeterministic()


SPECTRAL_STRUCT = T.StructType([T.StructField(n, T.DoubleType()) for n in (
    "fft_peak_freq", "fft_peak_amp", "band_energy_low", "band_energy_mid", "band_energy_high", "spectral_entropy")])


@F.pandas_udf(SPECTRAL_STRUCT)
def spectral_udf(samples: pd.Series, fs: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([K.spectral_summary(np.asarray(x, dtype=float), float(r)) for x, r in zip(samples, fs)],
                        columns=SPECTRAL_STRUCT.fieldNames())


SEGMENT_FEATURES = T.StructType([T.StructField(n, T.DoubleType()) for n in (
    "rms", "kurtosis", "crest_factor", "peak_to_peak", "skewness", "variance", "fft_peak_freq", "fft_peak_amp",
    "band_energy_low", "band_energy_mid", "band_energy_high", "spectral_entropy")])


@F.pandas_udf(SEGMENT_FEATURES)
def segment_features_udf(samples: pd.Series, fs: pd.Series) -> pd.DataFrame:
    """Six time-domain and six spectral features per segment; one FFT per segment."""
    rows = []
    for x, r in zip(samples, fs):
        x = np.asarray(x, dtype=float)
        rows.append({**K.moments(x), **K.spectral_summary(x, float(r))})
    return pd.DataFrame(rows, columns=SEGMENT_FEATURES.fieldNames())


PEAKS = T.StructType([T.StructField("freq", _ARR), T.StructField("amp", _ARR)])


@F.pandas_udf(PEAKS)
def peaks_udf(samples: pd.Series, fs: pd.Series) -> pd.DataFrame:
    out = [K.top_peaks(np.asarray(x, dtype=float), float(r)) for x, r in zip(samples, fs)]
    return pd.DataFrame({"freq": [o[0] for o in out], "amp": [o[1] for o in out]})


def n_samples() -> Column:
    return F.size("samples")


def segment_signal(captures: DataFrame, window: int = 512, overlap: float = 0.5) -> DataFrame:
    """Full windows of ``window`` samples every ``int(window*(1-overlap))`` samples, in order."""
    step = int(window * (1 - overlap))
    n = n_samples()
    count = F.floor((n - window) / step).cast("int") + 1
    seg = F.when(n >= window, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return (captures.select("signal_id", "samples", "fs", "fault_label", F.explode(seg).alias("segment"))
            .select("signal_id", F.col("segment").cast("int").alias("segment"),
                    F.slice("samples", F.col("segment") * step + 1, window).alias("samples"), "fs", "fault_label"))


def time_features(captures: DataFrame) -> DataFrame:
    """RMS, Pearson kurtosis, skewness, crest factor, peak-to-peak and population variance per capture.

    Evaluated with array higher-order functions, without leaving the JVM.
    """
    x = "samples"
    n = n_samples().cast("double")
    mean = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v) / n
    d = captures.where(n_samples() >= 1).select("signal_id", x, mean.alias("_m"), n.alias("_n"))

    def central(p):
        return F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.pow(v - F.col("_m"), p)) / F.col("_n")

    d = d.select("signal_id", x, "_n",
                 central(2).alias("_m2"), central(3).alias("_m3"), central(4).alias("_m4"),
                 F.sqrt(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v) / F.col("_n")).alias("rms"),
                 F.array_max(F.transform(x, lambda v: F.abs(v))).alias("_peak"),
                 (F.array_max(x) - F.array_min(x)).alias("peak_to_peak"))
    m2 = F.col("_m2")
    return d.select(
        "signal_id", "rms",
        F.when(m2 > 0, F.col("_m4") / (m2 * m2)).alias("kurtosis"),
        F.when(m2 > 0, F.col("_m3") / F.pow(m2, 1.5)).alias("skewness"),
        F.when(F.col("rms") > 0, F.col("_peak") / F.col("rms")).otherwise(0.0).alias("crest_factor"),
        "peak_to_peak", m2.alias("variance"))


def fft_spectrum(captures: DataFrame, *keep: str) -> DataFrame:
    """One-sided amplitude spectrum rows (signal_id, k, freq, amp) of captures with at least two samples.

    ``keep`` names columns of the capture to repeat on its rows.
    """
    c = captures.where(n_samples() >= 2).select("signal_id", "fs", *keep, n_samples().alias("_n"),
                                                amplitude_udf("samples").alias("_a"))
    return c.select("signal_id", "fs", *keep, "_n", F.posexplode("_a").alias("k", "amp")).select(
        "signal_id", *keep, F.col("k").cast("int").alias("k"), (F.col("k") * F.col("fs") / F.col("_n")).alias("freq"), "amp")


def fft_spectrum_padded(captures: DataFrame) -> DataFrame:
    """Zero-padded spectrum: bins k*fs/L for the next power of two L, DC and last bin not doubled."""
    c = captures.where(n_samples() >= 2).select("signal_id", "fs", padded_udf("samples").alias("_a"))
    size = (F.size("_a") - 1) * 2
    return c.select("signal_id", "fs", size.alias("_l"), F.posexplode("_a").alias("k", "amp")).select(
        "signal_id", F.col("k").cast("int").alias("k"), (F.col("k") * F.col("fs") / F.col("_l")).alias("freq"), "amp")


def spectral_features(captures: DataFrame) -> DataFrame:
    c = captures.where(n_samples() >= 2).select("signal_id", spectral_udf("samples", "fs").alias("_s"))
    return c.select("signal_id", "_s.*")


def envelope_spectrum(captures: DataFrame, max_freq: float = 1000.0, min_samples: int = 512,
                      min_fs: float = 16000.0) -> DataFrame:
    """Spectrum of the 2-8 kHz band-passed envelope, up to ``max_freq``."""
    c = (captures.where((n_samples() >= min_samples) & (F.col("fs") > min_fs))
         .select("signal_id", "fs", n_samples().alias("_n"), envelope_spectrum_udf("samples", "fs").alias("_a")))
    rows = c.select("signal_id", "fs", "_n", F.posexplode("_a").alias("k", "amp")).select(
        "signal_id", F.col("k").cast("int").alias("k"), (F.col("k") * F.col("fs") / F.col("_n")).alias("freq"), "amp")
    return rows.where(F.col("freq") <= max_freq)


def spectrogram(captures: DataFrame, nperseg: int = 512, noverlap: int = 256, max_freq: float = 1000.0) -> DataFrame:
    """Power density in dB per frame and bin up to ``max_freq``."""
    step = nperseg - noverlap
    c = captures.where(n_samples() >= nperseg).select("signal_id", "fs", psd_frames_udf("samples", "fs").alias("_f"))
    frames = c.select("signal_id", "fs", F.posexplode("_f").alias("frame", "_s"))
    bins = frames.select("signal_id", "fs", "frame", F.posexplode("_s").alias("k", "s"))
    return (bins.select("signal_id", F.col("frame").cast("int").alias("frame"),
                        ((F.col("frame") * step + nperseg / 2) / F.col("fs")).alias("time_s"),
                        (F.col("k") * F.col("fs") / nperseg).alias("freq"),
                        (10 * F.log10(F.col("s") + 1e-12)).alias("db"))
            .where(F.col("freq") <= max_freq))


def segment_features(captures: DataFrame, window: int = 512, overlap: float = 0.5) -> DataFrame:
    """Twelve condition features per half-overlapping segment, labelled by the capture's fault label."""
    seg = segment_signal(captures, window, overlap)
    return seg.select("signal_id", "segment", segment_features_udf("samples", "fs").alias("_f"),
                      F.col("fault_label").alias("label")).select("signal_id", "segment", "_f.*", "label")


def condition() -> Column:
    """CRITICAL when kurtosis > 6 or crest > 8; WARNING when kurtosis > 4 or crest > 5; else NORMAL."""
    k, c = F.coalesce(F.col("kurtosis"), F.lit(0.0)), F.col("crest_factor")
    return F.when((k > 6) | (c > 8), "CRITICAL").when((k > 4) | (c > 5), "WARNING").otherwise("NORMAL")


def vibration_condition(captures: DataFrame) -> DataFrame:
    return time_features(captures).select("signal_id", "kurtosis", "crest_factor", condition().alias("condition"))


def spectral_peaks(captures: DataFrame, n_peaks: int = 10, min_freq: float = 5.0) -> DataFrame:
    """Top prominent peaks per capture: (signal_id, rank, freq, amp)."""
    c = captures.where(n_samples() >= 16).select("signal_id", peaks_udf("samples", "fs").alias("_p"))
    z = c.select("signal_id", F.posexplode(F.arrays_zip("_p.freq", "_p.amp")).alias("r", "_z"))
    return z.select("signal_id", (F.col("r") + 1).cast("int").alias("rank"), F.col("_z.freq").alias("freq"),
                    F.col("_z.amp").alias("amp"))
