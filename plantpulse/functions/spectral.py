"""NumPy kernels for one vibration capture: spectra, band-pass envelope, spectrogram frames, peaks.

They run inside Arrow-batched pandas UDFs, one capture (at most a few thousand
samples) per call, so Spark distributes the captures and the kernels stay small.
"""

from __future__ import annotations

import math

import numpy as np


def amplitude_spectrum(x: np.ndarray) -> np.ndarray:
    """One-sided amplitude |DFT_k| * 2 / N for k = 0 .. N//2, no taper, every bin doubled."""
    n = len(x)
    return np.abs(np.fft.rfft(x)) * 2.0 / n


def padded_spectrum(x: np.ndarray) -> np.ndarray:
    """Zero-pad to the next power of two L; |DFT_k|/N, doubled only for 0 < k < L/2."""
    n = len(x)
    size = 1 << max(0, (n - 1).bit_length())
    a = np.abs(np.fft.rfft(x, size)) / n
    if len(a) > 2:
        a[1:-1] *= 2.0
    return a


def butterworth_bandpass_gain(freqs: np.ndarray, fs: float, low: float, high: float, order: int = 4) -> np.ndarray:
    """Squared magnitude of a digital Butterworth band-pass (bilinear design) at ``freqs``.

    Running such a filter forward and backward applies exactly this squared gain
    with zero phase, which is what is applied here in the frequency domain.
    """
    w = np.tan(np.pi * np.clip(freqs, 0, fs / 2) / fs)
    w1, w2 = math.tan(math.pi * low / fs), math.tan(math.pi * high / fs)
    w0sq, bw = w1 * w2, w2 - w1
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (w * w - w0sq) / (w * bw)
    ratio = np.where(w == 0, np.inf, ratio)
    return 1.0 / (1.0 + ratio ** (2 * order))


def envelope(x: np.ndarray, fs: float, low: float = 2000.0, high: float = 8000.0, order: int = 4) -> np.ndarray:
    """Magnitude of the analytic signal of the zero-phase band-passed capture."""
    n = len(x)
    spec = np.fft.fft(x)
    freqs = np.abs(np.fft.fftfreq(n, d=1.0 / fs))
    spec = spec * butterworth_bandpass_gain(freqs, fs, low, high, order)
    h = np.zeros(n)
    if n % 2 == 0:
        h[0] = h[n // 2] = 1.0
        h[1:n // 2] = 2.0
    else:
        h[0] = 1.0
        h[1:(n + 1) // 2] = 2.0
    return np.abs(np.fft.ifft(spec * h))


def tukey(m: int, alpha: float = 0.25, periodic: bool = True) -> np.ndarray:
    """Tukey (tapered cosine) window; the periodic form suits spectral frames."""
    size = m + 1 if periodic else m
    if alpha <= 0:
        w = np.ones(size)
    else:
        n = np.arange(size)
        edge = alpha * (size - 1) / 2.0
        w = np.ones(size)
        left = n < edge
        right = n > (size - 1) - edge
        w[left] = 0.5 * (1 + np.cos(np.pi * (n[left] / edge - 1)))
        w[right] = 0.5 * (1 + np.cos(np.pi * ((n[right] - (size - 1)) / edge + 1)))
    return w[:m] if periodic else w


def psd_frames(x: np.ndarray, fs: float, nperseg: int = 512, noverlap: int = 256, alpha: float = 0.25) -> np.ndarray:
    """One-sided power density of each full frame: mean removed, Tukey taper; rows are frames."""
    step = nperseg - noverlap
    count = (len(x) - nperseg) // step + 1 if len(x) >= nperseg else 0
    if count <= 0:
        return np.zeros((0, nperseg // 2 + 1))
    idx = np.arange(nperseg)[None, :] + step * np.arange(count)[:, None]
    frames = x[idx]
    frames = frames - frames.mean(axis=1, keepdims=True)
    win = tukey(nperseg, alpha)
    spec = np.abs(np.fft.rfft(frames * win, axis=1)) ** 2 / (fs * np.sum(win * win))
    if nperseg % 2 == 0:
        spec[:, 1:-1] *= 2.0
    else:
        spec[:, 1:] *= 2.0
    return spec


def local_peaks(a: np.ndarray) -> np.ndarray:
    """Indices of strict local maxima; a flat top counts once, at its middle; ends are never peaks."""
    peaks = []
    i, n = 1, len(a)
    while i < n - 1:
        if a[i - 1] < a[i]:
            j = i
            while j + 1 < n - 1 and a[j + 1] == a[i]:
                j += 1
            if a[j + 1] < a[i]:
                peaks.append((i + j) // 2)
                i = j + 1
                continue
            i = j + 1
            continue
        i += 1
    return np.asarray(peaks, dtype=int)


def prominences(a: np.ndarray, peaks: np.ndarray) -> np.ndarray:
    """Height of each peak above the higher of the lowest points on each side before a taller bin."""
    out = np.empty(len(peaks))
    for t, p in enumerate(peaks):
        h = a[p]
        i = p
        left_min = h
        while i >= 0 and a[i] <= h:
            left_min = min(left_min, a[i])
            i -= 1
        i = p
        right_min = h
        while i < len(a) and a[i] <= h:
            right_min = min(right_min, a[i])
            i += 1
        out[t] = h - max(left_min, right_min)
    return out


def top_peaks(x: np.ndarray, fs: float, n_peaks: int = 10, min_freq: float = 5.0):
    """(freq, amp) of the strongest prominent spectral peaks at or above ``min_freq``.

    Prominence must reach half the population deviation of the bins considered;
    with no such peak the largest bins are taken. Ties go to the lower frequency.
    """
    n = len(x)
    amp = amplitude_spectrum(x)
    freqs = np.arange(len(amp)) * fs / n
    mask = freqs >= min_freq
    f, a = freqs[mask], amp[mask]
    if len(a) == 0:
        return [], []
    pk = local_peaks(a)
    if len(pk):
        pr = prominences(a, pk)
        pk = pk[pr >= a.std() * 0.5]
    if len(pk) == 0:
        pk = np.arange(len(a))
    order = np.lexsort((f[pk], -a[pk]))
    sel = pk[order][:n_peaks]
    return list(np.round(f[sel], 2)), list(np.round(a[sel], 6))


def moments(x: np.ndarray) -> dict:
    """Time-domain indicators: RMS, Pearson kurtosis, skewness, crest factor, peak-to-peak, variance."""
    m = x.mean()
    d = x - m
    m2 = np.mean(d * d)
    rms = math.sqrt(np.mean(x * x))
    return {
        "rms": rms,
        "kurtosis": float(np.mean(d ** 4) / m2 ** 2) if m2 > 0 else None,
        "skewness": float(np.mean(d ** 3) / m2 ** 1.5) if m2 > 0 else None,
        "crest_factor": float(np.max(np.abs(x)) / rms) if rms > 0 else 0.0,
        "peak_to_peak": float(x.max() - x.min()),
        "variance": float(m2),
    }


def spectral_summary(x: np.ndarray, fs: float) -> dict:
    """Peak frequency and amplitude, three band energies (0-10, 10-40, 40-100% of Nyquist) and entropy."""
    n = len(x)
    a = amplitude_spectrum(x)
    f = np.arange(len(a)) * fs / n
    k = int(np.argmax(a))
    nyq = fs / 2.0
    p2 = a * a

    def band(lo, hi):
        return float(p2[(f >= lo) & (f <= hi)].sum())

    p = p2 / (p2.sum() + 1e-12)
    return {
        "fft_peak_freq": float(f[k]), "fft_peak_amp": float(a[k]),
        "band_energy_low": band(0, 0.1 * nyq), "band_energy_mid": band(0.1 * nyq, 0.4 * nyq),
        "band_energy_high": band(0.4 * nyq, nyq),
        "spectral_entropy": float(-(p * np.log2(p + 1e-12)).sum()),
    }
