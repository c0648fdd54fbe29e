"""Bearing diagnostics: catalogue lookup, defect frequencies, tone matching and severity.

The catalogue lookup is a column expression over the eight catalogue entries (no
join). Tone matching joins each capture's few spectral peaks or spectrum bins to
its own defect targets on ``signal_id`` with a band predicate, so the join is an
equi-join per capture and never a Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.config import BEARING_CATALOGUE
from plantpulse.operators import signal as S

FAMILIES = ("BPFO", "BPFI", "BSF", "FTF")
DIAGNOSIS_NAMES = {"BPFO": "outer_race", "BPFI": "inner_race", "BSF": "ball", "FTF": "cage"}


def normalised_model(col: str = "bearing_model") -> F.Column:
    """Upper-case, with 'SKF', spaces and hyphens removed."""
    return F.regexp_replace(F.regexp_replace(F.upper(F.col(col)), "SKF", ""), "[ -]", "")


def catalogue_match(col: str = "bearing_model") -> F.Column:
    """The first catalogue model contained in the normalised name, or containing it; NULL when none or empty."""
    norm = normalised_model(col)
    expr = F.lit(None).cast("string")
    for model, *_ in reversed(BEARING_CATALOGUE):
        hit = (F.instr(norm, model) > 0) | (F.instr(F.lit(model), norm) > 0)
        expr = F.when(hit, F.lit(model)).otherwise(expr)
    return F.when(F.col(col).isNull() | (norm == ""), F.lit(None).cast("string")).otherwise(expr)


def _geometry(model: F.Column, index: int, cast: str) -> F.Column:
    pairs = []
    for entry in BEARING_CATALOGUE:
        pairs += [F.lit(entry[0]), F.lit(entry[index])]
    return F.element_at(F.create_map(*pairs), model).cast(cast)


def bearing_lookup(assets: DataFrame) -> DataFrame:
    """Each asset's catalogue geometry: model, rolling elements, element and pitch diameter, contact angle."""
    m = catalogue_match()
    return assets.select("asset_id", m.alias("model")).select(
        "asset_id", "model", _geometry(F.col("model"), 1, "int").alias("n_balls"),
        _geometry(F.col("model"), 2, "double").alias("ball_mm"),
        _geometry(F.col("model"), 3, "double").alias("pitch_mm"),
        _geometry(F.col("model"), 4, "double").alias("angle_deg"))


def fault_frequencies(captures: DataFrame, assets: DataFrame) -> DataFrame:
    """BPFO, BPFI, BSF, FTF (4 decimals) and shaft frequency per capture with speed and a known bearing."""
    geo = bearing_lookup(assets).where(F.col("model").isNotNull())
    c = captures.where(F.col("shaft_rpm").isNotNull()).select("signal_id", "asset_id", "shaft_rpm")
    j = c.join(geo, "asset_id", "inner")
    f = F.col("shaft_rpm") / 60.0
    r = F.col("ball_mm") / F.col("pitch_mm") * F.cos(F.radians("angle_deg"))
    n = F.col("n_balls")
    return j.select(
        "signal_id", f.alias("shaft_hz"),
        F.round(f * n / 2 * (1 - r), 4).alias("bpfo"), F.round(f * n / 2 * (1 + r), 4).alias("bpfi"),
        F.round(f * F.col("pitch_mm") / (2 * F.col("ball_mm")) * (1 - r * r), 4).alias("bsf"),
        F.round(f / 2 * (1 - r), 4).alias("ftf"))


def _targets(freqs: DataFrame, families=FAMILIES, harmonics: int = 3, shaft: bool = False) -> DataFrame:
    fams = [F.struct(F.lit(name).alias("family"), F.col(name.lower()).alias("base")) for name in families]
    if shaft:
        fams.append(F.struct(F.lit("SHAFT").alias("family"), F.col("shaft_hz").alias("base")))
    t = freqs.select("signal_id", "shaft_hz", F.explode(F.array(*fams)).alias("_f"),
                     F.explode(F.sequence(F.lit(1), F.lit(harmonics))).alias("harmonic"))
    return t.select("signal_id", "shaft_hz", "_f.family", F.col("harmonic").cast("int").alias("harmonic"),
                    (F.col("_f.base") * F.col("harmonic")).alias("target_hz"))


def fault_harmonics(freqs: DataFrame, harmonics: int = 5) -> DataFrame:
    t = _targets(freqs, harmonics=harmonics)
    return t.select("signal_id", "family", "harmonic", F.col("target_hz").alias("hz"),
                    (F.col("target_hz") * 60).alias("cpm"),
                    F.round(F.col("target_hz") / F.col("shaft_hz"), 3).alias("order"))


def match_fault_tones(peaks: DataFrame, freqs: DataFrame, tolerance_pct: float = 5.0,
                      harmonics: int = 3) -> DataFrame:
    """For each defect and shaft harmonic, the strongest peak within the tolerance (lower frequency on ties)."""
    t = _targets(freqs, harmonics=harmonics, shaft=True)
    tol = tolerance_pct / 100.0
    j = t.join(peaks, "signal_id").where(F.abs(F.col("freq") - F.col("target_hz")) <= tol * F.col("target_hz"))
    best = j.groupBy("signal_id", "family", "harmonic", "target_hz").agg(
        F.max_by(F.struct("freq", "amp"), F.struct("amp", -F.col("freq"))).alias("_b"))
    return best.select("signal_id", "family", "harmonic", "target_hz", F.col("_b.freq").alias("peak_hz"),
                       F.col("_b.amp").alias("amp"),
                       (100 * (F.col("_b.freq") - F.col("target_hz")) / F.col("target_hz")).alias("deviation_pct"))


def diagnose_bearing(matches: DataFrame, freqs: DataFrame, harmonics: int = 3) -> DataFrame:
    """Defect family with most matched harmonics (ties BPFO, BPFI, BSF, FTF) and its confidence."""
    m = matches.where(F.col("family") != "SHAFT")
    prio = F.when(F.col("family") == "BPFO", 4).when(F.col("family") == "BPFI", 3).when(
        F.col("family") == "BSF", 2).otherwise(1)
    per = m.groupBy("signal_id", "family").agg(F.count(F.lit(1)).alias("c"))
    g = per.groupBy("signal_id").agg(
        F.max_by(F.struct("family", "c"), F.struct("c", prio)).alias("_top"),
        F.count(F.lit(1)).alias("_fams"), F.sum("c").alias("n_tones"))
    name = F.lit(None).cast("string")
    for fam in reversed(FAMILIES):
        name = F.when(F.col("_top.family") == fam, F.lit(DIAGNOSIS_NAMES[fam])).otherwise(name)
    conf = F.least(F.lit(1.0), F.col("_top.c") / (F.col("_fams") * harmonics + 1e-9))
    diag = g.select("signal_id", name.alias("diagnosis"), conf.alias("confidence"),
                    F.col("n_tones").cast("int").alias("n_tones"))
    return (freqs.select("signal_id").join(diag, "signal_id", "left")
            .select("signal_id", F.coalesce("diagnosis", F.lit("normal")).alias("diagnosis"),
                    F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
                    F.coalesce("n_tones", F.lit(0)).alias("n_tones")))


def order_spectrum(captures: DataFrame, max_order: float = 20.0) -> DataFrame:
    spec = S.fft_spectrum(captures.where(F.col("shaft_rpm").isNotNull()), "shaft_rpm")
    o = F.col("freq") / (F.col("shaft_rpm") / 60.0)
    return spec.select("signal_id", "k", o.alias("order"), "amp").where((F.col("order") > 0) &
                                                                        (F.col("order") <= max_order))


def bearing_features(spectrum: DataFrame, freqs: DataFrame, diagnosis: DataFrame, band_pct: float = 5.0) -> DataFrame:
    """Defect-band energies and peaks per capture, with tone count and diagnosis."""
    j = spectrum.join(freqs, "signal_id")
    lo, hi = 1 - band_pct / 100.0, 1 + band_pct / 100.0

    def inband(c):
        return (F.col("freq") >= lo * F.col(c)) & (F.col("freq") <= hi * F.col(c))

    g = j.groupBy("signal_id").agg(
        *[F.sum(F.when(inband(c), F.col("amp") * F.col("amp")).otherwise(0.0)).alias(f"energy_{c}")
          for c in ("bpfo", "bpfi", "bsf", "ftf")],
        *[F.coalesce(F.max(F.when(inband(c), F.col("amp"))), F.lit(0.0)).alias(f"peak_{c}")
          for c in ("bpfo", "bpfi", "bsf")])
    return (freqs.select("signal_id").join(g, "signal_id", "left").join(diagnosis, "signal_id", "left")
            .select("signal_id", *[F.coalesce(f"energy_{c}", F.lit(0.0)).alias(f"energy_{c}")
                                   for c in ("bpfo", "bpfi", "bsf", "ftf")],
                    *[F.coalesce(f"peak_{c}", F.lit(0.0)).alias(f"peak_{c}") for c in ("bpfo", "bpfi", "bsf")],
                    "n_tones", "diagnosis", "confidence"))


def envelope_tones(env_spectrum: DataFrame, freqs: DataFrame, threshold: float = 0.01, band_pct: float = 5.0,
                   harmonics: int = 3) -> DataFrame:
    """Defect harmonics whose largest envelope amplitude within the band reaches ``threshold``."""
    t = _targets(freqs, harmonics=harmonics)
    tol = band_pct / 100.0
    j = t.join(env_spectrum, "signal_id").where(F.abs(F.col("freq") - F.col("target_hz")) <= tol * F.col("target_hz"))
    best = j.groupBy("signal_id", "family", "harmonic").agg(F.max("amp").alias("amp"))
    n = best.groupBy("signal_id").agg(F.count_if(F.col("amp") >= threshold).alias("n_tones"))
    with_env = env_spectrum.select("signal_id").distinct()
    return (freqs.select("signal_id").join(with_env, "signal_id", "left_semi").join(n, "signal_id", "left")
            .select("signal_id", F.coalesce("n_tones", F.lit(0)).cast("int").alias("n_tones")))


def bearing_severity(time_feats: DataFrame, tones: DataFrame) -> DataFrame:
    """Weighted 0-100 severity from kurtosis, crest factor and envelope tone count."""
    j = time_feats.join(tones, "signal_id")

    def clip100(c):
        return F.least(F.greatest(c, F.lit(0.0)), F.lit(100.0))

    k = clip100(100 * (1 - (F.col("kurtosis") - 1) / 9))
    c = clip100(100 * (1 - (F.col("crest_factor") - 1.4) / 10))
    t = clip100(100 * (1 - F.col("n_tones") / 12.0))
    score = 0.30 * k + 0.25 * c + 0.45 * t
    cls = F.when(score >= 80, "HEALTHY").when(score >= 60, "WARNING").when(score >= 40, "DEGRADED").otherwise("FAULT")
    return j.select("signal_id", score.alias("severity_score"), cls.alias("severity"))
