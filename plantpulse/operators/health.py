"""Health scoring, status, maintenance actions and reading scoring.

Three scoring regimes are kept apart, as they answer different questions:

* ``score_readings``: a fixed scale from torque, tool wear and overspeed, needing no
  fitted statistics, so a batch and a stream give the same score for a reading;
* ``score_readings_simple``: the dashboard's equal-weight variant;
* ``feature_health``: vibration components scaled over the batch, combined with
  weights renormalised over the components present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.config import DEFAULTS, PROCESS_SENSORS
from plantpulse.functions import columns as C

# Actions on the fixed reading scale; {F} is the fault type.
READING_ACTIONS = {
    "Good": "Continue routine monitoring per PM schedule.",
    "Warning": "Elevated indicators ({F}). Increase monitoring frequency.",
    "Degraded": "Degradation detected ({F}). Schedule maintenance within 2 weeks.",
    "Critical": "CRITICAL: {F} fault detected. Immediate inspection required.",
}

# Actions for vibration-based health.
FEATURE_ACTIONS = {
    "Good": "Continue routine monitoring per PM schedule.",
    "Warning_kurtosis": "Elevated kurtosis detected — inspect bearings at next opportunity.",
    "Warning": "Increase vibration check frequency. Monitor trend.",
    "Degraded_crest": "High crest factor — probable bearing impacting. Schedule bearing inspection.",
    "Degraded": "Asset showing signs of degradation. Schedule maintenance within 2 weeks.",
    "Critical": "CRITICAL: Immediate inspection required. Consider shutting down asset.",
}


def _fill(template: str, fault) -> F.Column:
    before, _, after = template.partition("{F}")
    return F.concat(F.lit(before), fault, F.lit(after)) if "{F}" in template else F.lit(template)


def reading_action(status, fault) -> F.Column:
    s = C.col(status)
    f = C.col(fault)
    return (F.when(s == "Good", _fill(READING_ACTIONS["Good"], f))
            .when(s == "Warning", _fill(READING_ACTIONS["Warning"], f))
            .when(s == "Degraded", _fill(READING_ACTIONS["Degraded"], f))
            .otherwise(_fill(READING_ACTIONS["Critical"], f)))


def recommend_action(status="health_status", kurtosis="kurtosis", crest="crest_factor") -> F.Column:
    """Maintenance action from status, with bearing hints from kurtosis and crest factor."""
    s, k, c = C.col(status), C.col(kurtosis), C.col(crest)
    return (F.when(s == "Good", F.lit(FEATURE_ACTIONS["Good"]))
            .when((s == "Warning") & (k > 6), F.lit(FEATURE_ACTIONS["Warning_kurtosis"]))
            .when(s == "Warning", F.lit(FEATURE_ACTIONS["Warning"]))
            .when((s == "Degraded") & (c > 8), F.lit(FEATURE_ACTIONS["Degraded_crest"]))
            .when(s == "Degraded", F.lit(FEATURE_ACTIONS["Degraded"]))
            .otherwise(F.lit(FEATURE_ACTIONS["Critical"])))


def score_readings(readings: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    """Fixed-scale health, status, action, power and temperature difference per complete reading.

    ``predictions`` (uid, predicted_fault, fault_confidence) supplies the fault type
    when a classifier has run; without it the fault is ``Normal`` at confidence 0.75.
    """
    d = readings.where(C.all_not_null(PROCESS_SENSORS)).withColumn("_raw", C.fixed_scale_health())
    if predictions is not None:
        d = d.join(predictions.select("uid", F.col("predicted_fault").alias("fault_type"),
                                      F.col("fault_confidence").alias("confidence")), "uid", "left")
        d = d.withColumns({"fault_type": F.coalesce("fault_type", F.lit("Normal")),
                           "confidence": F.coalesce("confidence", F.lit(0.75))})
    else:
        d = d.withColumns({"fault_type": F.lit("Normal"), "confidence": F.lit(0.75)})
    d = d.withColumn("health_status", C.health_status("_raw"))
    return d.select(
        "uid", "asset_id", F.round("_raw", 2).alias("health_score"), "health_status", "fault_type", "confidence",
        reading_action("health_status", "fault_type").alias("recommendation"),
        F.round(C.power_w(), 2).alias("power_W"), F.round(C.temp_diff_k(), 2).alias("temp_diff_K"))


def score_readings_simple(readings: DataFrame) -> DataFrame:
    """Equal-weight variant with wear scaled to 100 minutes and a rule-based fault guess."""
    d = readings.where(C.all_not_null(PROCESS_SENSORS))
    t, w, r = F.col("torque_Nm"), F.col("tool_wear_min"), F.col("rotational_speed_rpm")
    mean = ((1 - t / 80.0) + (1 - F.least(w / 100.0, F.lit(1.0))) + (1 - F.greatest(r - 1400.0, F.lit(0.0)) / 600.0)) / 3
    score = C.clip(100.0 * mean, 0.0, 100.0)
    return d.select("uid", score.alias("health_score"),
                    C.health_status(score).alias("health_status"),
                    F.when((w < 150) & (t < 60), "Normal").otherwise("HDF").alias("fault_type"),
                    F.lit(78.4).alias("confidence"))


def fit_component_ranges(df: DataFrame, columns=("rms", "kurtosis", "crest_factor")) -> dict:
    row = df.agg(*[F.min(c).alias(f"min_{c}") for c in columns], *[F.max(c).alias(f"max_{c}") for c in columns]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}


def component_scores(df: DataFrame, ranges: dict | None = None,
                     names=(("rms", "rms_score"), ("kurtosis", "kurtosis_score"), ("crest_factor", "crest_score"))
                     ) -> DataFrame:
    """``1 - minmax`` of each vibration feature over the batch (or fitted ranges); a constant column gives 1."""
    ranges = ranges or fit_component_ranges(df, [c for c, _ in names])
    out = {}
    for c, name in names:
        lo, hi = ranges[c]
        if lo is None or hi == lo:
            out[name] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(F.lit(1.0))
        else:
            out[name] = 1.0 - (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def combine_health(df: DataFrame, weights: dict | None = None) -> DataFrame:
    """Weighted health 0-100 over the component columns present, weights renormalised to them."""
    weights = weights or DEFAULTS.health_weights
    present = {k: v for k, v in weights.items() if k in df.columns}
    total = sum(present.values())
    if not present:
        return df
    raw = sum(F.col(k) * v for k, v in present.items()) / total
    return df.withColumn("health_score", 100.0 * C.clip(raw, 0.0, 1.0))


def feature_health(features: DataFrame) -> DataFrame:
    """Health, status and action per feature record from batch-scaled RMS, kurtosis and crest factor."""
    d = combine_health(component_scores(features), {k: v for k, v in DEFAULTS.health_weights.items()
                                                    if k != "anomaly_score"})
    d = d.withColumn("health_status", C.health_status("health_score"))
    return d.select("feature_id", "inspection_id", "rms_score", "kurtosis_score", "crest_score", "health_score",
                    "health_status", recommend_action().alias("recommendation"))
