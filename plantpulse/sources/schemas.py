"""Declared schemas of the maintenance store and the raw reading log."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SENSOR_LOG = _struct(
    ("uid", _L), ("product_id", _S), ("type", _S), ("asset_id", _S), ("inspection_id", _L),
    ("recorded_at", _TS), ("ingested_at", _TS),
    ("air_temp_K", _D), ("process_temp_K", _D), ("rotational_speed_rpm", _D), ("torque_Nm", _D),
    ("tool_wear_min", _D), ("current_A", _D), ("vibration_velocity", _D),
    ("machine_failure", _I), ("TWF", _I), ("HDF", _I), ("PWF", _I), ("OSF", _I), ("RNF", _I),
)

ASSETS = _struct(
    ("asset_id", _S), ("asset_name", _S), ("asset_type", _S), ("location", _S), ("manufacturer", _S),
    ("install_date", _DT), ("rated_power_kW", _D), ("rated_speed_rpm", _D), ("bearing_model", _S),
    ("notes", _S), ("created_at", _TS),
)

INSPECTIONS = _struct(
    ("inspection_id", _L), ("asset_id", _S), ("inspect_date", _TS), ("inspector", _S), ("method", _S),
    ("condition_found", _S), ("notes", _S), ("created_at", _TS),
)

FEATURE_RECORDS = _struct(
    ("feature_id", _L), ("inspection_id", _L), ("rms", _D), ("kurtosis", _D), ("crest_factor", _D),
    ("peak_to_peak", _D), ("skewness", _D), ("variance_val", _D), ("fft_peak_freq", _D),
    ("fft_peak_amp", _D), ("band_energy_low", _D), ("band_energy_mid", _D), ("band_energy_high", _D),
    ("spectral_entropy", _D), ("created_at", _TS),
)

HEALTH_SCORES = _struct(
    ("score_id", _L), ("asset_id", _S), ("inspection_id", _L), ("score_date", _TS), ("health_score", _D),
    ("health_status", _S), ("anomaly_score", _D), ("fault_type", _S), ("fault_confidence", _D),
    ("created_at", _TS),
)

RECOMMENDATIONS = _struct(
    ("rec_id", _L), ("asset_id", _S), ("score_id", _L), ("rec_date", _TS), ("priority", _S), ("action", _S),
    ("due_date", _DT), ("status", _S), ("closed_date", _TS), ("closed_by", _S), ("notes", _S),
    ("created_at", _TS),
)

VIBRATION_CAPTURES = _struct(
    ("signal_id", _L), ("asset_id", _S), ("captured_at", _TS), ("channel", _I), ("fs", _D),
    ("shaft_rpm", _D), ("samples", T.ArrayType(_D, True)), ("fault_label", _S),
)

VIBRATION_FILES = _struct(("file_path", _S), ("test_run", _S), ("content", _S))

ALERT_LOG = _struct(
    ("alert_id", _L), ("asset_id", _S), ("sent_at", _TS), ("channel", _S), ("priority", _S),
    ("health_status", _S), ("subject", _S),
)

MODEL_RUNS = _struct(
    ("run_id", _L), ("model_type", _S), ("version", _I), ("created_at", _TS),
    ("metrics", T.MapType(_S, _D, True)), ("params", _S), ("stage", _S),
)

TUNING_TRIALS = _struct(
    ("trial_id", _L), ("study", _S), ("trial_number", _I), ("model_type", _S), ("state", _S), ("value", _D),
    ("n_estimators", _I), ("max_depth", _I), ("min_samples_leaf", _I), ("max_features", _S),
    ("class_weight", _S), ("learning_rate", _D), ("subsample", _D), ("started_at", _TS),
)

TABLES = {
    "sensor_log": SENSOR_LOG,
    "assets": ASSETS,
    "inspections": INSPECTIONS,
    "feature_records": FEATURE_RECORDS,
    "health_scores": HEALTH_SCORES,
    "recommendations": RECOMMENDATIONS,
    "vibration_captures": VIBRATION_CAPTURES,
    "vibration_files": VIBRATION_FILES,
    "alert_log": ALERT_LOG,
    "model_runs": MODEL_RUNS,
    "tuning_trials": TUNING_TRIALS,
}
