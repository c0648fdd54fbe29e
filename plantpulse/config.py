"""Frozen defaults of the maintenance jobs, in one place."""

from __future__ import annotations

from dataclasses import dataclass, field

# The five process sensors, in the order used by every report and check.
PROCESS_SENSORS = ("air_temp_K", "process_temp_K", "rotational_speed_rpm", "torque_Nm", "tool_wear_min")

# The seven sensor doubles of a reading.
SENSOR_DOUBLES = PROCESS_SENSORS + ("current_A", "vibration_velocity")

# Failure-mode flags in label priority order: the first set flag names the fault.
FAULT_FLAGS = ("TWF", "HDF", "PWF", "OSF", "RNF")

# The six fault labels a classifier predicts.
FAULT_LABELS = ("HDF", "Normal", "OSF", "PWF", "RNF", "TWF")

# Inclusive input limits of a valid reading.
SENSOR_LIMITS = {
    "air_temp_K": (280.0, 320.0),
    "process_temp_K": (290.0, 330.0),
    "rotational_speed_rpm": (500.0, 3000.0),
    "torque_Nm": (0.0, 100.0),
    "tool_wear_min": (0.0, 300.0),
}

# Health status thresholds: Good at 80 or more, Warning at 60, Degraded at 40, else Critical.
STATUS_THRESHOLDS = (("Good", 80.0), ("Warning", 60.0), ("Degraded", 40.0))

# Bearing catalogue in lookup order: model, rolling elements, element diameter (mm),
# pitch diameter (mm), contact angle (degrees).
BEARING_CATALOGUE = (
    ("6205", 9, 7.94, 38.5, 0.0),
    ("6206", 9, 9.53, 46.0, 0.0),
    ("6207", 9, 11.11, 52.0, 0.0),
    ("6305", 7, 10.32, 42.0, 0.0),
    ("6306", 8, 11.11, 48.5, 0.0),
    ("6308", 8, 15.08, 63.5, 0.0),
    ("6310", 8, 19.05, 80.0, 0.0),
    ("22210", 14, 12.70, 72.0, 15.0),
)

# Failure modes: flag, description, severity.
FAILURE_MODES = (
    ("TWF", "Tool wear failure", "High"),
    ("HDF", "Heat dissipation failure", "High"),
    ("PWF", "Power failure", "High"),
    ("OSF", "Overstrain failure", "Medium"),
    ("RNF", "Random failure", "Low"),
)


@dataclass(frozen=True)
class Defaults:
    """Tunable defaults of the pipeline stages."""

    segment_window: int = 512
    segment_overlap: float = 0.5
    rolling_window: int = 50
    iqr_factor: float = 3.0
    forest_trees: int = 100
    forest_depth: int = 10
    seed: int = 42
    anomaly_trees: int = 100
    anomaly_sample: int = 256
    contamination: float = 0.05
    health_weights: dict = field(default_factory=lambda: {
        "rms_score": 0.25, "kurtosis_score": 0.25, "crest_score": 0.20, "anomaly_score": 0.30})
    failure_threshold: float = 40.0
    min_episode: int = 3
    minutes_per_obs: float = 60.0
    mttr_minutes: float = 240.0


DEFAULTS = Defaults()
