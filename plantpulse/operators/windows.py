"""Ordered per-asset window features over readings and scores.

Every frame counts rows and one observation is enough for a value; deviations are
sample deviations. All of them run on :mod:`plantpulse.operators.sequence`, so an
asset holding a large share of the readings is split into bounded chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.config import PROCESS_SENSORS
from plantpulse.functions import columns as C
from plantpulse.operators import sequence as seq

READING_ORDER = ("recorded_at", "uid")
SCORE_ORDER = ("score_date", "score_id")


def rolling_stats(readings: DataFrame, columns: Sequence[str] = PROCESS_SENSORS, window: int = 50,
                  keys: Sequence[str] = ("asset_id",), order: Sequence[str] = READING_ORDER,
                  chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Trailing ``window``-row mean, deviation (0 when undefined) and maximum of each column."""
    numbered = seq.number_rows(readings, keys, order)

    def build(framed, ordered):
        out = {}
        for c in columns:
            out[f"{c}_roll_mean"] = F.avg(c).over(framed)
            out[f"{c}_roll_std"] = F.coalesce(F.stddev_samp(c).over(framed), F.lit(0.0))
            out[f"{c}_roll_max"] = F.max(c).over(framed)
        return out

    return seq.windowed(numbered, keys, window - 1, 0, build, chunk_rows).drop(seq.POS)


def rolling_multi(readings: DataFrame, column: str = "torque_Nm", widths: Sequence[int] = (10, 50, 200),
                  keys: Sequence[str] = ("asset_id",), order: Sequence[str] = READING_ORDER,
                  chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rolling mean, deviation, max and min per width, with first and second differences, in long form."""
    numbered = seq.number_rows(readings.select("uid", *keys, *[o for o in order if o != "uid"], column),
                               keys, order)
    widths = list(widths)

    def build(framed, ordered):
        x = F.col(column)
        lag1, lag2 = F.lag(column, 1).over(ordered), F.lag(column, 2).over(ordered)
        out = {"diff1": F.coalesce(x - lag1, F.lit(0.0)), "diff2": F.coalesce(x - 2 * lag1 + lag2, F.lit(0.0))}
        for w in widths:
            fr = ordered.rowsBetween(-(w - 1), 0)
            out[f"_m{w}"] = F.struct(F.lit(w).alias("width"), F.avg(column).over(fr).alias("roll_mean"),
                                     F.coalesce(F.stddev_samp(column).over(fr), F.lit(0.0)).alias("roll_std"),
                                     F.max(column).over(fr).alias("roll_max"),
                                     F.min(column).over(fr).alias("roll_min"))
        return out

    w = seq.windowed(numbered, keys, max(max(widths) - 1, 2), 0, build, chunk_rows)
    return (w.select("uid", "diff1", "diff2", F.explode(F.array(*[f"_m{x}" for x in widths])).alias("_m"))
            .select("uid", F.col("_m.width").cast("int").alias("width"), "_m.roll_mean", "_m.roll_std",
                    "_m.roll_max", "_m.roll_min", "diff1", "diff2"))


def physical_features(readings: DataFrame, keys: Sequence[str] = ("asset_id",),
                      order: Sequence[str] = READING_ORDER, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Power variability, torque ripple, temperature rise, specific energy and wear rate per reading."""
    d = readings.withColumns({"_power": C.power_w(), "_tdiff": C.temp_diff_k()})
    numbered = seq.number_rows(d, keys, order)

    def cv(c, fr):
        return F.coalesce(F.stddev_samp(c).over(fr) / (F.abs(F.avg(c).over(fr)) + 1e-9), F.lit(0.0))

    def build(framed, ordered):
        wear = F.col("tool_wear_min")
        wl1, wl2 = F.lag("tool_wear_min", 1).over(ordered), F.lag("tool_wear_min", 2).over(ordered)
        rate = F.coalesce(wear - wl1, F.lit(0.0))
        prev_rate = F.when(F.lag(seq.POS, 1).over(ordered).isNull(), F.lit(None).cast("double")).otherwise(
            F.coalesce(wl1 - wl2, F.lit(0.0)))
        return {
            "power_cv50": cv("_power", ordered.rowsBetween(-49, 0)),
            "torque_ripple": cv("torque_Nm", ordered.rowsBetween(-19, 0)),
            "temp_diff_rate": F.coalesce(F.col("_tdiff") - F.lag("_tdiff", 1).over(ordered), F.lit(0.0)),
            "specific_energy": F.col("_power") / (F.col("rotational_speed_rpm") + 1e-9),
            "wear_rate": rate,
            "wear_rate2": F.coalesce(rate - prev_rate, F.lit(0.0)),
        }

    w = seq.windowed(numbered, keys, 49, 0, build, chunk_rows)
    return w.select("uid", "power_cv50", "torque_ripple", "temp_diff_rate", "specific_energy", "wear_rate",
                    "wear_rate2")


def moving_average(scores: DataFrame, width: int = 10, value: str = "health_score",
                   keys: Sequence[str] = ("asset_id",), order: Sequence[str] = SCORE_ORDER,
                   chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Centred mean over offsets ``-(w div 2)`` to ``(w-1) div 2``, clipped to the key's rows."""
    before, after = width // 2, (width - 1) // 2
    numbered = seq.number_rows(scores.select("score_id", *keys, *[o for o in order if o != "score_id"], value),
                               keys, order)
    w = seq.windowed(numbered, keys, before, after, lambda framed, ordered: {"ma": F.avg(value).over(framed)},
                     chunk_rows)
    return w.select("score_id", *keys, "ma")


def rolling_zscore(readings: DataFrame, column: str = "torque_Nm", window: int = 50,
                   keys: Sequence[str] = ("asset_id",), order: Sequence[str] = READING_ORDER,
                   chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Trailing z-score of ``column``: the key's first row gives 0; zero deviation or NULL gives NULL."""
    numbered = seq.number_rows(readings.select("uid", *keys, *[o for o in order if o != "uid"], column),
                               keys, order)

    def build(framed, ordered):
        # An undefined deviation (fewer than two values, e.g. the first row) counts as 1.
        sd = F.coalesce(F.stddev_samp(column).over(framed), F.lit(1.0))
        x = F.col(column)
        return {"z": F.when(x.isNull() | (sd == 0), F.lit(None).cast("double"))
                .otherwise((x - F.avg(column).over(framed)) / sd)}

    return seq.windowed(numbered, keys, window - 1, 0, build, chunk_rows).select("uid", "z")


def forward_fill(readings: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("asset_id",),
                 order: Sequence[str] = READING_ORDER, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Carry each key's last known value forward over NULLs; leading NULLs stay NULL."""
    numbered = seq.number_rows(readings, keys, order)
    return seq.carry_forward(numbered, keys, columns, chunk_rows).drop(seq.POS)
