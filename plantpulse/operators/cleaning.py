"""Cleaning, validation and projections of the reading log.

Fitted statistics (medians, min/max, mean/deviation) are computed by one
aggregate, returned to the driver as a handful of numbers and applied as
literals, so the apply step is a narrow projection inside code generation.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.config import PROCESS_SENSORS, SENSOR_DOUBLES
from plantpulse.functions import columns as C
from plantpulse.functions.quantiles import exact_quantiles


def latest_delivery(log: DataFrame) -> DataFrame:
    """One row per ``uid``: the delivery with the greatest ``ingested_at``.

    Identical re-deliveries collapse and a later corrected re-send replaces the
    earlier one. ``max`` of a struct led by ``ingested_at`` is a partial aggregate
    (map-side combine) with a deterministic tie-break on the remaining columns.
    """
    others = [c for c in log.columns if c not in ("uid", "ingested_at")]
    return (log.groupBy("uid").agg(F.max(F.struct("ingested_at", *others)).alias("_r"))
            .select("uid", *[F.col(f"_r.{c}").alias(c) for c in log.columns if c != "uid"])
            .select(*log.columns))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) are kept once."""
    return df.dropDuplicates()


def save_stats(spark: SparkSession, stats: dict, path: str | None) -> DataFrame:
    """Write fitted per-column statistics as a small table (one row per column)."""
    names = sorted({k for v in stats.values() for k in v})
    rows = [(c, *[None if v.get(n) is None else float(v.get(n)) for n in names]) for c, v in stats.items()]
    sdf = spark.createDataFrame(rows, ["column", *names])
    if path:
        sdf.coalesce(1).write.mode("overwrite").parquet(path)
    return sdf


def fit_impute(df: DataFrame, columns: Sequence[str] = SENSOR_DOUBLES, strategy: str = "median") -> dict:
    """Per-column fill value: the exact median (default) or the mean of non-null values."""
    if strategy == "median":
        q = exact_quantiles(df, columns, [0.5])
        return {c: {"fill": q.get((c, 0.5))} for c in columns}
    if strategy == "mean":
        row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
        return {c: {"fill": row[c]} for c in columns}
    raise ValueError(f"unknown strategy {strategy!r}")


def apply_impute(df: DataFrame, stats: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(s["fill"]).cast("double"))
                           for c, s in stats.items() if s["fill"] is not None})


def impute_missing(df: DataFrame, columns: Sequence[str] = SENSOR_DOUBLES, strategy: str = "median") -> DataFrame:
    return apply_impute(df, fit_impute(df, columns, strategy))


def drop_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(how="all", subset=list(columns))


def fit_iqr(df: DataFrame, columns: Sequence[str] = PROCESS_SENSORS, factor: float = 3.0) -> dict:
    q = exact_quantiles(df, columns, [0.25, 0.75])
    out = {}
    for c in columns:
        q1, q3 = q.get((c, 0.25)), q.get((c, 0.75))
        if q1 is None:
            out[c] = {"low": None, "high": None}
        else:
            out[c] = {"low": q1 - factor * (q3 - q1), "high": q3 + factor * (q3 - q1)}
    return out


def outlier_flag(bounds: dict):
    """True when any column lies strictly outside its bounds; NULL is never an outlier."""
    conds = [(F.col(c) < b["low"]) | (F.col(c) > b["high"]) for c, b in bounds.items() if b["low"] is not None]
    if not conds:
        return F.lit(False)
    return F.coalesce(F.greatest(*[F.coalesce(x, F.lit(False)) for x in conds]) if len(conds) > 1
                      else F.coalesce(conds[0], F.lit(False)), F.lit(False))


def flag_outliers_iqr(df: DataFrame, columns: Sequence[str] = PROCESS_SENSORS, factor: float = 3.0) -> DataFrame:
    return df.withColumn("is_outlier", outlier_flag(fit_iqr(df, columns, factor)))


def fit_minmax(df: DataFrame, columns: Sequence[str] = PROCESS_SENSORS) -> dict:
    row = df.agg(*[F.min(c).alias(f"min_{c}") for c in columns], *[F.max(c).alias(f"max_{c}") for c in columns]).first()
    return {c: {"min": row[f"min_{c}"], "max": row[f"max_{c}"]} for c in columns}


def apply_minmax(df: DataFrame, stats: dict) -> DataFrame:
    out = {}
    for c, s in stats.items():
        lo, hi = s["min"], s["max"]
        if lo is None:
            continue
        out[c] = F.lit(0.0) if hi == lo else (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
        out[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(out[c])
    return df.withColumns(out)


def fit_standard(df: DataFrame, columns: Sequence[str] = PROCESS_SENSORS) -> dict:
    row = df.agg(*[F.avg(c).alias(f"mean_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"sd_{c}") for c in columns]).first()
    return {c: {"mean": row[f"mean_{c}"], "sd": row[f"sd_{c}"]} for c in columns}


def apply_standard(df: DataFrame, stats: dict, null_as: float | None = None) -> DataFrame:
    out = {}
    for c, s in stats.items():
        m, sd = s["mean"], s["sd"]
        x = F.col(c) if null_as is None else F.coalesce(F.col(c), F.lit(null_as))
        if m is None:
            out[c] = x
            continue
        z = F.lit(0.0) if not sd else (x - F.lit(m)) / F.lit(sd)
        out[c] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(z)
    return df.withColumns(out)


def derive_tabular_features(df: DataFrame) -> DataFrame:
    """Power (W), temperature difference (K), the single fault label and the binary label."""
    return df.withColumns({
        "power_W": C.power_w(),
        "temp_diff_K": C.temp_diff_k(),
        "fault_type": C.fault_label(),
        "label_binary": F.when(F.col("machine_failure") == 1, "Fault").otherwise("Normal"),
    })


def proxy_vibration(df: DataFrame) -> DataFrame:
    """Stand-in vibration features from speed and torque, scaled by fleet maxima."""
    row = df.agg(F.max("rotational_speed_rpm").alias("m_rpm"), F.max("torque_Nm").alias("m_tq")).first()
    m_rpm, m_tq = row["m_rpm"], row["m_tq"]
    kurt = 4.0 * F.col("torque_Nm") / F.lit((m_tq or 0.0) + 1e-9)
    return df.withColumns({
        "rms": F.try_divide(F.col("rotational_speed_rpm"), F.lit(m_rpm)),
        "kurtosis": kurt,
        "crest_factor": 1.5 * kurt,
    })


def check_ranges(df: DataFrame) -> DataFrame:
    """Adds ``violations`` (NULL or out-of-limit fields, in field order) and ``ok``."""
    return df.withColumn("violations", C.limit_violations()).withColumn("ok", F.size("violations") == 0)


def validate_table(name: str, df: DataFrame, required: Sequence[str], min_rows: int = 1) -> DataFrame:
    """Rule report for one table: minimum rows, and each required column present and not all NULL."""
    present = [c for c in required if c in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in present]).first()
    rules = [(name, "min_rows", row["_rows"] >= min_rows, int(row["_rows"]))]
    for c in required:
        n = int(row[c]) if c in present else 0
        rules.append((name, f"column:{c}", c in present and n > 0, n))
    return df.sparkSession.createDataFrame(rules, "table_name string, rule string, ok boolean, detail bigint")


class ValidationError(RuntimeError):
    pass


def require_valid(report: DataFrame) -> DataFrame:
    """Fail the run when any rule of a validation report fails."""
    failed = report.where(~F.col("ok")).collect()
    if failed:
        raise ValidationError("; ".join(f"{r['table_name']}:{r['rule']}" for r in failed))
    return report


MODEL_FEATURES = PROCESS_SENSORS + ("power_W", "temp_diff_K")


def feature_matrix(df: DataFrame) -> DataFrame:
    """Model input: the feature array with NULL and NaN read as 0, the label and its alphabetical code."""
    d = df.withColumns({"power_W": C.power_w(), "temp_diff_K": C.temp_diff_k(), "label": C.fault_label()})
    feats = F.array(*[F.when(F.col(c).isNull() | F.isnan(c), 0.0).otherwise(F.col(c)) for c in MODEL_FEATURES])
    labels = sorted(r[0] for r in d.select("label").distinct().collect())
    code = F.lit(None).cast("int")
    for i, lab in reversed(list(enumerate(labels))):
        code = F.when(F.col("label") == lab, F.lit(i)).otherwise(code)
    return d.select("uid", feats.alias("features"), "label", code.alias("label_index"))


def cross_features(df: DataFrame, columns: Sequence[str] = PROCESS_SENSORS) -> DataFrame:
    """Long form of pairwise ratio ``a/(|b|+1e-9)`` and product ``a*b`` for each ordered pair a before b."""
    pairs = list(itertools.combinations(columns, 2))
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                             (F.col(a) / (F.abs(F.col(b)) + 1e-9)).alias("ratio"),
                             (F.col(a) * F.col(b)).alias("product")) for a, b in pairs])
    return df.select("uid", F.explode(arr).alias("_p")).select("uid", "_p.*")


def clean_readings(log: DataFrame, stats_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """The cleaning stage: dedupe, median fill, IQR flag, derive, then min-max scale the process sensors."""
    # The fitting passes (medians, quartiles, min/max) all read the deduplicated rows.
    base = drop_duplicates(log).persist(StorageLevel.MEMORY_AND_DISK)
    d = base
    fills = fit_impute(d, SENSOR_DOUBLES, "median")
    d = apply_impute(d, fills)
    bounds = fit_iqr(d, PROCESS_SENSORS, 3.0)
    d = d.withColumns({"is_outlier": outlier_flag(bounds), "power_W": C.power_w(), "temp_diff_K": C.temp_diff_k(),
                       "fault_type": C.fault_label()})
    scale = fit_minmax(d, PROCESS_SENSORS)
    d = apply_minmax(d, scale)
    if stats_path:
        stats = {c: dict(fills.get(c, {}), **scale.get(c, {})) for c in SENSOR_DOUBLES}
        save_stats(log.sparkSession, stats, stats_path)
    out = d.select("uid", "asset_id", "recorded_at", "ingested_at", *SENSOR_DOUBLES, "is_outlier", "power_W",
                   "temp_diff_K", "fault_type")
    if out_path:
        out.write.mode("overwrite").parquet(out_path)
        base.unpersist()
        return log.sparkSession.read.parquet(out_path)
    return out
