"""Column expressions shared by the operators. All of them stay inside Spark's code generation."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantpulse.config import FAULT_FLAGS, PROCESS_SENSORS, SENSOR_LIMITS, STATUS_THRESHOLDS


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fault_label(flags=FAULT_FLAGS, default: str = "Normal") -> Column:
    """The first failure-mode flag equal to 1, in priority order, else ``default``."""
    expr = F.lit(default)
    for flag in reversed(flags):
        expr = F.when(F.col(flag) == 1, F.lit(flag)).otherwise(expr)
    return expr


def failure_mode(flags=FAULT_FLAGS) -> Column:
    """Like :func:`fault_label` but NULL when no flag is set."""
    expr = F.lit(None).cast("string")
    for flag in reversed(flags):
        expr = F.when(F.col(flag) == 1, F.lit(flag)).otherwise(expr)
    return expr


def health_status(score) -> Column:
    """Good at 80 or more, Warning at 60, Degraded at 40, else Critical (NULL and NaN included)."""
    s = col(score)
    expr = F.lit("Critical")
    for name, lo in reversed(STATUS_THRESHOLDS):
        expr = F.when(~F.isnan(s) & (s >= lo), F.lit(name)).otherwise(expr)
    return expr


def power_w(torque="torque_Nm", rpm="rotational_speed_rpm") -> Column:
    """Mechanical power in watts from torque (N m) and speed (rpm)."""
    return col(torque) * col(rpm) * F.lit(2.0 * math.pi / 60.0)


def temp_diff_k(process="process_temp_K", air="air_temp_K") -> Column:
    return col(process) - col(air)


def clip(c, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (``least``/``greatest`` alone would turn it into a bound)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def fixed_scale_health(torque="torque_Nm", wear="tool_wear_min", rpm="rotational_speed_rpm") -> Column:
    """Model-free health score on the fixed scale: torque, tool wear and overspeed components, 0-100."""
    t, w, r = col(torque), col(wear), col(rpm)
    raw = (F.lit(0.3) * (1 - t / 80.0)
           + F.lit(0.4) * (1 - F.least(w / 250.0, F.lit(1.0)))
           + F.lit(0.3) * (1 - F.greatest(r - 1400.0, F.lit(0.0)) / 600.0))
    # least/greatest skip NULL, so a missing input must be caught before they run.
    missing = t.isNull() | w.isNull() | r.isNull()
    return F.when(missing, F.lit(None).cast("double")).otherwise(100.0 * clip(raw, 0.0, 1.0))


def limit_violations(limits: dict = SENSOR_LIMITS, fields=PROCESS_SENSORS) -> Column:
    """Names of the fields that are NULL or outside their inclusive limits, in field order."""
    parts = []
    for f in fields:
        lo, hi = limits[f]
        c = F.col(f)
        bad = c.isNull() | F.isnan(c) | (c < lo) | (c > hi)
        parts.append(F.when(bad, F.lit(f)))
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def all_valid(limits: dict = SENSOR_LIMITS, fields=PROCESS_SENSORS) -> Column:
    """True when every field is non-null and within its inclusive limits."""
    conds = []
    for f in fields:
        lo, hi = limits[f]
        c = F.col(f)
        conds.append(c.isNotNull() & ~F.isnan(c) & (c >= lo) & (c <= hi))
    return reduce(lambda a, b: a & b, conds)


def all_not_null(fields) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields])


def safe_div(a, b, fill=None) -> Column:
    """a / b, or ``fill`` when b is zero or NULL (no ANSI division error)."""
    res = F.try_divide(col(a), col(b))
    if fill is None:
        return res
    return F.when(col(b).isNull() | (col(b) == 0), F.lit(fill)).otherwise(res)


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates or timestamps), truncated toward zero."""
    secs = F.unix_micros(F.to_timestamp(col(later))) - F.unix_micros(F.to_timestamp(col(earlier)))
    return (secs / 86_400_000_000).cast("long").cast("int")
