"""Repairing a stored readings table with corrections that arrived after a reading was accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.config import PROCESS_SENSORS
from plantpulse.functions import columns as C

COMPARED = ("asset_id", "recorded_at", *PROCESS_SENSORS)


def late_changes(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """The stored readings whose latest delivery says otherwise, with both versions.

    ``change`` is 'withdrawn' if the latest delivery is not valid, 'corrected' if it is valid
    but differs in machine, time or a process sensor. ``latest`` has one row per uid.
    """
    old = stored.select("uid", F.struct(*COMPARED).alias("old"))
    new = latest.select("uid", F.struct("ingested_at", *COMPARED).alias("new"), C.limit_violations().alias("violations"))
    differs = ~F.struct(*[F.col(f"old.{c}") for c in COMPARED]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in COMPARED]))
    change = F.when(F.size("violations") > 0, "withdrawn").when(differs, "corrected")
    return old.join(new, "uid").withColumn("change", change).where(F.col("change").isNotNull())


def health_changes(changes: DataFrame) -> DataFrame:
    """Fixed-scale health and status before and after each change; withdrawn readings have none after it."""
    def health(version):
        return C.fixed_scale_health(*[F.col(f"{version}.{c}") for c in ("torque_Nm", "tool_wear_min", "rotational_speed_rpm")])

    stays = F.col("change") == "corrected"
    return changes.select("uid", "change", F.round(health("old"), 2).alias("old_health"),
                          F.when(stays, F.round(health("new"), 2)).alias("new_health"),
                          C.health_status(health("old")).alias("old_status"),
                          F.when(stays, C.health_status(health("new"))).alias("new_status"))


def repaired(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored readings with every change applied: corrected rows replaced, withdrawn ones gone."""
    kept = stored.join(changes.select("uid"), "uid", "left_anti")
    return kept.unionByName(changes.where("change = 'corrected'").select("uid", "new.*").select(*stored.columns))
