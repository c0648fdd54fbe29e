"""Alert selection and the outbox: one message per alerted asset and delivery channel.

The sent-alert log is the suppression state: an asset already alerted on the
calendar day of its latest score is not alerted again, and the outbox write is an
anti-joined append, so a rerun sends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.fleet import latest_score
from plantpulse.operators.health import FEATURE_ACTIONS

PRIORITY = {"Critical": "HIGH", "Degraded": "MEDIUM", "Warning": "LOW"}
COLOURS = {"HIGH": "#d9534f", "MEDIUM": "#f0ad4e", "LOW": "#5bc0de", "INFO": "#777777"}


def priority_of(status) -> F.Column:
    s = F.col(status) if isinstance(status, str) else status
    expr = F.lit("INFO")
    for st, p in reversed(list(PRIORITY.items())):
        expr = F.when(s == st, F.lit(p)).otherwise(expr)
    return expr


def select_alerts(scores: DataFrame, assets: DataFrame, sent: DataFrame,
                  statuses=("Critical", "Degraded")) -> DataFrame:
    """Assets whose one latest score has an alerting status and no alert sent on that score's date."""
    last = latest_score(scores, ["score_id", "score_date", "health_score", "health_status", "fault_type"])
    cand = last.where(F.col("health_status").isin(*statuses)).withColumn("_day", F.to_date("score_date"))
    already = sent.select("asset_id", F.to_date("sent_at").alias("_day")).distinct()
    fresh = cand.join(already, ["asset_id", "_day"], "left_anti")
    named = fresh.join(assets.select("asset_id", "asset_name"), "asset_id", "left")
    return named.select("asset_id", F.coalesce("asset_name", "asset_id").alias("asset_name"), "score_id",
                        "score_date", "health_score", "health_status", "fault_type",
                        priority_of("health_status").alias("priority"))


def alert_outbox(alerts: DataFrame, channels=("email", "slack")) -> DataFrame:
    """One outbox row per alert and channel, with subject, colour and a JSON payload."""
    subject = F.format_string("[%s] Asset alert - %s is %s (score: %.1f)", F.col("priority"), F.col("asset_name"),
                              F.col("health_status"), F.round("health_score", 1))
    colour = F.element_at(F.create_map(*[x for k, v in COLOURS.items() for x in (F.lit(k), F.lit(v))]),
                          F.col("priority"))
    out = alerts.select("*", F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel"))
    out = out.withColumns({"subject": subject, "colour": colour})
    payload = F.to_json(F.struct("asset_id", "asset_name", "health_status", "health_score", "priority",
                                 F.date_format("score_date", "yyyy-MM-dd'T'HH:mm:ss").alias("score_date"),
                                 "subject", "colour", "channel"))
    return out.withColumn("payload", payload)


def pending_messages(alerts: DataFrame, channels=("log", "email", "slack", "teams")) -> DataFrame:
    """Messages ready for delivery, with the fault found and the action to take."""
    named = F.when(F.col("fault_type") != "", F.col("fault_type")).otherwise("Unknown")
    action = F.when(F.col("health_status") == "Critical", FEATURE_ACTIONS["Critical"]).otherwise(FEATURE_ACTIONS["Degraded"])
    return alert_outbox(alerts, channels).withColumns({"fault_type": named, "action": action}).drop("colour", "payload")
