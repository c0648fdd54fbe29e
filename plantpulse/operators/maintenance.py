"""Maintenance actions: which assets need one now, and whether past ones helped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.operators import sequence as seq
from plantpulse.operators.fleet import latest_score
from plantpulse.operators.health import recommend_action

CALLING_STATUSES = ("Critical", "Degraded", "Warning")
DEGRADED_DAYS = 14


def due_actions(scores: DataFrame, assets: DataFrame, features: DataFrame, actions: DataFrame) -> DataFrame:
    """One action per registered asset whose latest score calls for one and that has no unfinished action.

    Any status other than 'Closed', NULL included, counts as unfinished. The text depends on
    the feature record of the score's inspection; without a record only the status decides.
    """
    last = latest_score(scores, ["score_id", "score_date", "health_status", "inspection_id"])
    unfinished = actions.where(~F.col("status").eqNullSafe("Closed")).select("asset_id").distinct()
    calling = (last.where(F.col("health_status").isin(*CALLING_STATUSES))
               .join(assets.select("asset_id").distinct(), "asset_id", "left_semi")
               .join(unfinished, "asset_id", "left_anti"))
    measured = seq.last_per_key(features.where(F.col("inspection_id").isNotNull()), ["inspection_id"], ["feature_id"],
                                ["kurtosis", "crest_factor"])
    day = F.to_date("score_date")
    return calling.join(measured, "inspection_id", "left").select(
        "asset_id", "score_id", "score_date",
        F.when(F.col("health_status") == "Critical", "High").otherwise("Medium").alias("priority"),
        recommend_action().alias("action"),
        F.when(F.col("health_status") == "Critical", day)
        .when(F.col("health_status") == "Degraded", F.date_add(day, DEGRADED_DAYS)).alias("due_date"))


def as_recommendations(due: DataFrame, schema) -> DataFrame:
    """Due actions as open rows of the recommendations table.

    The table numbers its own actions from 0 up; these take negative numbers that follow from the score.
    """
    score = F.col("score_id")
    rows = due.withColumns({"rec_id": F.when(score >= 0, -1 - 2 * score).otherwise(2 * score), "rec_date": F.col("score_date"),
                            "status": F.lit("Open"), "created_at": F.current_timestamp()})
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema])


def maintenance_effect(actions: DataFrame, scores: DataFrame, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Health before each closed action and at the first check after it.

    Scores and the two dates of each action form one sequence per asset. The latest score is
    carried forward to the recommendation, the next score backward to the closure, so neither
    an asset's history nor its actions are ever paired or gathered in one task.
    """
    closed = actions.where((F.col("status") == "Closed") & F.col("closed_date").isNotNull())
    known = scores.where(~F.col("health_status").eqNullSafe("Unknown") & F.col("score_date").isNotNull())
    nothing = F.lit(None).cast("struct<health_score:double,score_date:timestamp>")
    checks = known.select("asset_id", F.col("score_date").alias("at"), F.lit(0).alias("event"), F.col("score_id").alias("id"),
                          F.struct("health_score", "score_date").alias("score"))
    # At equal times an event follows the scores: they count as before it.
    events = closed.select("asset_id", "rec_id", F.explode(F.array(
        F.struct(F.col("rec_date").alias("at"), F.lit(1).alias("event")),
        F.struct(F.col("closed_date").alias("at"), F.lit(2).alias("event")))).alias("e"))
    events = events.where(F.col("e.at").isNotNull()).select("asset_id", "e.at", "e.event", F.col("rec_id").alias("id"),
                                                            nothing.alias("score"))
    line = seq.number_rows(checks.unionByName(events), ["asset_id"], ["at", "event", "id"])
    before = seq.carry_forward(line, ["asset_id"], ["score"], chunk_rows).where("event = 1")
    after = seq.carry_forward(line.withColumn(seq.POS, -F.col(seq.POS)), ["asset_id"], ["score"], chunk_rows).where("event = 2")
    found = (closed.select("rec_id", "asset_id", "action")
             .join(before.select(F.col("id").alias("rec_id"), F.col("score.health_score").alias("health_before")), "rec_id", "left")
             .join(after.select(F.col("id").alias("rec_id"), F.col("score.health_score").alias("health_after"),
                                F.col("score.score_date").alias("checked_at")), "rec_id", "left"))
    return found.select("rec_id", "asset_id", "action", "health_before", "health_after", "checked_at",
                        (F.col("health_after") - F.col("health_before")).alias("change"))
