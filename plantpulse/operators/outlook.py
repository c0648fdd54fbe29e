"""Outlook per asset: expected health and failure risk of the coming days, learnt from earlier periods of the fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.columns import clip

DAYS = 30
LEARNT_PERIODS = 3
MIN_EXAMPLES = 50  # with fewer examples of a kind, plain averages are the better forecast
HEALTH_FEATURES = ["last_health", "mean_health", "recent_health", "log_scores"]
RISK_FEATURES = ["log_recent", "log_readings", "log_failures", "failure_rate", "mean_wear"]


def _per_period(facts: DataFrame, starts: list[dt.datetime], measures) -> DataFrame:
    """``measures(start)`` per asset for every start, one row each, from one aggregation of the facts."""
    wanted = [measures(F.lit(s).cast("timestamp")) for s in starts]
    flat = facts.groupBy("asset_id").agg(*[m.alias(f"{name}_{i}") for i, row in enumerate(wanted) for name, m in row.items()])
    return flat.select("asset_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("period"), *[F.col(f"{name}_{i}").alias(name) for name in row])
        for i, row in enumerate(wanted)])).alias("p")).select("asset_id", "p.*")


def _within(time: str, start: Column, first: int, last: int) -> Column:
    return (F.col(time) >= start + F.make_dt_interval(F.lit(first))) & (F.col(time) < start + F.make_dt_interval(F.lit(last)))


def reading_history(log: DataFrame, starts: list[dt.datetime]) -> DataFrame:
    """Readings and failures known at each start, and whether a failure was recorded in the days after it."""
    uid = log.groupBy("uid").agg(F.max(F.struct("ingested_at", "asset_id", "recorded_at", "machine_failure", "tool_wear_min")).alias("r"),
                                 F.min("ingested_at").alias("arrived")).select("r.*", "arrived")
    failed = F.col("machine_failure") == 1

    def measures(start):
        known = F.col("arrived") <= start
        return {"readings": F.count_if(known), "recent": F.count_if(known & _within("recorded_at", start, -DAYS, 0)),
                "failures": F.count_if(known & failed), "mean_wear": F.avg(F.when(known, F.col("tool_wear_min"))),
                "failed": F.max(F.when(failed & _within("recorded_at", start, 0, DAYS), 1.0).otherwise(0.0))}

    return _per_period(uid, starts, measures)


def score_history(scores: DataFrame, starts: list[dt.datetime]) -> DataFrame:
    """Last, mean and recent health known at each start, and the mean health of the days after it."""
    health = F.col("health_score")

    def measures(start):
        known = F.col("created_at") <= start
        return {"last_health": F.max_by("health_score", F.when(known, F.struct("score_date", "score_id"))),
                "mean_health": F.avg(F.when(known, health)), "scores": F.count_if(known),
                "recent_health": F.avg(F.when(known & _within("score_date", start, -3 * DAYS, 0), health)),
                "next_health": F.avg(F.when(_within("score_date", start, 0, DAYS), health))}

    return _per_period(scores, starts, measures)


def asset_outlook(log: DataFrame, scores: DataFrame, start: dt.datetime) -> DataFrame:
    """Expected mean health and probability of a failure in the 30 days from ``start``, per asset known by then.

    The models learn from the three periods before it, with what was known when each began.
    Rows that arrived after ``start`` are not used at all. Assets without a score have no
    expected health.
    """
    starts = [start - dt.timedelta(days=DAYS * i) for i in range(LEARNT_PERIODS + 1)]
    now = F.lit(start).cast("timestamp")
    known = reading_history(log.where(F.col("ingested_at") <= now), starts).join(
        score_history(scores.where((F.col("created_at") <= now) & ~F.col("health_status").eqNullSafe("Unknown")), starts),
        ["asset_id", "period"], "full")
    counts = ["readings", "recent", "failures", "scores", "failed", "mean_wear"]
    known = known.fillna(0, counts).where((F.col("period") == 0) | (F.col("readings") + F.col("scores") > 0))
    known = known.withColumns({
        "recent_health": F.coalesce("recent_health", "mean_health"), "log_scores": F.log1p("scores"),
        "log_recent": F.log1p("recent"), "log_readings": F.log1p("readings"), "log_failures": F.log1p("failures"),
        "failure_rate": (F.col("failures") + 1) / (F.col("readings") + 20)}).persist()
    current, past = known.where("period = 0"), known.where("period > 0")
    return (_with_risk(_with_health(current, past), past)
            .select("asset_id", "last_health", "expected_health", "failure_risk"))


def _with_health(current: DataFrame, past: DataFrame) -> DataFrame:
    examples = past.where("last_health is not null and next_health is not null")
    if examples.count() < MIN_EXAMPLES:
        return current.withColumn("expected_health", clip("mean_health", 0.0, 100.0))
    model = Pipeline(stages=[VectorAssembler(inputCols=HEALTH_FEATURES, outputCol="health_inputs"),
                             LinearRegression(featuresCol="health_inputs", labelCol="next_health", predictionCol="forecast",
                                              regParam=0.1)]).fit(examples)
    scored = model.transform(current.where("last_health is not null")).select("asset_id", "forecast")
    return current.join(scored, "asset_id", "left").withColumn("expected_health", clip("forecast", 0.0, 100.0))


def _with_risk(current: DataFrame, past: DataFrame) -> DataFrame:
    seen = past.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("failed"), F.lit(0.0)).alias("failed")).first()
    if min(seen["failed"], seen["n"] - seen["failed"]) < MIN_EXAMPLES:
        return current.withColumn("failure_risk", F.lit((seen["failed"] + 1) / (seen["n"] + 2)))
    model = Pipeline(stages=[VectorAssembler(inputCols=RISK_FEATURES, outputCol="risk_inputs"),
                             LogisticRegression(featuresCol="risk_inputs", labelCol="failed", regParam=0.001)]).fit(past)
    return model.transform(current).withColumn("failure_risk", vector_to_array("probability")[1])
