"""What became of scaling actions: the log of sent requests against the decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.operators.actions import SCALE_TYPES
from capacity_engine.operators.timeline import observed_around


def succeeded() -> Column:
    """Whether a request was answered with a status of 200 to 299; no answer is no success."""
    return F.coalesce(F.col("status").between(200, 299), F.lit(False))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Attempts and distinct actions per service, status and error, all as stored."""
    keys = ["vnf_id", "status", "error"]
    per_action = outcomes.groupBy(*keys, "message_id", "scale_type").agg(F.count(F.lit(1)).alias("n"))
    return per_action.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("attempts"), F.count(F.lit(1)).alias("actions")
    )


def undelivered(actions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Actions (message_id, vnfid, scale_type, url) without a successful attempt, with the latest one."""
    tried = outcomes.groupBy("message_id", F.col("vnf_id").alias("vnfid"), "scale_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(succeeded()).alias("delivered"),
        F.max_by(F.struct("status", "error", "sent_ms"), F.struct("sent_ms", "outcome_id")).alias("last"),
    )
    joined = actions.join(tried, ["message_id", "vnfid", "scale_type"], "left")
    return joined.where(~F.coalesce("delivered", F.lit(False))).select(
        "message_id",
        "vnfid",
        "scale_type",
        "url",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.status").alias("last_status"),
        F.col("last.error").alias("last_error"),
        F.col("last.sent_ms").alias("last_ms"),
    )


def scaling_effect(outcomes: DataFrame, instances: DataFrame, horizon_minutes: int) -> DataFrame:
    """Each successful call with its service's instance count before it and one horizon later.

    ``worked`` is true when the count moved in the call's direction, null when either count is unknown.
    """
    calls = outcomes.where(succeeded() & F.col("scale_type").isin(*SCALE_TYPES)).select(
        "outcome_id", "vnf_id", "scale_type", "sent_ms"
    )
    probes = calls.select(
        F.col("outcome_id").alias("probe_id"),
        "vnf_id",
        F.col("sent_ms").alias("from_ms"),
        (F.col("sent_ms") + F.lit(horizon_minutes * 60_000)).alias("until_ms"),
    )
    counts = instances.groupBy("message_id", "vnf_id", "ts_ms").agg(F.count(F.lit(1)).alias("instances"))
    around = observed_around(probes, counts, "instances").select(
        F.col("probe_id").alias("outcome_id"),
        F.col("value_before").alias("instances_before"),
        F.col("value_after").alias("instances_after"),
    )
    grown = F.col("instances_after") - F.col("instances_before")
    return calls.join(around, "outcome_id", "left").withColumn(
        "worked", F.when(F.col("scale_type") == "up", grown > 0).otherwise(grown < 0)
    )
