"""The scaling vote: reactive and predictive up, down, and one decision per service.

Up is voted for a service when any of its instances runs above its
component's predicted CPU or memory (reactive), or when any of its
components is forecast to need more instances than it runs (predictive).
Down is voted when some component runs more instances than forecast and the
service is not voted up. Comparisons are strict, use the unrounded forecast
and are false when either side is null, so a component without a model never
votes.

The set-based operators (``reactive_up`` ... ``scale_down_set``) work on
scored instance rows. ``vote_components`` computes the same decisions from
one compact row per component, which is what the jobs use: a service's vote
needs only each component's instance count and highest readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_engine.operators.scoring import score_rows
from capacity_engine.operators.topology import component_rows

DEFAULT_VOTE_KEYS = ("message_id", "vnf_id")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def reactive_condition(cpu: str = "cpu", memory: str = "memory") -> Column:
    return _true(F.col(cpu) > F.col("predicted_cpu")) | _true(
        F.col(memory) > F.col("predicted_memory")
    )


def predictive_condition(count: str = "vnfc_count") -> Column:
    return _true(F.col("predicted_vnfcs") > F.col(count))


def down_condition(count: str = "vnfc_count") -> Column:
    return _true(F.col(count) > F.col("predicted_vnfcs"))


def reactive_up(scored: DataFrame, by: Sequence[str] = DEFAULT_VOTE_KEYS) -> DataFrame:
    """Keys with any instance strictly above its CPU or memory prediction."""
    return scored.where(reactive_condition()).select(*by).distinct()


def predictive_up(scored: DataFrame, by: Sequence[str] = DEFAULT_VOTE_KEYS) -> DataFrame:
    """Keys with any component forecast strictly above its current count."""
    return scored.where(predictive_condition()).select(*by).distinct()


def scale_up_set(scored: DataFrame, by: Sequence[str] = DEFAULT_VOTE_KEYS) -> DataFrame:
    """Distinct union of the reactive and predictive up keys."""
    return scored.where(reactive_condition() | predictive_condition()).select(*by).distinct()


def scale_down_set(scored: DataFrame, by: Sequence[str] = DEFAULT_VOTE_KEYS) -> DataFrame:
    """Keys with a component above its forecast, minus every up key."""
    flags = scored.groupBy(*by).agg(
        F.bool_or(reactive_condition() | predictive_condition()).alias("up"),
        F.bool_or(down_condition()).alias("down"),
    )
    return flags.where(F.col("down") & ~F.col("up")).select(*by)


def vote(scored: DataFrame, by: Sequence[str] = DEFAULT_VOTE_KEYS) -> DataFrame:
    """At most one decision per key; up always wins; no row when neither applies.

    One aggregation replaces the union, except and joins of the set form.
    """
    flags = scored.groupBy(*by).agg(
        F.bool_or(reactive_condition() | predictive_condition()).alias("up"),
        F.bool_or(down_condition()).alias("down"),
    )
    return flags.where(F.col("up") | F.col("down")).select(
        *by, F.when(F.col("up"), F.lit("up")).otherwise(F.lit("down")).alias("scale_type")
    )


def attach_decisions(scored: DataFrame, by: Sequence[str] = DEFAULT_VOTE_KEYS) -> DataFrame:
    """Tag every scored row of a decided key with the key's decision; other rows are left out.

    The vote is taken over each key's own rows in a window, so scored rows are computed once.
    """
    rows_of_key = Window.partitionBy(*by)
    up = F.bool_or(reactive_condition() | predictive_condition()).over(rows_of_key)
    down = F.bool_or(down_condition()).over(rows_of_key)
    known = reduce(Column.__and__, (F.col(key).isNotNull() for key in by))
    tagged = scored.where(known).withColumn("scale_type", F.when(up, F.lit("up")).when(down, F.lit("down")))
    return tagged.where(F.col("scale_type").isNotNull())


def component_scores(snapshots: DataFrame, grid: DataFrame, with_links: bool = False) -> DataFrame:
    """Per (message_id, vnf_id, vdu_id): instance count, highest readings and predictions.

    The compact component rows are hash-partitioned by message once; removing
    redelivered copies, counting per component and the later per-service vote
    all reuse that partitioning. With ``with_links`` the rows also carry the
    smallest up and down links of the service's listings, and listings without
    components appear with a null count (they never vote).
    """
    comp = component_rows(snapshots, with_links).repartition("message_id")
    unique = comp.dropDuplicates(["message_id", "vnf_pos", "vdu_pos"])
    links = (
        [F.min("scale_up").alias("scale_up"), F.min("scale_down").alias("scale_down")]
        if with_links
        else []
    )
    per_component = unique.groupBy("message_id", "vnf_id", "vdu_id").agg(
        F.max("ts_ms").alias("ts_ms"),
        F.sum("n").cast("bigint").alias("vnfc_count"),
        F.max("max_cpu").alias("max_cpu"),
        F.max("max_memory").alias("max_memory"),
        *links,
    )
    return score_rows(per_component, grid)


def vote_components(component_scored: DataFrame, by: Sequence[str] = DEFAULT_VOTE_KEYS) -> DataFrame:
    """Decision flags per key from component rows (see :func:`component_scores`).

    Output: ``by`` plus ``reactive_up``, ``predictive_up``, ``down`` (down
    already excludes up keys) and ``scale_type`` (null when no decision), and
    the smallest ``scale_up`` and ``scale_down`` links and the snapshot time
    ``ts_ms`` when the rows carry them.
    """
    has_links = "scale_up" in component_scored.columns
    links = [F.min("scale_up").alias("scale_up"), F.min("scale_down").alias("scale_down")] if has_links else []
    has_time = "ts_ms" in component_scored.columns
    flags = component_scored.groupBy(*by).agg(
        F.bool_or(reactive_condition("max_cpu", "max_memory")).alias("reactive_up"),
        F.bool_or(predictive_condition()).alias("predictive_up"),
        F.bool_or(down_condition()).alias("_down_any"),
        *links,
        *([F.max("ts_ms").alias("ts_ms")] if has_time else []),
    )
    up = F.col("reactive_up") | F.col("predictive_up")
    return flags.select(
        *by,
        "reactive_up",
        "predictive_up",
        (F.col("_down_any") & ~up).alias("down"),
        F.when(up, F.lit("up")).when(F.col("_down_any"), F.lit("down")).alias("scale_type"),
        *[c for c in ("scale_up", "scale_down") if has_links],
        *(["ts_ms"] if has_time else []),
    )
