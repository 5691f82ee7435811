"""Questions about a service's course in time, with a busy service spread over many tasks.

Each timeline is cut into time buckets. Neighbours inside a bucket come from a window over
(service, bucket); those across buckets from one summary row per non-empty bucket, of which
a service has no more than its history has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_engine.functions.calendar import floor_div

BUCKET_MS = 3_600_000
MS_PER_HOUR = 3_600_000.0


def one_per_instant(observations: DataFrame, values: list[str]) -> DataFrame:
    """Of a service's observations at one instant, the one with the least message id."""
    return observations.groupBy("vnf_id", "ts_ms").agg(
        F.min_by(F.struct(*values), F.col("message_id")).alias("seen")
    )


def observed_around(probes: DataFrame, observations: DataFrame, value: str, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Each probe's value in the last observation up to ``from_ms`` and the first one from ``until_ms``.

    ``probes`` has probe_id (unique), vnf_id, from_ms and until_ms; ``observations`` has vnf_id,
    message_id, ts_ms and the value column. Output: probe_id, value_before, value_after, null
    where there is no such observation.
    """
    seen = one_per_instant(observations, [value]).select(
        "vnf_id", "ts_ms", F.lit(1).alias("turn"), F.col(f"seen.{value}").alias("value"), F.lit(None).cast("bigint").alias("probe_id")
    )
    # At one instant a probe that looks ahead comes first and one that looks back comes last.
    looks = probes.select(
        "vnf_id",
        "probe_id",
        F.explode(
            F.array(
                F.struct(F.col("until_ms").alias("ts_ms"), F.lit(0).alias("turn")),
                F.struct(F.col("from_ms").alias("ts_ms"), F.lit(2).alias("turn")),
            )
        ).alias("at"),
    ).select("vnf_id", "at.ts_ms", "at.turn", F.lit(None).cast("bigint").alias("value"), "probe_id")
    line = seen.unionByName(looks).withColumn("bucket", floor_div("ts_ms", bucket_ms))

    in_bucket = Window.partitionBy("vnf_id", "bucket").orderBy("ts_ms", "turn")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = in_bucket.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    near = line.select(
        "*",
        F.last("value", ignorenulls=True).over(so_far).alias("before"),
        F.first("value", ignorenulls=True).over(from_here).alias("after"),
    ).where(F.col("probe_id").isNotNull())

    is_seen = F.col("turn") == 1
    order = F.when(is_seen, F.col("ts_ms"))
    across = Window.partitionBy("vnf_id").orderBy("bucket")
    edges = (
        line.groupBy("vnf_id", "bucket")
        .agg(F.max_by("value", order).alias("last"), F.min_by("value", order).alias("first"))
        .select(
            "vnf_id",
            "bucket",
            F.last("last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
            F.first("first", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
        )
    )
    found = near.join(edges, ["vnf_id", "bucket"], "left")
    return found.groupBy("probe_id").agg(
        F.max(F.when(F.col("turn") == 2, F.coalesce("before", "earlier"))).alias("value_before"),
        F.max(F.when(F.col("turn") == 0, F.coalesce("after", "later"))).alias("value_after"),
    )


def held_hours(observations: DataFrame, rates: list[str], bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per service, the hours observed and each rate summed over the hours it held.

    An observation (vnf_id, message_id, ts_ms and the rates) holds until the service's next one;
    the last holds for no time. Output: vnf_id, observed_hours and the rates.
    """
    line = one_per_instant(observations, rates).withColumn("bucket", floor_div("ts_ms", bucket_ms))
    in_bucket = Window.partitionBy("vnf_id", "bucket").orderBy("ts_ms")

    def hours(end: Column, start: Column) -> Column:
        return F.coalesce((end - start) / F.lit(MS_PER_HOUR), F.lit(0.0))

    inside = line.withColumn("held", hours(F.lead("ts_ms").over(in_bucket), F.col("ts_ms")))
    per_bucket = inside.groupBy("vnf_id", "bucket").agg(
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.max_by("seen", "ts_ms").alias("last_seen"),
        *[F.sum(F.col(f"seen.{r}") * F.col("held")).alias(r) for r in rates],
    )
    across = Window.partitionBy("vnf_id").orderBy("bucket")
    gap = per_bucket.withColumn("held", hours(F.lead("first_ms").over(across), F.col("last_ms")))
    return gap.groupBy("vnf_id").agg(
        hours(F.max("last_ms"), F.min("first_ms")).alias("observed_hours"),
        *[F.sum(F.col(r) + F.col(f"last_seen.{r}") * F.col("held")).alias(r) for r in rates],
    )
