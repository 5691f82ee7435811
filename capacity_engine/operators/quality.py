"""Data-quality and operational reports over history, snapshots and decisions.

Every report is a distributed aggregation. Reports that follow a sequence in
time (flapping) split each service's timeline into time buckets first, so a
busy service is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_engine.functions.calendar import day_of_week, floor_div, hour_of_day
from capacity_engine.functions.capacity import integer_ms, is_integer_text
from capacity_engine.operators.models import usable_label
from capacity_engine.session import gather_equal

HISTORY_COLUMNS = ("vdu", "vnfcs", "cpu", "memory", "metric", "timestamp")


def _out_of_range(c) -> F.Column:
    return F.coalesce(c.isNotNull() & ((c < 0) | (c > 100)), F.lit(False))


def history_quality_report(load_history: DataFrame) -> DataFrame:
    """Per component as stored: rows, bad times, nulls, out-of-range CPU, repeats and time span.

    Repeats are counted as rows minus distinct rows; the distinct rows come
    from one aggregation on all columns, equal rows gathered first.
    """
    ms = integer_ms(F.col("timestamp"))
    per_row = gather_equal(load_history, *HISTORY_COLUMNS).groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy(F.col("vdu").alias("vdu_id")).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.when(~is_integer_text(F.col("timestamp")), F.col("copies")).otherwise(0)).cast("bigint").alias("bad_time"),
        F.sum(F.when(F.col("cpu").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("null_cpu"),
        F.sum(F.when(F.col("memory").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("null_memory"),
        F.sum(F.when(F.col("metric").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("null_metric"),
        F.sum(F.when(F.col("vnfcs").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("null_vnfcs"),
        F.sum(F.when(_out_of_range(F.col("cpu")), F.col("copies")).otherwise(0)).cast("bigint").alias("cpu_out_of_range"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.min(ms).alias("first_ms"),
        F.max(ms).alias("last_ms"),
    )


def quarantine_reason():
    """First failing check of a landed history row, or null when the row is clean."""
    return (
        F.when(~is_integer_text(F.col("timestamp")), F.lit("bad_time"))
        .when(_out_of_range(F.col("cpu")), F.lit("cpu_out_of_range"))
        .when(_out_of_range(F.col("memory")), F.lit("memory_out_of_range"))
        .when(F.col("vnfcs").isNotNull() & usable_label(F.col("vnfcs")).isNull(), F.lit("vnfcs_not_a_number"))
    )


def split_history(load_history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): clean rows gain ``ts_ms``; quarantined rows gain ``reason``."""
    tagged = load_history.withColumn("reason", quarantine_reason())
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*HISTORY_COLUMNS, "reason")
    clean = tagged.where(F.col("reason").isNull()).select(
        *HISTORY_COLUMNS, integer_ms(F.col("timestamp")).alias("ts_ms")
    )
    return clean, quarantined


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, nulls equal to nulls, text compared exactly."""
    return gather_equal(df, *df.columns).distinct()


def model_coverage_gaps(instances: DataFrame, load_history: DataFrame) -> DataFrame:
    """Components seen in snapshots without any trainable history row.

    A component has a model when history holds a row with that exact id and
    an integer timestamp.
    """
    modelled = (
        load_history.where(integer_ms(F.col("timestamp")).isNotNull())
        .select(F.col("vdu").alias("vdu_id"))
        .distinct()
    )
    seen = instances.groupBy("vdu_id").agg(
        F.count(F.lit(1)).alias("instance_rows"),
        F.countDistinct("message_id").alias("messages"),
    )
    return seen.join(modelled, "vdu_id", "left_anti")


def decision_counts_per_vnf(decided: DataFrame) -> DataFrame:
    """Per service: decided messages, messages with an up or down row, and unusable rows."""
    st = F.col("scale_type")
    return decided.groupBy("vnfid").agg(
        F.countDistinct("message_id").alias("messages"),
        F.countDistinct(F.when(st == "up", F.col("message_id"))).alias("up_messages"),
        F.countDistinct(F.when(st == "down", F.col("message_id"))).alias("down_messages"),
        F.count_if(~F.coalesce(st.isin("up", "down"), F.lit(False))).cast("bigint").alias("bad_rows"),
    )


def late_snapshots(snapshots: DataFrame, lag_minutes: int = 60) -> DataFrame:
    """Snapshots published more than ``lag_minutes`` after the time they describe."""
    publish_ms = F.unix_millis(F.col("publish_ts"))
    with_lag = snapshots.select("message_id", "ts_ms", publish_ms.alias("publish_ms"))
    late = with_lag.where(F.col("publish_ms") - F.col("ts_ms") > F.lit(int(lag_minutes) * 60_000))
    return late.select(
        "message_id",
        "ts_ms",
        "publish_ms",
        floor_div(F.col("publish_ms") - F.col("ts_ms"), 60_000).alias("lag"),
    )


def redelivered_values(messages: DataFrame) -> DataFrame:
    """Payloads stored more than once: first offset, distinct offsets and rows per value."""
    per_value = messages.groupBy(F.sha2("value", 256).alias("digest")).agg(
        F.min("kafka_offset").alias("first_offset"),
        F.countDistinct("kafka_offset").alias("offsets"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_value.where(F.col("rows") > 1).select("first_offset", "offsets", "rows")


def shared_vdu_ids(instances: DataFrame) -> DataFrame:
    """(message_id, vdu_id) pairs listed under two or more services in one snapshot."""
    per_pair = instances.groupBy("message_id", "vdu_id").agg(
        F.countDistinct("vnf_id").alias("services"),
        F.count(F.lit(1)).alias("instance_rows"),
    )
    return per_pair.where(F.col("services") >= 2)


def vnf_utilization_rollup(instances: DataFrame) -> DataFrame:
    """Per snapshot and service: instances and mean and peak CPU and memory."""
    return instances.groupBy("message_id", "vnf_id").agg(
        F.count(F.lit(1)).alias("instances"),
        F.avg("cpu").alias("avg_cpu"),
        F.max("cpu").alias("max_cpu"),
        F.avg("memory").alias("avg_memory"),
        F.max("memory").alias("max_memory"),
    )


def vdu_hourly_profile(history: DataFrame) -> DataFrame:
    """Mean CPU, memory and metric per component, UTC day of week and hour."""
    return history.groupBy(
        "vdu_id", day_of_week("ts_ms").alias("dow"), hour_of_day("ts_ms").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("cpu").alias("avg_cpu"),
        F.avg("memory").alias("avg_memory"),
        F.avg("metric").alias("avg_metric"),
    )


def utilization_quantiles(load_history: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p95 and p99 of CPU and memory per component as stored.

    ``percentile_approx`` keeps a bounded sketch per group and task, and the
    sketches are merged one at a time per component, so memory stays bounded
    for a busy component. An accuracy of 1,000 bounds the rank error by
    n / 1,000, well inside one percent of n.
    """
    qs = F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))
    agg = load_history.groupBy(F.col("vdu").alias("vdu_id")).agg(
        F.percentile_approx("cpu", qs, accuracy).alias("c"),
        F.percentile_approx("memory", qs, accuracy).alias("m"),
    )
    return agg.select(
        "vdu_id",
        F.col("c")[0].alias("cpu_p50"),
        F.col("c")[1].alias("cpu_p95"),
        F.col("c")[2].alias("cpu_p99"),
        F.col("m")[0].alias("mem_p50"),
        F.col("m")[1].alias("mem_p95"),
        F.col("m")[2].alias("mem_p99"),
    )


def approx_distinct_instances(instances: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct instance ids per service (HyperLogLog++ sketches)."""
    return instances.groupBy("vnf_id").agg(
        F.approx_count_distinct("vnfc_id", rsd).cast("bigint").alias("instances")
    )


def top_loaded_vdus(load_history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` components with the highest mean CPU, ties by id; ranked 1 to k."""
    per = (
        load_history.where(F.col("cpu").isNotNull())
        .groupBy(F.col("vdu").alias("vdu_id"))
        .agg(F.avg("cpu").alias("avg_cpu"), F.count(F.lit(1)).alias("rows"))
    )
    top = per.orderBy(F.col("avg_cpu").desc(), F.col("vdu_id").asc()).limit(k)
    w = Window.orderBy(F.col("avg_cpu").desc(), F.col("vdu_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vdu_id", "avg_cpu", "rows")


def decision_flapping(decisions: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per service: decisions, ups, downs and reversals between consecutive decisions.

    Decisions are ordered by (ts_ms, message_id). The timeline of each service
    is cut into time buckets: reversals inside a bucket come from a window
    over (service, bucket), and reversals across buckets from comparing each
    non-empty bucket's first decision with the previous bucket's last. A busy
    service is thereby spread across tasks by bucket.
    """
    d = decisions.select(
        "vnf_id", "ts_ms", "message_id", "scale_type", floor_div(F.col("ts_ms"), bucket_ms).alias("bucket")
    )
    order = [F.col("ts_ms"), F.col("message_id")]
    w = Window.partitionBy("vnf_id", "bucket").orderBy(*order)
    inner = d.withColumn("_prev", F.lag("scale_type").over(w))
    per_bucket = inner.groupBy("vnf_id", "bucket").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("scale_type") == "up").alias("ups"),
        F.count_if(F.col("scale_type") == "down").alias("downs"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("scale_type"))).alias("flips"),
        F.min_by("scale_type", F.struct(*order)).alias("first_type"),
        F.max_by("scale_type", F.struct(*order)).alias("last_type"),
    )
    wb = Window.partitionBy("vnf_id").orderBy("bucket")
    edges = per_bucket.withColumn("_prev_last", F.lag("last_type").over(wb))
    return edges.groupBy("vnf_id").agg(
        F.sum("decisions").cast("bigint").alias("decisions"),
        F.sum("ups").cast("bigint").alias("ups"),
        F.sum("downs").cast("bigint").alias("downs"),
        (
            F.sum("flips")
            + F.count_if(F.col("_prev_last").isNotNull() & (F.col("_prev_last") != F.col("first_type")))
        ).cast("bigint").alias("flips"),
    )
