"""Live load per service and time window, with late snapshots kept apart.

Each micro-batch writes compact rows, one per message and service, to the table of punctual or of
late snapshots, in a folder of its own that a replay overwrites. Dashboards read the windows from
these tables, so a snapshot counts in the window it describes however late it comes.

Layout of ``out_dir``::

    punctual/batch_id=N/     load per message and service
    late/batch_id=N/         the same for snapshots published too long after the time they describe
    checkpoint/              the streaming query's checkpoint
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from capacity_engine.functions.calendar import floor_div
from capacity_engine.operators.topology import flatten_topology
from capacity_engine.session import path_exists, scratch_path
from capacity_engine.sources.snapshots import decode_snapshots
from capacity_engine.streaming.replay import landed_snapshot_stream

MS_PER_MINUTE = 60_000
TABLES = {"punctual": False, "late": True}
MESSAGE_LOAD = (
    "message_id string, vnf_id string, ts_ms bigint, readings bigint, cpu_sum double, cpu_count bigint, cpu_max double, "
    "memory_sum double, memory_count bigint, memory_max double, batch_id int"
)


def message_load(snapshots: DataFrame) -> DataFrame:
    """Readings, sums, counts and maxima of each service in each snapshot."""
    measures = [
        measure.alias(f"{name}_{kind}")
        for name in ("cpu", "memory")
        for kind, measure in (("sum", F.sum(name)), ("count", F.count(name)), ("max", F.max(name)))
    ]
    return flatten_topology(snapshots).groupBy("message_id", "vnf_id", "ts_ms").agg(F.count(F.lit(1)).alias("readings"), *measures)


def start_load_windows(messages: DataFrame, out_dir: str, late_minutes: int = 60, available_now: bool = False) -> StreamingQuery:
    """Start the stream over topic messages with ``kafka_partition, kafka_offset, value, publish_ts``.

    Messages that cannot be decoded are left out. A snapshot without a publish time is punctual.
    """
    lag = F.unix_millis("publish_ts") - F.col("ts_ms")

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots = decode_snapshots(batch).withColumn("is_late", F.coalesce(lag > late_minutes * MS_PER_MINUTE, F.lit(False))).persist()
        try:
            for name, is_late in TABLES.items():
                load = message_load(snapshots.where(F.col("is_late") == is_late))
                load.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        finally:
            snapshots.unpersist()

    stream = messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def load_windows(spark: SparkSession, out_dir: str, window_minutes: int = 15) -> DataFrame:
    """Load per service, window and lateness over all that the stream has written; a message read twice counts once."""
    width = window_minutes * MS_PER_MINUTE
    parts = [
        spark.read.schema(MESSAGE_LOAD).parquet(f"{out_dir}/{name}").withColumn("late", F.lit(is_late))
        for name, is_late in TABLES.items()
        if path_exists(spark, f"{out_dir}/{name}")
    ] or [spark.createDataFrame([], f"{MESSAGE_LOAD}, late boolean")]
    stored = parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0]
    return (
        stored.dropDuplicates(["message_id", "vnf_id"])
        .groupBy("vnf_id", (floor_div(F.col("ts_ms"), width) * width).alias("window_ms"), "late")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.sum("readings").alias("readings"),
            F.try_divide(F.sum("cpu_sum"), F.sum("cpu_count")).alias("avg_cpu"),
            F.max("cpu_max").alias("max_cpu"),
            F.try_divide(F.sum("memory_sum"), F.sum("memory_count")).alias("avg_memory"),
            F.max("memory_max").alias("max_memory"),
        )
    )


def windowed_load_stream(
    spark: SparkSession, base_dir: str, window_minutes: int = 15, late_minutes: int = 60, output_dir: str | None = None
) -> DataFrame:
    """Follow the landed snapshot topic and return the load of every service and time window.

    Called again with the same folder, it goes on from its checkpoint.
    """
    out = (output_dir or scratch_path(spark, "windowed-load")).rstrip("/")
    start_load_windows(landed_snapshot_stream(spark, base_dir), out, late_minutes, available_now=True).awaitTermination()
    return load_windows(spark, out, window_minutes)
