"""The current state of every service, kept by a stream of snapshots.

The stream holds one row per service in its state store: the newest snapshot that lists the
service. Each micro-batch writes the services that it changed under its own batch folder, which
a replay overwrites; the state table is the latest of these rows per service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.operators.topology import snapshots_from_topology
from capacity_engine.session import path_exists, scratch_path, table_path

FILES_PER_BATCH = 1_000
STATE_COLUMNS = "vnf_id string, message_id string, ts_ms bigint, instances bigint, avg_cpu double, avg_memory double"


def _mean(values):
    known = F.filter(values, lambda v: v.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda a, v: a + v)
    return F.when(F.size(known) > 0, total / F.size(known))


def _joined(parents, name: str):
    """The elements of one array field of all parents, those without the field left out."""
    return F.flatten(F.filter(F.transform(parents, lambda p: p[name]), lambda found: found.isNotNull()))


def service_states(snapshots: DataFrame) -> DataFrame:
    """Each snapshot's services with instance count and mean load, over all their listings in it.

    Works inside each snapshot row, without a shuffle. A service without instances counts 0.
    """
    listed = snapshots.select(
        "message_id", "ts_ms", "vnfs", F.explode(F.array_distinct(F.transform("vnfs", lambda v: v["id"]))).alias("vnf_id")
    ).where(F.col("vnf_id").isNotNull())
    listings = F.filter("vnfs", lambda v: v["id"] == F.col("vnf_id"))
    running = _joined(_joined(listings, "vdus"), "vnfcs")
    return listed.select("vnf_id", "message_id", "ts_ms", running.alias("running")).select(
        "vnf_id",
        "ts_ms",
        "message_id",
        F.size("running").cast("bigint").alias("instances"),
        _mean(F.col("running.cpu")).alias("avg_cpu"),
        _mean(F.col("running.memory")).alias("avg_memory"),
    )


def follow_services(topology: DataFrame, out_dir: str):
    """Start the stream over landed topology rows until all that has landed is processed."""
    newest = (
        service_states(snapshots_from_topology(topology))
        .groupBy("vnf_id")
        .agg(F.max(F.struct("ts_ms", "message_id", "instances", "avg_cpu", "avg_memory")).alias("state"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("vnf_id", "state.*").write.mode("overwrite").parquet(f"{out_dir}/state/batch_id={batch_id}")

    return (
        newest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(write)
        .start()
    )


def latest_service_state(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Follow the landed topology and return each service's newest state.

    Called again with the same folder, it goes on from its checkpoint.
    """
    out = (output_dir or scratch_path(spark, "service-state")).rstrip("/")
    path = table_path(base_dir, "topology")
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    follow_services(stream.parquet(f"{path}*"), out).awaitTermination()
    columns = [c.split()[0] for c in STATE_COLUMNS.split(", ")]
    if not path_exists(spark, f"{out}/state"):
        return spark.createDataFrame([], STATE_COLUMNS)
    changes = spark.read.parquet(f"{out}/state")
    latest = changes.groupBy("vnf_id").agg(F.max_by(F.struct(*columns[1:]), "batch_id").alias("s"))
    return latest.select("vnf_id", "s.*")
