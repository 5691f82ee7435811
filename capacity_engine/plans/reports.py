"""Data-quality and operational report jobs over history, snapshots and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capacity_engine.operators import quality as q
from capacity_engine.operators import topology as topo
from capacity_engine.plans.common import history_models, landed_history, landed_snapshots
from capacity_engine.plans.decisions import FEED_SNAPSHOTS_CTE, SCORED_CTES, SNAPSHOT_FLATTEN_CTES, decide
from capacity_engine.session import read_table, scratch_path
from capacity_engine.sources import snapshots as snap
from capacity_engine.sources.topics import landed_messages


def history_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.history_quality_report(read_table(spark, base_dir, "load_history"))


def quarantine_history(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean and quarantined history tables; return the quarantined rows."""
    out = output_dir or scratch_path(spark, "history-quarantine")
    clean, quarantined = q.split_history(read_table(spark, base_dir, "load_history"))
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def dedupe_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.dedupe_rows(read_table(spark, base_dir, "load_history"))


def utilization_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.utilization_quantiles(read_table(spark, base_dir, "load_history"))


def top_loaded_vdus(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.top_loaded_vdus(read_table(spark, base_dir, "load_history"))


def model_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    inst = topo.flatten_topology(landed_snapshots(spark, base_dir))
    return q.model_coverage_gaps(inst, read_table(spark, base_dir, "load_history"))


def shared_vdu_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.shared_vdu_ids(topo.flatten_topology(landed_snapshots(spark, base_dir)))


def vnf_utilization_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.vnf_utilization_rollup(topo.flatten_topology(landed_snapshots(spark, base_dir)))


def approx_distinct_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    # A sketch counts an instance once however often it comes, so copies need not be removed.
    return q.approx_distinct_instances(topo.flatten_topology(landed_snapshots(spark, base_dir), dedupe=False))


def late_snapshots(spark: SparkSession, base_dir: str, lag_minutes: int = 60) -> DataFrame:
    feed = landed_messages(read_table(spark, base_dir, "snapshot_feed"))
    return q.late_snapshots(snap.parse_snapshot_messages(feed), lag_minutes)


def redelivered_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.redelivered_values(read_table(spark, base_dir, "snapshot_feed"))


def decision_counts_per_vnf(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.decision_counts_per_vnf(read_table(spark, base_dir, "decision_rows"))


def decision_flapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direction reversals per service across the batch decisions of all snapshots."""
    snapshots = landed_snapshots(spark, base_dir)
    models = history_models(landed_history(spark, base_dir))
    decisions = decide(snapshots, models).select("message_id", "vnf_id", "scale_type", "ts_ms")
    return q.decision_flapping(decisions)


HISTORY_QUALITY_REPORT_SQL = """
WITH x AS (
  SELECT *, CASE WHEN regexp_full_match(trim(timestamp), '-?[0-9]+') THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS ms
  FROM load_history
),
d AS (SELECT vdu, count(*) AS distinct_rows FROM (SELECT DISTINCT vdu, vnfcs, cpu, memory, metric, timestamp FROM load_history) GROUP BY vdu)
SELECT x.vdu AS vdu_id, count(*) AS rows, count(*) FILTER (WHERE ms IS NULL) AS bad_time,
       count(*) FILTER (WHERE cpu IS NULL) AS null_cpu, count(*) FILTER (WHERE memory IS NULL) AS null_memory,
       count(*) FILTER (WHERE metric IS NULL) AS null_metric, count(*) FILTER (WHERE vnfcs IS NULL) AS null_vnfcs,
       count(*) FILTER (WHERE cpu < 0 OR cpu > 100) AS cpu_out_of_range,
       count(*) - any_value(d.distinct_rows) AS repeated, min(ms) AS first_ms, max(ms) AS last_ms
FROM x JOIN d ON x.vdu = d.vdu GROUP BY x.vdu"""

QUARANTINE_HISTORY_SQL = """
WITH x AS (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(trim(timestamp), '-?[0-9]+') AND TRY_CAST(trim(timestamp) AS BIGINT) IS NOT NULL, false) THEN 'bad_time'
    WHEN cpu < 0 OR cpu > 100 THEN 'cpu_out_of_range'
    WHEN memory < 0 OR memory > 100 THEN 'memory_out_of_range' END AS reason
  FROM load_history
)
SELECT vdu, vnfcs, cpu, memory, metric, timestamp, reason FROM x WHERE reason IS NOT NULL"""

DEDUPE_HISTORY_SQL = "SELECT DISTINCT vdu, vnfcs, cpu, memory, metric, timestamp FROM load_history"

TOP_LOADED_VDUS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_cpu DESC, vdu_id) AS INTEGER) AS rank, vdu_id, avg_cpu, rows
FROM (SELECT vdu AS vdu_id, avg(cpu) AS avg_cpu, count(*) AS rows FROM load_history WHERE cpu IS NOT NULL GROUP BY vdu)
ORDER BY avg_cpu DESC, vdu_id LIMIT 10"""

DECISION_COUNTS_PER_VNF_SQL = """
SELECT vnfid, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (WHERE scale_type = 'up') AS up_messages,
       count(DISTINCT message_id) FILTER (WHERE scale_type = 'down') AS down_messages,
       count(*) FILTER (WHERE scale_type IS NULL OR scale_type NOT IN ('up', 'down')) AS bad_rows
FROM decision_rows GROUP BY vnfid"""

REDELIVERED_SNAPSHOTS_SQL = """
SELECT min(kafka_offset) AS first_offset, count(DISTINCT kafka_offset) AS offsets, count(*) AS rows
FROM snapshot_feed GROUP BY value HAVING count(*) > 1"""

SHARED_VDU_IDS_SQL = (
    "WITH"
    + SNAPSHOT_FLATTEN_CTES
    + """
SELECT message_id, vdu_id, count(DISTINCT vnf_id) AS services, count(*) AS instance_rows
FROM flat GROUP BY message_id, vdu_id HAVING count(DISTINCT vnf_id) >= 2"""
)

VNF_UTILIZATION_ROLLUP_SQL = (
    "WITH"
    + SNAPSHOT_FLATTEN_CTES
    + """
SELECT message_id, vnf_id, count(*) AS instances, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu,
       avg(memory) AS avg_memory, max(memory) AS max_memory
FROM flat GROUP BY message_id, vnf_id"""
)

MODEL_COVERAGE_GAPS_SQL = (
    "WITH"
    + SNAPSHOT_FLATTEN_CTES
    + """,
modelled AS (
  SELECT DISTINCT vdu FROM load_history
  WHERE regexp_full_match(trim(timestamp), '-?[0-9]+') AND TRY_CAST(trim(timestamp) AS BIGINT) IS NOT NULL
)
SELECT vdu_id, count(*) AS instance_rows, count(DISTINCT message_id) AS messages
FROM flat WHERE vdu_id IS NOT NULL AND vdu_id NOT IN (SELECT vdu FROM modelled)
GROUP BY vdu_id"""
)

LATE_SNAPSHOTS_SQL = (
    "WITH"
    + FEED_SNAPSHOTS_CTE
    + """,
lagged AS (SELECT message_id, ts_ms, epoch_us(publish_ts) // 1000 AS publish_ms FROM snap)
SELECT message_id, ts_ms, publish_ms,
       ((publish_ms - ts_ms) - ((((publish_ms - ts_ms) % 60000) + 60000) % 60000)) // 60000 AS lag
FROM lagged WHERE publish_ms - ts_ms > 3600000"""
)

DECISION_FLAPPING_SQL = (
    SCORED_CTES
    + """,
dec AS (SELECT v.message_id, v.vnf_id, v.scale_type, s.ts_ms FROM votes v JOIN snap s USING (message_id)),
seq AS (SELECT *, lag(scale_type) OVER (PARTITION BY vnf_id ORDER BY ts_ms, message_id) AS prev FROM dec)
SELECT vnf_id, count(*) AS decisions, count(*) FILTER (WHERE scale_type = 'up') AS ups,
       count(*) FILTER (WHERE scale_type = 'down') AS downs,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> scale_type) AS flips
FROM seq GROUP BY vnf_id"""
)
