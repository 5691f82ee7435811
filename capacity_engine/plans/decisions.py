"""Snapshot-side jobs: flatten, count, score, vote and resolve scaling actions.

Each public function takes a session and the folder holding the landed tables
and returns a DataFrame. ``batch_scaling_decisions`` is the whole batch job;
the others expose its stages one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.operators import actions as act
from capacity_engine.operators import topology as topo
from capacity_engine.operators import vote as vt
from capacity_engine.operators.models import fit_history_models
from capacity_engine.plans.common import (
    DEFAULT_HORIZON_MINUTES,
    ModelSet,
    history_models,
    landed_history,
    landed_snapshots,
    scored_instances,
    stored_model_set,
)
from capacity_engine.plans.training import LANDED_MODELS_CTES
from capacity_engine.session import read_table, scratch_path
from capacity_engine.sources import decision_messages as dm
from capacity_engine.sources import snapshots as snap
from capacity_engine.sources.dispatch import dispatch_once
from capacity_engine.sources.topics import landed_messages

VOTE_KEYS = ["message_id", "vnf_id"]
ACTION_COLUMNS = ["message_id", "vnf_id", "scale_type", "method", "url"]
SUMMARY_COLUMNS = ["received", "valid", "reactive_up", "predictive_up", "down"]


def decide(snapshots: DataFrame, models: ModelSet, horizon_minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Decisions for a set of snapshots against a model set (see :func:`decide_on_grid`)."""
    return decide_on_grid(snapshots, models.grid(horizon_minutes))


def decide_on_grid(snapshots: DataFrame, grid: DataFrame) -> DataFrame:
    """Vote flags and actions per (message_id, vnf_id) for a set of snapshots.

    Works from one compact row per component: instance count, highest CPU and
    memory, the service's links and the three predictions. The rows are
    partitioned by message once, and the vote and the links reuse it. Output: message_id, vnf_id,
    reactive_up, predictive_up, down, scale_type, method, url; only decided
    services appear.
    """
    comp = vt.component_scores(snapshots, grid, with_links=True)
    flags = vt.vote_components(comp).where(F.col("scale_type").isNotNull())
    return flags.select(
        *VOTE_KEYS,
        "reactive_up",
        "predictive_up",
        "down",
        "scale_type",
        F.lit(act.METHOD).alias("method"),
        act.url_for().alias("url"),
        "ts_ms",
    )


def batch_scaling_decisions(
    spark: SparkSession,
    base_dir: str,
    horizon_minutes: int = DEFAULT_HORIZON_MINUTES,
    output_dir: str | None = None,
    transport: Callable | None = None,
) -> DataFrame:
    """Which services should scale, in which direction and through which URL.

    Trains three trees per component from ``load_history``, writes the models
    table, decides every landed ``topology`` snapshot and writes the actions
    table. Requests are sent only when a ``transport`` is given, once per
    action. Returns the written actions.
    """
    out = output_dir or scratch_path(spark, "batch-decisions")
    fit_history_models(landed_history(spark, base_dir)).write.mode("errorifexists").parquet(f"{out}/models")
    models = stored_model_set(spark, f"{out}/models")
    decided = decide(landed_snapshots(spark, base_dir), models, horizon_minutes)
    decided.select(*ACTION_COLUMNS).write.mode("errorifexists").parquet(f"{out}/actions")
    actions = spark.read.parquet(f"{out}/actions")
    if transport is not None:
        dispatch_once(spark, actions, transport, VOTE_KEYS, f"{out}/outcomes")
    return actions


def decide_with_stored_models(
    spark: SparkSession,
    base_dir: str,
    models_path: str,
    horizon_minutes: int = DEFAULT_HORIZON_MINUTES,
    output_dir: str | None = None,
    transport: Callable | None = None,
) -> DataFrame:
    """Decide every landed ``topology`` snapshot with a models table written earlier.

    Models are trained once (``fit_vdu_models`` or ``train_vdu_models``) and
    reused here without retraining. Writes and returns the actions table.
    """
    out = output_dir or scratch_path(spark, "stored-model-decisions")
    decided = decide(landed_snapshots(spark, base_dir), stored_model_set(spark, models_path), horizon_minutes)
    decided.select(*ACTION_COLUMNS).write.mode("errorifexists").parquet(f"{out}/actions")
    actions = spark.read.parquet(f"{out}/actions")
    if transport is not None:
        dispatch_once(spark, actions, transport, VOTE_KEYS, f"{out}/outcomes")
    return actions


def valid_snapshot_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = read_table(spark, base_dir, "snapshot_feed")
    return snap.valid_messages(feed).select("kafka_offset", "value")


def parse_snapshot_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded snapshots of the snapshot feed: one per offset, usable ones only."""
    feed = landed_messages(read_table(spark, base_dir, "snapshot_feed"))
    return snap.parse_snapshot_messages(feed).select(
        "message_id", "kafka_partition", "kafka_offset", "ts_ms", "vnfs"
    )


def flatten_topology(spark: SparkSession, base_dir: str) -> DataFrame:
    return topo.flatten_topology(landed_snapshots(spark, base_dir))


def instance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return topo.instance_counts(topo.flatten_topology(landed_snapshots(spark, base_dir)))


def with_instance_count(spark: SparkSession, base_dir: str) -> DataFrame:
    inst = topo.with_instance_count(topo.flatten_topology(landed_snapshots(spark, base_dir)))
    return inst.select(
        "message_id", "ts_ms", "vnf_id", "vdu_id", "vnfc_id", "cpu", "memory", "vnfc_count"
    )


def _scored(spark: SparkSession, base_dir: str, horizon_minutes: int) -> DataFrame:
    models = history_models(landed_history(spark, base_dir))
    return scored_instances(landed_snapshots(spark, base_dir), models, horizon_minutes)


def predict_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored(spark, base_dir, DEFAULT_HORIZON_MINUTES).select(
        "message_id", "vnf_id", "vdu_id", "vnfc_id", "cpu", "memory", "vnfc_count",
        "predicted_cpu", "predicted_memory",
    )


def predict_capacity(spark: SparkSession, base_dir: str, horizon_minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    return _scored(spark, base_dir, horizon_minutes).select(
        "message_id", "vnf_id", "vdu_id", "vnfc_id", "vnfc_count", "predicted_vnfcs"
    )


def reactive_up_vnfs(spark: SparkSession, base_dir: str) -> DataFrame:
    return vt.reactive_up(_scored(spark, base_dir, DEFAULT_HORIZON_MINUTES), VOTE_KEYS)


def predictive_up_vnfs(spark: SparkSession, base_dir: str) -> DataFrame:
    return vt.predictive_up(_scored(spark, base_dir, DEFAULT_HORIZON_MINUTES), VOTE_KEYS)


def scale_up_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return vt.scale_up_set(_scored(spark, base_dir, DEFAULT_HORIZON_MINUTES), VOTE_KEYS)


def scale_down_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return vt.scale_down_set(_scored(spark, base_dir, DEFAULT_HORIZON_MINUTES), VOTE_KEYS)


def vote_per_vnf(spark: SparkSession, base_dir: str) -> DataFrame:
    return vt.vote(_scored(spark, base_dir, DEFAULT_HORIZON_MINUTES), VOTE_KEYS)


def _decided_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _scored(spark, base_dir, DEFAULT_HORIZON_MINUTES)
    return vt.attach_decisions(scored, VOTE_KEYS)


def attach_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decided_rows(spark, base_dir).select(
        "message_id", "vnf_id", "vdu_id", "vnfc_id", "cpu", "memory", "vnfc_count",
        "predicted_cpu", "predicted_memory", "predicted_vnfcs", "scale_type",
    )


def export_decision_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decided instance rows as flat JSON objects, encoded on the executors."""
    return dm.encode_decisions(_decided_rows(spark, base_dir))


def batch_summary(spark: SparkSession, base_dir: str, horizon_minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """One row for the whole snapshot feed taken as one batch."""
    feed = landed_messages(read_table(spark, base_dir, "snapshot_feed"))
    models = history_models(landed_history(spark, base_dir))
    return summarize_batch(feed, models, horizon_minutes)


def summarize_batch(feed: DataFrame, models: ModelSet, horizon_minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """received, valid, reactive_up, predictive_up and down counts of one batch of messages."""
    zero = F.lit(0).cast("bigint")
    counts = feed.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(snap.is_valid_message(F.col("value"))).alias("valid"),
    ).select("received", "valid", zero.alias("reactive_up"), zero.alias("predictive_up"), zero.alias("down"))
    snapshots = snap.snapshots_for_decision(feed)
    comp = vt.component_scores(snapshots, models.grid(horizon_minutes))
    flags = vt.vote_components(comp).agg(
        F.count_if("reactive_up").alias("reactive_up"),
        F.count_if("predictive_up").alias("predictive_up"),
        F.count_if("down").alias("down"),
    ).select(zero.alias("received"), zero.alias("valid"), "reactive_up", "predictive_up", "down")
    # Two one-row partial results folded into one row by a single aggregation.
    both = counts.unionByName(flags)
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMMARY_COLUMNS])


def flavor_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    targets = read_table(spark, base_dir, "flavor_targets")
    topology = read_table(spark, base_dir, "topology").where(F.col("vnfs").isNotNull())
    snapshots = topology.select("message_id", F.col("timestamp").alias("ts_ms"), "vnfs")
    return act.flavor_actions(targets, snapshots)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB; tables registered as views under their names).
# ---------------------------------------------------------------------------



SNAPSHOT_FLATTEN_CTES = """
snap AS (
  SELECT message_id, timestamp AS ts_ms, vnfs FROM topology
  WHERE timestamp IS NOT NULL AND vnfs IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY message_id) = 1
),
svc AS (SELECT message_id, ts_ms, unnest(vnfs) AS vnf FROM snap),
comp AS (
  SELECT message_id, ts_ms, vnf.id AS vnf_id, vnf.flavor AS flavor, vnf.flavors AS flavors,
         vnf._links.scale_up.href AS scale_up, vnf._links.scale_down.href AS scale_down,
         vnf._links.scale_to_flavor.href AS scale_to_flavor, unnest(vnf.vdus) AS vdu
  FROM svc
),
inst AS (
  SELECT message_id, ts_ms, vnf_id, vdu.id AS vdu_id, unnest(vdu.vnfcs) AS vnfc,
         flavor, flavors, scale_up, scale_down, scale_to_flavor
  FROM comp
),
flat AS (
  SELECT message_id, ts_ms, vnf_id, vdu_id, vnfc.id AS vnfc_id, vnfc.cpu AS cpu, vnfc.memory AS memory,
         flavor, flavors, scale_up, scale_down, scale_to_flavor
  FROM inst
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY message_id, vnf_id, vdu_id) AS vnfc_count FROM flat
)"""

# Scored instance rows: predictions at the snapshot's UTC week cell and at
# the cell 60 minutes later.
SCORED_CTES = (
    LANDED_MODELS_CTES
    + ","
    + SNAPSHOT_FLATTEN_CTES
    + """,
cal AS (
  SELECT *,
         (((ts_ms - (((ts_ms % 60000) + 60000) % 60000)) // 60000 + 5760) % 10080 + 10080) % 10080 AS w,
         ((((ts_ms + 3600000) - ((((ts_ms + 3600000) % 60000) + 60000) % 60000)) // 60000 + 5760) % 10080 + 10080) % 10080 AS fw
  FROM counted
),
scored AS (
  SELECT c.*, mc.prediction AS predicted_cpu, mm.prediction AS predicted_memory, mv.prediction AS predicted_vnfcs
  FROM cal c
  LEFT JOIN models mc ON mc.vdu_id = c.vdu_id AND mc.target = 'cpu'
       AND c.w // 1440 + 1 BETWEEN mc.dow_from AND mc.dow_to AND c.w % 1440 BETWEEN mc.minute_from AND mc.minute_to
  LEFT JOIN models mm ON mm.vdu_id = c.vdu_id AND mm.target = 'memory'
       AND c.w // 1440 + 1 BETWEEN mm.dow_from AND mm.dow_to AND c.w % 1440 BETWEEN mm.minute_from AND mm.minute_to
  LEFT JOIN models mv ON mv.vdu_id = c.vdu_id AND mv.target = 'vnfcs'
       AND c.fw // 1440 + 1 BETWEEN mv.dow_from AND mv.dow_to AND c.fw % 1440 BETWEEN mv.minute_from AND mv.minute_to
),
flags AS (
  SELECT message_id, vnf_id,
         bool_or(coalesce(cpu > predicted_cpu, false) OR coalesce(memory > predicted_memory, false)) AS reactive,
         bool_or(coalesce(predicted_vnfcs > vnfc_count, false)) AS predictive,
         bool_or(coalesce(vnfc_count > predicted_vnfcs, false)) AS down_any
  FROM scored GROUP BY message_id, vnf_id
),
votes AS (
  SELECT message_id, vnf_id, CASE WHEN reactive OR predictive THEN 'up' ELSE 'down' END AS scale_type
  FROM flags WHERE reactive OR predictive OR down_any
),
links AS (
  SELECT message_id, vnf.id AS vnf_id, min(vnf._links.scale_up.href) AS scale_up,
         min(vnf._links.scale_down.href) AS scale_down
  FROM svc GROUP BY ALL
)"""
)

FLATTEN_TOPOLOGY_SQL = "WITH" + SNAPSHOT_FLATTEN_CTES + "\nSELECT * FROM flat"

INSTANCE_COUNTS_SQL = (
    "WITH" + SNAPSHOT_FLATTEN_CTES + "\nSELECT message_id, vnf_id, vdu_id, count(*) AS vnfc_count FROM flat GROUP BY ALL"
)

WITH_INSTANCE_COUNT_SQL = (
    "WITH"
    + SNAPSHOT_FLATTEN_CTES
    + "\nSELECT message_id, ts_ms, vnf_id, vdu_id, vnfc_id, cpu, memory, vnfc_count FROM counted"
)

PREDICT_UTILIZATION_SQL = (
    SCORED_CTES
    + "\nSELECT message_id, vnf_id, vdu_id, vnfc_id, cpu, memory, vnfc_count, predicted_cpu, predicted_memory FROM scored"
)

PREDICT_CAPACITY_SQL = (
    SCORED_CTES + "\nSELECT message_id, vnf_id, vdu_id, vnfc_id, vnfc_count, predicted_vnfcs FROM scored"
)

REACTIVE_UP_VNFS_SQL = SCORED_CTES + "\nSELECT message_id, vnf_id FROM flags WHERE reactive"

PREDICTIVE_UP_VNFS_SQL = SCORED_CTES + "\nSELECT message_id, vnf_id FROM flags WHERE predictive"

SCALE_UP_SET_SQL = SCORED_CTES + "\nSELECT message_id, vnf_id FROM flags WHERE reactive OR predictive"

SCALE_DOWN_SET_SQL = (
    SCORED_CTES + "\nSELECT message_id, vnf_id FROM flags WHERE down_any AND NOT (reactive OR predictive)"
)

VOTE_PER_VNF_SQL = SCORED_CTES + "\nSELECT message_id, vnf_id, scale_type FROM votes"

ATTACH_DECISIONS_SQL = (
    SCORED_CTES
    + """
SELECT s.message_id, s.vnf_id, s.vdu_id, s.vnfc_id, s.cpu, s.memory, s.vnfc_count,
       s.predicted_cpu, s.predicted_memory, s.predicted_vnfcs, v.scale_type
FROM scored s JOIN votes v USING (message_id, vnf_id)"""
)

BATCH_SCALING_DECISIONS_SQL = (
    SCORED_CTES
    + """
SELECT v.message_id, v.vnf_id, v.scale_type, 'GET' AS method,
       CASE WHEN v.scale_type = 'up' THEN l.scale_up ELSE l.scale_down END AS url
FROM votes v LEFT JOIN links l USING (message_id, vnf_id)"""
)

VALID_SNAPSHOT_MESSAGES_SQL = """
SELECT kafka_offset, value FROM snapshot_feed
WHERE contains(value, 'timestamp') AND contains(value, 'vnfs') AND contains(value, '_links')"""

FLAVOR_ACTIONS_SQL = """
WITH latest AS (
  SELECT vnf_id, arg_max(target_flavor, (requested_ms, request_id)) AS target_flavor
  FROM flavor_targets WHERE target_flavor IS NOT NULL GROUP BY vnf_id
),
svc AS (SELECT unnest(vnfs) AS vnf FROM topology WHERE vnfs IS NOT NULL),
templates AS (SELECT vnf.id AS vnf_id, min(vnf._links.scale_to_flavor.href) AS template FROM svc GROUP BY ALL)
SELECT l.vnf_id, l.target_flavor, 'GET' AS method, replace(t.template, '{flavor}', l.target_flavor) AS url
FROM latest l LEFT JOIN templates t USING (vnf_id)"""

_SNAPSHOT_SHAPE = (
    '{"timestamp":"BIGINT","vnfs":[{"id":"VARCHAR","flavor":"VARCHAR","flavors":["VARCHAR"],'
    '"vdus":[{"id":"VARCHAR","vnfcs":[{"id":"VARCHAR","cpu":"DOUBLE","memory":"DOUBLE"}]}],'
    '"_links":{"scale_up":{"href":"VARCHAR"},"scale_down":{"href":"VARCHAR"},"scale_to_flavor":{"href":"VARCHAR"}}}]}'
)

# Snapshots of the topic: valid text, parsed JSON, a time that is a JSON
# integer, one per (partition, offset).
FEED_SNAPSHOTS_CTE = f"""
parsed AS (
  SELECT kafka_partition, kafka_offset, publish_ts, value FROM snapshot_feed
  WHERE contains(value, 'timestamp') AND contains(value, 'vnfs') AND contains(value, '_links') AND json_valid(value)
),
decoded AS (
  SELECT kafka_partition || '-' || kafka_offset AS message_id, publish_ts,
         CASE WHEN json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN json_transform(value, '{_SNAPSHOT_SHAPE}').timestamp END AS ts_ms,
         json_transform(value, '{_SNAPSHOT_SHAPE}').vnfs AS vnfs
  FROM parsed
),
snap AS (
  SELECT message_id, ts_ms, vnfs, publish_ts FROM decoded WHERE ts_ms IS NOT NULL AND vnfs IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY message_id) = 1
)"""

_TOPOLOGY_SNAP_CTE = SNAPSHOT_FLATTEN_CTES[: SNAPSHOT_FLATTEN_CTES.index("svc AS")]

BATCH_SUMMARY_SQL = (
    SCORED_CTES.replace(_TOPOLOGY_SNAP_CTE, FEED_SNAPSHOTS_CTE.lstrip("\n") + ",\n")
    + """
SELECT (SELECT count(*) FROM snapshot_feed) AS received,
       (SELECT count(*) FROM snapshot_feed
         WHERE contains(value, 'timestamp') AND contains(value, 'vnfs') AND contains(value, '_links')) AS valid,
       (SELECT count(*) FROM flags WHERE reactive) AS reactive_up,
       (SELECT count(*) FROM flags WHERE predictive) AS predictive_up,
       (SELECT count(*) FROM flags WHERE down_any AND NOT (reactive OR predictive)) AS down"""
)

# The decision stream's final result equals the batch decision over the
# whole topic, one snapshot per (partition, offset).
SNAPSHOT_DECISION_STREAM_SQL = BATCH_SCALING_DECISIONS_SQL.replace(
    _TOPOLOGY_SNAP_CTE, FEED_SNAPSHOTS_CTE.lstrip("\n") + ",\n"
)

STREAM_BATCH_SUMMARY_SQL = BATCH_SUMMARY_SQL.replace(
    """(SELECT count(*) FROM snapshot_feed
         WHERE contains(value, 'timestamp') AND contains(value, 'vnfs') AND contains(value, '_links')) AS valid""",
    """(SELECT count(DISTINCT kafka_offset) FROM snapshot_feed
         WHERE contains(value, 'timestamp') AND contains(value, 'vnfs') AND contains(value, '_links')) AS valid""",
)

PARSE_SNAPSHOT_MESSAGES_SQL = (
    "WITH"
    + FEED_SNAPSHOTS_CTE.replace(
        "SELECT kafka_partition || '-' || kafka_offset AS message_id, publish_ts,",
        "SELECT kafka_partition || '-' || kafka_offset AS message_id, kafka_partition, kafka_offset, publish_ts,",
    ).replace(
        "SELECT message_id, ts_ms, vnfs, publish_ts FROM decoded",
        "SELECT message_id, kafka_partition, kafka_offset, ts_ms, vnfs FROM decoded",
    )
    + "\nSELECT message_id, kafka_partition, kafka_offset, ts_ms, vnfs FROM snap"
)
