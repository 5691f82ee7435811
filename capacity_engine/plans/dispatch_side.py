"""Dispatch-side jobs over decided rows: decode, re-nest, resolve and send actions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.operators import actions as act
from capacity_engine.operators import topology as topo
from capacity_engine.session import read_table, scratch_path
from capacity_engine.sources import decision_messages as dm
from capacity_engine.sources.dispatch import dispatch_once, dry_run_transport
from capacity_engine.sources.topics import landed_messages

FEED_ACTION_KEYS = ["kafka_offset", "vnfid"]


def resolve_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.resolve_actions(read_table(spark, base_dir, "decision_rows"))


def nest_topology(spark: SparkSession, base_dir: str) -> DataFrame:
    return topo.nest_topology(read_table(spark, base_dir, "decision_rows"))


def parse_decision_messages(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decided rows of the decision topic; rejected messages are written to ``output_dir/quarantine``."""
    out = output_dir or scratch_path(spark, "decision-messages")
    feed = landed_messages(read_table(spark, base_dir, "decision_feed")).select("kafka_offset", "value")
    rows, quarantine = dm.decode_decision_messages(feed)
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return rows


def feed_actions(rows: DataFrame) -> DataFrame:
    """One action per (kafka_offset, vnfid) from accepted decided rows.

    The service's first row, least by (vduid, vnfcid, element), gives the
    direction and links; a down never calls the up link.
    """
    first = rows.groupBy(*FEED_ACTION_KEYS).agg(
        F.min_by(
            F.struct("scale_type", "scale_up", "scale_down"), F.struct("vduid", "vnfcid", "element")
        ).alias("f")
    )
    return first.select(
        *FEED_ACTION_KEYS,
        F.col("f.scale_type").alias("scale_type"),
        F.lit(act.METHOD).alias("method"),
        act.url_for("f.scale_type", "f.scale_up", "f.scale_down").alias("url"),
    )


def decision_feed_actions(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decode the decided-row topic, quarantine rejected messages and write one action per service."""
    out = output_dir or scratch_path(spark, "feed-actions")
    feed = landed_messages(read_table(spark, base_dir, "decision_feed")).select(
        "kafka_partition", "kafka_offset", "value"
    )
    rows, quarantine = dm.decode_decision_messages(feed)
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    feed_actions(rows).write.mode("errorifexists").parquet(f"{out}/actions")
    return spark.read.parquet(f"{out}/actions")


def dispatch_scale_actions(
    spark: SparkSession,
    base_dir: str,
    transport: Callable | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Send every feed action once through ``transport`` and return the outcomes.

    Without a transport the requests are recorded, not sent. Outcomes are
    appended to a table keyed by the idempotency key, so rerunning sends only
    actions that have no outcome yet.
    """
    out = output_dir or scratch_path(spark, "dispatch")
    actions = decision_feed_actions(spark, base_dir, f"{out}/feed")
    return dispatch_once(
        spark, actions, transport or dry_run_transport, FEED_ACTION_KEYS, f"{out}/outcomes"
    )


RESOLVE_ACTIONS_SQL = """
SELECT message_id, vnfid, scale_type, 'GET' AS method,
       CASE WHEN scale_type = 'up' THEN min(scale_up) ELSE min(scale_down) END AS url
FROM decision_rows WHERE scale_type IN ('up', 'down')
GROUP BY message_id, vnfid, scale_type"""


def _num(field: str, types: str, cast: str) -> str:
    return f"CASE WHEN json_type(e, '$.{field}') IN ({types}) THEN CAST(json_extract(e, '$.{field}') AS {cast}) END"


_DOUBLE_TYPES = "'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'"

# Accepted elements of decided-row messages: the value is a JSON array whose
# elements are all objects, none has a non-array ``flavors``, and every
# ``scale_type`` is exactly up or down.
DECISION_ELEMENTS_CTES = f"""
m AS (SELECT kafka_partition, kafka_offset, value FROM decision_feed WHERE json_valid(value) AND json_type(value) = 'ARRAY'),
el AS (
  SELECT kafka_partition, kafka_offset, unnest(generate_series(0, len(a) - 1)) AS element, unnest(a) AS e
  FROM (SELECT kafka_partition, kafka_offset, json_extract(value, '$[*]') AS a FROM m) WHERE len(a) > 0
),
rejected AS (
  SELECT DISTINCT kafka_offset FROM el
  WHERE json_type(e) <> 'OBJECT'
     OR coalesce(json_type(e, '$.flavors') NOT IN ('ARRAY', 'NULL'), false)
     OR coalesce(json_extract_string(e, '$.scale_type') NOT IN ('up', 'down'), true)
),
accepted AS (
  SELECT kafka_partition, kafka_offset, CAST(element AS INTEGER) AS element,
         json_extract_string(e, '$.vnfid') AS vnfid, json_extract_string(e, '$.vduid') AS vduid,
         json_extract_string(e, '$.vnfcid') AS vnfcid,
         {_num('vnfcCount', "'UBIGINT', 'BIGINT'", 'BIGINT')} AS vnfcCount,
         json_extract_string(e, '$.flavor') AS flavor,
         CASE WHEN json_type(e, '$.flavors') = 'ARRAY'
              THEN list_transform(json_extract(e, '$.flavors[*]'), lambda x: json_extract_string(x, '$')) END AS flavors,
         json_extract_string(e, '$.scale_up') AS scale_up, json_extract_string(e, '$.scale_down') AS scale_down,
         json_extract_string(e, '$.scale_to_flavor') AS scale_to_flavor,
         {_num('cpu', _DOUBLE_TYPES, 'DOUBLE')} AS cpu, {_num('memory', _DOUBLE_TYPES, 'DOUBLE')} AS memory,
         {_num('predictedCpu', _DOUBLE_TYPES, 'DOUBLE')} AS predictedCpu,
         {_num('predictedMemory', _DOUBLE_TYPES, 'DOUBLE')} AS predictedMemory,
         {_num('predictedVnfc', _DOUBLE_TYPES, 'DOUBLE')} AS predictedVnfc,
         json_extract_string(e, '$.scale_type') AS scale_type
  FROM el WHERE kafka_offset NOT IN (SELECT kafka_offset FROM rejected)
)"""

PARSE_DECISION_MESSAGES_SQL = (
    "WITH"
    + DECISION_ELEMENTS_CTES
    + """
SELECT kafka_offset, element, vnfid, vduid, vnfcid, vnfcCount, flavor, flavors, scale_up, scale_down,
       scale_to_flavor, cpu, memory, predictedCpu, predictedMemory, predictedVnfc, scale_type
FROM accepted"""
)

DECISION_FEED_ACTIONS_SQL = (
    "WITH"
    + DECISION_ELEMENTS_CTES
    + """
SELECT kafka_offset, vnfid, scale_type, 'GET' AS method,
       CASE WHEN scale_type = 'up' THEN scale_up ELSE scale_down END AS url
FROM accepted
QUALIFY row_number() OVER (
  PARTITION BY kafka_offset, vnfid ORDER BY vduid NULLS FIRST, vnfcid NULLS FIRST, element) = 1"""
)

# Services re-nested from flat decided rows. A row's rank orders it by
# (vduid, vnfcid, then the other columns in table order), nulls first.
NEST_TOPOLOGY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY message_id, vnfid
    ORDER BY vduid NULLS FIRST, vnfcid NULLS FIRST, vnfcCount NULLS FIRST, flavor NULLS FIRST, flavors NULLS FIRST,
             scale_up NULLS FIRST, scale_down NULLS FIRST, scale_to_flavor NULLS FIRST, cpu NULLS FIRST,
             memory NULLS FIRST, predictedCpu NULLS FIRST, predictedMemory NULLS FIRST, predictedVnfc NULLS FIRST,
             scale_type NULLS FIRST) AS svc_rank,
    row_number() OVER (
    PARTITION BY message_id, vnfid, vduid
    ORDER BY vnfcid NULLS FIRST, vnfcCount NULLS FIRST, flavor NULLS FIRST, flavors NULLS FIRST,
             scale_up NULLS FIRST, scale_down NULLS FIRST, scale_to_flavor NULLS FIRST, cpu NULLS FIRST,
             memory NULLS FIRST, predictedCpu NULLS FIRST, predictedMemory NULLS FIRST, predictedVnfc NULLS FIRST,
             scale_type NULLS FIRST) AS vdu_rank
  FROM decision_rows
),
vdus AS (
  SELECT message_id, vnfid, vduid,
         any_value(predictedCpu) FILTER (WHERE vdu_rank = 1) AS predicted_cpu,
         any_value(predictedMemory) FILTER (WHERE vdu_rank = 1) AS predicted_memory,
         any_value(CAST(trunc(predictedVnfc) AS INTEGER)) FILTER (WHERE vdu_rank = 1) AS predicted_vnfcs,
         list({'id': vnfcid, 'cpu': cpu, 'memory': memory}
              ORDER BY vnfcid NULLS FIRST, cpu NULLS FIRST, memory NULLS FIRST) AS vnfcs
  FROM r GROUP BY message_id, vnfid, vduid
),
svc AS (SELECT * FROM r WHERE svc_rank = 1)
SELECT s.message_id, s.vnfid, s.flavor, s.flavors, s.scale_type, s.scale_up, s.scale_down, s.scale_to_flavor,
       list({'id': v.vduid, 'predicted_cpu': v.predicted_cpu, 'predicted_memory': v.predicted_memory,
             'predicted_vnfcs': v.predicted_vnfcs, 'vnfcs': v.vnfcs} ORDER BY v.vduid NULLS FIRST) AS vdus
FROM svc s JOIN vdus v ON v.message_id = s.message_id AND v.vnfid = s.vnfid
GROUP BY s.message_id, s.vnfid, s.flavor, s.flavors, s.scale_type, s.scale_up, s.scale_down, s.scale_to_flavor"""
