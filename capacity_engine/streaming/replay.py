"""Stream jobs run to completion over landed topic tables.

The stream reads a landed topic's files where they lie, as a file source, with
``availableNow``, so the query stops when everything landed so far is
processed. Each job takes an ``output_dir`` that holds its checkpoint: called again with the
same folder it goes on where it stopped, and returns the full result. The same stream
runs against Kafka by passing a Kafka stream to
:func:`capacity_engine.streaming.decision_stream.start_decisions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capacity_engine.plans.common import landed_history
from capacity_engine.plans.decisions import SNAPSHOT_DECISION_STREAM_SQL, STREAM_BATCH_SUMMARY_SQL
from capacity_engine.plans.training import LANDED_MODELS_CTES, TRAIN_VDU_MODELS_SQL, topic_history
from capacity_engine.session import scratch_path, table_path
from capacity_engine.sources.topics import read_landed_stream
from capacity_engine.streaming.decision_stream import (
    stream_actions,
    stream_summary,
    train_and_stream,
)

ACTIONS = ["message_id", "vnf_id", "scale_type", "method", "url"]
FILES_PER_BATCH = 1_000


def landed_snapshot_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed snapshot topic as a stream; the pattern also finds a topic stored as a single file."""
    return read_landed_stream(spark, table_path(base_dir, "snapshot_feed") + "*", FILES_PER_BATCH)


def _decide_stream(spark: SparkSession, history: DataFrame, base_dir: str, out: str) -> None:
    """Train once unless ``out`` has models, then decide what the topic has new; no history starts nothing."""
    query = train_and_stream(history, landed_snapshot_stream(spark, base_dir), out, available_now=True)
    if query is not None:
        query.awaitTermination()


def snapshot_decision_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decide the whole snapshot topic as a stream; one row per decided (message_id, vnf_id)."""
    out = output_dir or scratch_path(spark, "decision-stream")
    _decide_stream(spark, landed_history(spark, base_dir), base_dir, out)
    return stream_actions(spark, out).select(ACTIONS)


def stream_batch_summary(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running totals of the decision stream after the whole snapshot topic."""
    out = output_dir or scratch_path(spark, "decision-stream-summary")
    _decide_stream(spark, landed_history(spark, base_dir), base_dir, out)
    return stream_summary(spark, out)


def train_then_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train once from the training topic, then decide the snapshot stream with those models.

    Nothing starts when the training topic yields no usable record.
    """
    out = output_dir or scratch_path(spark, "train-then-stream")
    _decide_stream(spark, topic_history(spark, base_dir), base_dir, out)
    return stream_actions(spark, out).select(ACTIONS)


def read_snapshot_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Copy the snapshot topic through a checkpointed stream into a table of messages."""
    out = output_dir or scratch_path(spark, "snapshot-stream")
    columns = ["kafka_partition", "kafka_offset", "value"]
    query = (
        landed_snapshot_stream(spark, base_dir)
        .select(columns)
        .writeStream.format("parquet")
        .option("path", f"{out}/messages")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/messages").select(columns)


# Reference SQL of the replayed stream jobs (DuckDB; tables as views by name).
READ_SNAPSHOT_STREAM_SQL = "SELECT kafka_partition, kafka_offset, value FROM snapshot_feed"

TRAIN_THEN_STREAM_SQL = SNAPSHOT_DECISION_STREAM_SQL.replace(
    LANDED_MODELS_CTES, TRAIN_VDU_MODELS_SQL[: TRAIN_VDU_MODELS_SQL.rindex("\nSELECT * FROM models")]
)

__all__ = [
    "READ_SNAPSHOT_STREAM_SQL",
    "SNAPSHOT_DECISION_STREAM_SQL",
    "STREAM_BATCH_SUMMARY_SQL",
    "TRAIN_THEN_STREAM_SQL",
    "read_snapshot_stream",
    "snapshot_decision_stream",
    "stream_batch_summary",
    "train_then_stream",
]
