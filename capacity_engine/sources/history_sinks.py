"""Sinks for history records: JSON-lines folders and the training topic.

A record is one JSON object with keys ``Vdu, Vnfcs, Cpu, Memory, Metric`` and
``Timestamp``, the time written as a decimal string of epoch milliseconds.
Null fields are omitted. Records are encoded on the executors; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.schemas import HISTORY_RECORD


def history_records(history: DataFrame) -> DataFrame:
    """History rows (vdu_id, ts_ms, vnfcs, cpu, memory, metric) as wire records."""
    return history.select(
        F.col("vdu_id").alias("Vdu"),
        F.col("vnfcs").cast("double").alias("Vnfcs"),
        F.col("cpu").cast("double").alias("Cpu"),
        F.col("memory").cast("double").alias("Memory"),
        F.col("metric").cast("double").alias("Metric"),
        F.col("ts_ms").cast("string").alias("Timestamp"),
    )


def write_history_json(history: DataFrame, path: str, mode: str = "append") -> None:
    """Append one JSON record per line to a folder of JSON-lines files."""
    history_records(history).write.mode(mode).json(path)


def read_history_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines history folder back with the declared record schema."""
    return spark.read.schema(HISTORY_RECORD).json(path)


def history_messages(history: DataFrame) -> DataFrame:
    """Keyless topic messages, one JSON record per history row: (key, value)."""
    rec = history_records(history)
    return rec.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in rec.columns])).alias("value"),
    )


def write_history_topic(history: DataFrame, brokers: str, topic: str) -> None:
    """Publish history records to a Kafka topic without keys."""
    (
        history_messages(history)
        .select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )
