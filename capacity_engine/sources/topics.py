"""Topic sources: bounded and streaming reads of message topics.

A topic is read either from Kafka (when the connector is on the classpath) or
from a landed table with the same columns (``kafka_partition``,
``kafka_offset``, ``value`` and ``publish_ts``). Every partition is read, keys
are discarded, and values are kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.schemas import TOPIC_MESSAGE

MESSAGE_COLUMNS = ("kafka_partition", "kafka_offset", "value", "publish_ts")


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Kafka connector rows in the landed message shape."""
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("publish_ts"),
    )


def read_topic(spark: SparkSession, brokers: str, topic: str, **options: str) -> DataFrame:
    """Bounded read of a whole Kafka topic, all partitions, earliest to latest offset."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_messages(reader.load())


def read_message_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    from_earliest: bool = False,
    **options: str,
) -> DataFrame:
    """Streaming read of a Kafka topic, all partitions, latest offset unless asked for earliest.

    Progress is kept in the query's checkpoint, so a restarted query resumes
    after the last committed batch. Offsets that expired before they were read
    stop the query with an error, unless ``failOnDataLoss`` is passed as an option.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest" if from_earliest else "latest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_messages(reader.load())


def landed_messages(feed: DataFrame) -> DataFrame:
    """A landed topic table in the message shape; key column dropped."""
    return feed.select(*MESSAGE_COLUMNS)


def read_landed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of landed topic files (parquet) in a folder.

    New files are picked up as they land; the query's checkpoint records the
    files already processed, so a restart resumes without repeating any.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return landed_messages(reader.parquet(folder))


def message_id(partition: str = "kafka_partition", offset: str = "kafka_offset"):
    """Message id of a topic message: ``<partition>-<offset>``."""
    return F.concat_ws("-", F.col(partition).cast("string"), F.col(offset).cast("string"))
