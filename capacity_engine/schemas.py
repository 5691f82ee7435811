"""Declared wire and table schemas; nothing is inferred at run time."""

from __future__ import annotations

from pyspark.sql import types as T

# One training record as published on the training topic.
HISTORY_RECORD = T.StructType(
    [
        T.StructField("Vdu", T.StringType()),
        T.StructField("Vnfcs", T.DoubleType()),
        T.StructField("Cpu", T.DoubleType()),
        T.StructField("Memory", T.DoubleType()),
        T.StructField("Metric", T.DoubleType()),
        # String on the wire; a JSON number is kept as its text.
        T.StructField("Timestamp", T.StringType()),
    ]
)

_HREF = T.StructType([T.StructField("href", T.StringType())])

VNFC = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("cpu", T.DoubleType()),
        T.StructField("memory", T.DoubleType()),
    ]
)

VDU = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vnfcs", T.ArrayType(VNFC)),
    ]
)

LINKS = T.StructType(
    [
        T.StructField("scale_up", _HREF),
        T.StructField("scale_down", _HREF),
        T.StructField("scale_to_flavor", _HREF),
    ]
)

VNF = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("flavor", T.StringType()),
        T.StructField("flavors", T.ArrayType(T.StringType())),
        T.StructField("vdus", T.ArrayType(VDU)),
        T.StructField("_links", LINKS),
    ]
)

# A topology snapshot: time in epoch ms and the services it lists.
SNAPSHOT = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("vnfs", T.ArrayType(VNF)),
    ]
)

# One flat decided row, as exported per instance and read back for dispatch.
DECISION_ROW = T.StructType(
    [
        T.StructField("vnfid", T.StringType()),
        T.StructField("vduid", T.StringType()),
        T.StructField("vnfcid", T.StringType()),
        T.StructField("vnfcCount", T.LongType()),
        T.StructField("flavor", T.StringType()),
        T.StructField("flavors", T.ArrayType(T.StringType())),
        T.StructField("scale_up", T.StringType()),
        T.StructField("scale_down", T.StringType()),
        T.StructField("scale_to_flavor", T.StringType()),
        T.StructField("cpu", T.DoubleType()),
        T.StructField("memory", T.DoubleType()),
        T.StructField("predictedCpu", T.DoubleType()),
        T.StructField("predictedMemory", T.DoubleType()),
        T.StructField("predictedVnfc", T.DoubleType()),
        T.StructField("scale_type", T.StringType()),
    ]
)

# Raw topic messages as landed: one row per message.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
    ]
)

# Leaves of the fitted trees: the model registry.
MODEL_LEAVES = T.StructType(
    [
        T.StructField("vdu_id", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("dow_from", T.IntegerType()),
        T.StructField("dow_to", T.IntegerType()),
        T.StructField("minute_from", T.IntegerType()),
        T.StructField("minute_to", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)

# The three modelled targets, in the order they are fitted.
TARGETS = ("vnfcs", "cpu", "memory")
