"""The micro-batch decision stream.

Each micro-batch of snapshot messages is validated, decoded, flattened,
counted, scored against frozen models and voted; the decided actions are
written under the output folder, partitioned by batch id. A replayed batch
(after a failure, before its commit reached the checkpoint) overwrites its
own partition, which only the stream itself writes, so the stored actions
are exactly-once even though the batch ran twice. A message that an earlier batch has decided, read
again under its offset, is left out, so the stored action table holds one row per (message_id, vnf_id)
wherever the batches' borders lie.

Layout of ``out_dir``::

    models/                  frozen model leaves used by the stream
    actions/batch_id=N/      decided services of batch N with flags and url
    offsets/                 (kafka_partition, kafka_offset) of valid messages, by topic partition, block of offsets and batch
    summary/batch_id=N/      one row of counts per batch (side output)
    outcomes/                one row per sent action, by topic partition and block of offsets
    checkpoint/              the streaming query's checkpoint
"""

from __future__ import annotations

from collections.abc import Callable

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark import StorageLevel
from pyspark.sql import Observation

from capacity_engine.operators.models import scoring_grid
from capacity_engine.plans.common import DEFAULT_HORIZON_MINUTES
from capacity_engine.plans.decisions import ACTION_COLUMNS, decide_on_grid
from capacity_engine.sources import snapshots as snap
from capacity_engine.session import path_exists
from capacity_engine.sources.dispatch import OFFSETS_PER_BLOCK, dispatch_stream_batch, outcomes_near
from capacity_engine.sources.topics import message_id

DEFAULT_TRIGGER_MS = 2_000
SUMMARY_COLUMNS = ["received", "valid", "reactive_up", "predictive_up", "down"]


class DecisionBatchWriter:
    """``foreachBatch`` handler: decide one micro-batch and write its outputs.

    The scoring grid is built once per stream from the frozen models and kept
    in memory hash-partitioned on its join key (vdu_id, week index), so a
    micro-batch shuffles only its own component rows to score them.
    """

    def __init__(
        self,
        models_path: str,
        out_dir: str,
        horizon_minutes: int = DEFAULT_HORIZON_MINUTES,
        transport: Callable | None = None,
    ):
        self.models_path = models_path
        self.out_dir = out_dir.rstrip("/")
        self.horizon_minutes = horizon_minutes
        self.transport = transport
        self._grid: DataFrame | None = None

    def grid(self, spark: SparkSession) -> DataFrame:
        if self._grid is None:
            leaves = spark.read.parquet(self.models_path)
            n = int(spark.conf.get("spark.sql.shuffle.partitions"))
            grid = (
                scoring_grid(leaves, self.horizon_minutes)
                .repartition(n, "vdu_id", "w")
                .sortWithinPartitions("vdu_id", "w")
            )
            self._grid = grid.persist(StorageLevel.MEMORY_AND_DISK)
            self._grid.count()
        return self._grid

    def _part(self, name: str, batch_id: int) -> str:
        return f"{self.out_dir}/{name}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Three jobs per batch: valid offsets (counting as it writes), actions, summary."""
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            seen = Observation(f"received-{batch_id}")
            kept = Observation(f"valid-{batch_id}")
            offsets = self._new_offsets(batch.observe(seen, F.count(F.lit(1)).alias("received")), batch_id)
            (
                offsets.observe(kept, F.count(F.lit(1)).alias("valid"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("topic_partition", "offset_block", "batch_id")
                .parquet(f"{self.out_dir}/offsets")
            )
            received = int(seen.get.get("received") or 0)
            valid_count = int(kept.get.get("valid") or 0)
            if received == 0:
                return
            flags = {"reactive_up": 0, "predictive_up": 0, "down": 0}
            if valid_count > 0:
                flags = self._decide(spark, batch, batch_id)
            row = (received, valid_count, flags["reactive_up"], flags["predictive_up"], flags["down"])
            summary = spark.createDataFrame([row], ", ".join(f"{c} bigint" for c in SUMMARY_COLUMNS))
            summary.coalesce(1).write.mode("overwrite").parquet(self._part("summary", batch_id))
        finally:
            batch.unpersist()

    def _new_offsets(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The offsets of valid messages that no other batch has, looking only at blocks of offsets that the batch touches."""
        spark, keys = batch.sparkSession, ["kafka_partition", "kafka_offset"]
        offsets = (
            snap.valid_messages(batch)
            .select(keys)
            .distinct()
            .withColumn("topic_partition", F.col("kafka_partition"))
            .withColumn("offset_block", F.floor(F.col("kafka_offset") / OFFSETS_PER_BLOCK))
            .withColumn("batch_id", F.lit(batch_id))
        )
        if not path_exists(spark, f"{self.out_dir}/offsets"):
            return offsets
        decided = outcomes_near(spark.read.parquet(f"{self.out_dir}/offsets"), offsets)
        return offsets.join(decided.where(F.col("batch_id") != batch_id).select(keys), keys, "left_anti")

    def _decide(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> dict[str, int]:
        snapshots = snap.snapshots_for_decision(batch)
        obs = Observation(f"decisions-{batch_id}")
        own = spark.read.parquet(f"{self.out_dir}/offsets").where(F.col("batch_id") == batch_id).select(message_id().alias("message_id"))
        decided = decide_on_grid(snapshots, self.grid(spark)).join(own, "message_id", "left_semi").observe(
            obs,
            F.count_if("reactive_up").alias("reactive_up"),
            F.count_if("predictive_up").alias("predictive_up"),
            F.count_if("down").alias("down"),
        )
        decided.write.mode("overwrite").parquet(self._part("actions", batch_id))
        if self.transport is not None:
            written = spark.read.parquet(self._part("actions", batch_id))
            dispatch_stream_batch(spark, written, self.transport, f"{self.out_dir}/outcomes")
        return {k: int(v or 0) for k, v in obs.get.items()}


def start_decisions(
    messages: DataFrame,
    models_path: str,
    out_dir: str,
    horizon_minutes: int = DEFAULT_HORIZON_MINUTES,
    trigger_ms: int = DEFAULT_TRIGGER_MS,
    available_now: bool = False,
    transport: Callable | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the decision stream over a streaming DataFrame of topic messages.

    ``messages`` has ``kafka_partition, kafka_offset, value`` (and may have
    ``publish_ts``). The models at ``models_path`` are fixed for the life of
    the query. Progress is kept in ``out_dir/checkpoint``; a restarted query
    resumes after the last committed batch and repeats no action.
    """
    writer = DecisionBatchWriter(models_path, out_dir, horizon_minutes, transport)
    # Build and cache the scoring grid before the first trigger, so the first
    # micro-batch is not charged for it.
    writer.grid(messages.sparkSession)
    ws = messages.writeStream.foreachBatch(writer).option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint"
    )
    if query_name:
        ws = ws.queryName(query_name)
    ws = ws.trigger(availableNow=True) if available_now else ws.trigger(processingTime=f"{int(trigger_ms)} milliseconds")
    return ws.start()


def stream_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The action table: one row per decided (message_id, vnf_id) across all batches."""
    path = f"{out_dir.rstrip('/')}/actions"
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "message_id string, vnf_id string, scale_type string, method string, url string"
        )
    return spark.read.parquet(path).select(*ACTION_COLUMNS, "reactive_up", "predictive_up", "down")


def stream_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running totals of the stream: one row over every batch so far.

    ``received`` counts messages as read; the other counts leave out what an earlier batch has decided.
    """
    path = f"{out_dir.rstrip('/')}/summary"
    if not path_exists(spark, path):
        return spark.createDataFrame([(0,) * len(SUMMARY_COLUMNS)], ", ".join(f"{c} bigint" for c in SUMMARY_COLUMNS))
    return spark.read.parquet(path).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS])


def models_folder(spark: SparkSession, out_dir: str) -> str:
    """The finished models of a stream, or the folder to write them to.

    A folder without ``_SUCCESS`` is what a stopped run left behind; it is passed over.
    """
    base = f"{out_dir.rstrip('/')}/models"
    for attempt in count(1):
        path = base if attempt == 1 else f"{base}-{attempt}"
        if path_exists(spark, f"{path}/_SUCCESS") or not path_exists(spark, path):
            return path


def train_and_stream(
    history: DataFrame,
    messages: DataFrame,
    out_dir: str,
    horizon_minutes: int = DEFAULT_HORIZON_MINUTES,
    trigger_ms: int = DEFAULT_TRIGGER_MS,
    available_now: bool = False,
    transport: Callable | None = None,
) -> StreamingQuery | None:
    """Train once, write the models, then start the decision stream with them frozen.

    ``history`` has ``vdu_id, ts_ms, vnfcs, cpu, memory``. Returns None and
    starts nothing when the history holds no usable record. A restart with
    the same ``out_dir`` keeps the written models and the checkpoint.
    """
    from capacity_engine.operators.models import fit_history_models

    spark = history.sparkSession
    usable = history.where(F.col("vdu_id").isNotNull() & F.col("ts_ms").isNotNull())
    if usable.isEmpty():
        return None
    models_path = models_folder(spark, out_dir)
    if not path_exists(spark, models_path):
        fit_history_models(usable).write.parquet(models_path)
    return start_decisions(
        messages, models_path, out_dir, horizon_minutes, trigger_ms, available_now, transport
    )
