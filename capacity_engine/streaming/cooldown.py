"""Scaling decisions with a cooldown: no service is scaled again before its last action could take effect.

The stream decides every micro-batch as usual and then goes through each service's decisions in
the order in which their snapshots were published. What it has to remember is one row per service:
its latest action and the latest decision taken. That table has two places which the batches
write in turn, so a batch that is run again after a failure finds the state from before it.

Layout of ``out_dir``, besides the folders of the decision stream::

    judged/batch_id=N/       decisions of batch N, with whether they became actions
    services/even, odd/      latest action and decision per service after the last two batches
    outcomes/                one row per sent action
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from capacity_engine.operators.models import fit_history_models
from capacity_engine.plans.common import DEFAULT_HORIZON_MINUTES, landed_history
from capacity_engine.session import path_exists, scratch_path
from capacity_engine.sources.dispatch import dispatch_stream_batch
from capacity_engine.sources.topics import message_id
from capacity_engine.streaming.decision_stream import DecisionBatchWriter, models_folder
from capacity_engine.streaming.replay import landed_snapshot_stream

DEFAULT_COOLDOWN_MINUTES = 60
MS_PER_MINUTE = 60_000
JUDGED = (
    "message_id string, vnf_id string, scale_type string, method string, url string, ts_ms bigint, publish_ms bigint, "
    "kafka_offset bigint, acts boolean"
)
SERVICES = "vnf_id string, acted_ms bigint, seen_ms bigint, seen_offset bigint"
ACTION_COLUMNS = ["message_id", "vnf_id", "scale_type", "method", "url", "ts_ms", "publish_ms"]


def hold_back(decisions: DataFrame, services: DataFrame, cooldown_minutes: int) -> DataFrame:
    """Add ``acts`` to every new decision: whether it becomes an action or falls into its service's cooldown.

    ``decisions`` has the columns of ``JUDGED`` but ``acts``; ``services`` holds what is known from earlier ones, in the
    columns of ``SERVICES``. A service's decisions are taken by publish time, ties by offset. The first one acts, and a later one
    only if its snapshot was taken a whole cooldown after the latest action's message was published, so a late
    snapshot never acts. Decisions up to the last one seen were taken before and are left out. The rows of one service
    pass through one task, a batch at a time, since each depends on the one before it.
    """
    known = services.select("vnf_id", "acted_ms", "seen_ms", "seen_offset")
    new = decisions.join(known, "vnf_id", "left").where(
        "seen_ms IS NULL OR publish_ms > seen_ms OR (publish_ms = seen_ms AND kafka_offset > seen_offset)"
    )
    names = [column.split()[0] for column in JUDGED.split(", ")]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        service, acted = None, None
        for batch in batches:
            acts = []
            for vnf_id, ts_ms, publish_ms, before in zip(batch["vnf_id"], batch["ts_ms"], batch["publish_ms"], batch["acted_ms"]):
                if vnf_id != service:
                    service, acted = vnf_id, None if pd.isna(before) else int(before)
                acts.append(acted is None or ts_ms >= acted + cooldown_minutes * MS_PER_MINUTE)
                acted = int(publish_ms) if acts[-1] else acted
            yield batch.assign(acts=acts)[names]

    ordered = new.repartition("vnf_id").sortWithinPartitions("vnf_id", "publish_ms", "kafka_offset")
    return ordered.select(*names[:-1], "acted_ms").mapInPandas(judge, JUDGED)


def remember(services: DataFrame, judged: DataFrame) -> DataFrame:
    """What to know of every service after the ``judged`` decisions: its latest action and the latest decision."""
    new = judged.select("vnf_id", F.when(F.col("acts"), F.col("publish_ms")).alias("acted_ms"), F.struct("publish_ms", "kafka_offset").alias("seen"))
    old = services.select("vnf_id", "acted_ms", F.struct(F.col("seen_ms").alias("publish_ms"), F.col("seen_offset").alias("kafka_offset")).alias("seen"))
    latest = old.unionByName(new).groupBy("vnf_id").agg(F.max("acted_ms").alias("acted_ms"), F.max("seen").alias("seen"))
    return latest.selectExpr("vnf_id", "acted_ms", "seen.publish_ms AS seen_ms", "seen.kafka_offset AS seen_offset")


class CooldownBatchWriter:
    """``foreachBatch`` handler: decide a micro-batch, hold back what falls into a cooldown, send the rest."""

    def __init__(self, decider: DecisionBatchWriter, out_dir: str, cooldown_minutes: int, transport: Callable | None):
        self.decider, self.out_dir = decider, out_dir
        self.cooldown_minutes, self.transport = cooldown_minutes, transport

    def _services(self, batch_id: int) -> str:
        return f"{self.out_dir}/services/{'odd' if batch_id % 2 else 'even'}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self._services(batch_id - 1)
        services = spark.read.parquet(before) if batch_id else spark.createDataFrame([], SERVICES)
        self.decider(batch, batch_id)
        decided = f"{self.out_dir}/actions/batch_id={batch_id}"
        judged_path = f"{self.out_dir}/judged/batch_id={batch_id}"
        if path_exists(spark, decided):
            published = batch.select(message_id().alias("message_id"), "kafka_offset", F.unix_millis("publish_ts").alias("publish_ms"))
            decisions = spark.read.parquet(decided).join(published.distinct(), "message_id")
            hold_back(decisions, services, self.cooldown_minutes).write.mode("overwrite").parquet(judged_path)
            judged = spark.read.parquet(judged_path)
            services = remember(services, judged)
        services.write.mode("overwrite").parquet(self._services(batch_id))
        if self.transport is not None and path_exists(spark, judged_path):
            actions = spark.read.parquet(judged_path).where("acts")
            dispatch_stream_batch(spark, actions, self.transport, f"{self.out_dir}/outcomes")


def start_cooldown_decisions(
    messages: DataFrame,
    models_path: str,
    out_dir: str,
    cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES,
    horizon_minutes: int = DEFAULT_HORIZON_MINUTES,
    transport: Callable | None = None,
    **trigger,
) -> StreamingQuery:
    """Start the stream over topic messages (``kafka_partition, kafka_offset, value, publish_ts``).

    Requests are sent only through ``transport``, each once. ``trigger`` is passed on to Spark. The stream resumes
    from ``out_dir``. Messages must reach it in the order in which they were published, as a topic gives them; inside
    a micro-batch any order will do.
    """
    out = out_dir.rstrip("/")
    writer = CooldownBatchWriter(DecisionBatchWriter(models_path, out, horizon_minutes), out, cooldown_minutes, transport)
    stream = messages.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out}/checkpoint")
    return stream.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def cooldown_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All actions of the stream so far, one row per message and service."""
    path = f"{out_dir.rstrip('/')}/judged"
    judged = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], JUDGED)
    return judged.where("acts").select(ACTION_COLUMNS)


def cooldown_decisions(
    spark: SparkSession,
    base_dir: str,
    cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES,
    output_dir: str | None = None,
    transport: Callable | None = None,
) -> DataFrame:
    """Decide the landed snapshot topic as a stream with a cooldown; returns the actions.

    Trains on the landed history first, unless ``output_dir`` has models from an earlier run, which is then resumed.
    """
    out = output_dir or scratch_path(spark, "cooldown-decisions")
    models = models_folder(spark, out)
    if not path_exists(spark, models):
        fit_history_models(landed_history(spark, base_dir)).write.parquet(models)
    messages = landed_snapshot_stream(spark, base_dir)
    start_cooldown_decisions(messages, models, out, cooldown_minutes, transport=transport, availableNow=True).awaitTermination()
    return cooldown_actions(spark, out)
