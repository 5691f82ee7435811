"""The decision stream: replay equals batch, restarts repeat nothing, dispatch is idempotent."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from capacity_engine.operators.models import fit_history_models
from capacity_engine.session import read_table
from capacity_engine.sources.dispatch import dispatch_once, dispatch_stream_batch, outcomes_near


def _stage_in_parts(spark, base, folder, parts=3):
    """Land the snapshot feed as files written one after another, in offset order."""
    feed = read_table(spark, base, "snapshot_feed")
    bounds = feed.approxQuantile("kafka_offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.where(F.col("kafka_offset") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("kafka_offset") <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.select("message_id", "vnf_id", "scale_type", "url").collect())


def test_dispatch_sends_each_action_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="dispatch-test-")
    actions = spark.createDataFrame(
        [("m1", "v1", "up", "GET", "http://scale.test/v1/up"), ("m1", "v2", "down", "GET", None)],
        "message_id string, vnf_id string, scale_type string, method string, url string",
    )
    log_dir = os.path.join(work, "sent")
    os.makedirs(log_dir)

    class RecordingTransport:
        """Fake transport: records each request as a file instead of sending it."""

        def __init__(self, folder):
            self.folder = folder

        def __call__(self, method, url, key):
            with open(os.path.join(self.folder, key.replace("/", "_")), "a") as fh:
                fh.write(f"{method} {url}\n")
            return 200, None

    transport = RecordingTransport(log_dir)
    out = dispatch_once(spark, actions, transport, ["message_id", "vnf_id"], f"{work}/outcomes")
    again = dispatch_once(spark, actions, transport, ["message_id", "vnf_id"], f"{work}/outcomes")
    got = {r.idempotency_key: (r.status, r.error) for r in again.collect()}
    assert got == {'["m1","v1"]': (200, None), '["m1","v2"]': (None, "missing url")}
    assert out.count() == 2
    assert sorted(os.listdir(log_dir)) == ['["m1","v1"]']
    with open(os.path.join(log_dir, '["m1","v1"]')) as fh:
        assert fh.read() == "GET http://scale.test/v1/up\n"


def test_stored_models_give_the_batch_decisions(spark, sf001):
    from capacity_engine.plans import decisions, training

    work = tempfile.mkdtemp(prefix="stored-models-")
    training.fit_vdu_models(spark, sf001, output_dir=f"{work}/models")
    reused = decisions.decide_with_stored_models(spark, sf001, f"{work}/models", output_dir=f"{work}/out")
    assert _rows(reused) == _rows(decisions.batch_scaling_decisions(spark, sf001))


def test_stream_batches_send_once_and_read_only_their_own_offsets(spark):
    work = tempfile.mkdtemp(prefix="stream-dispatch-")
    columns = "message_id string, vnf_id string, method string, url string"
    first = spark.createDataFrame([("0-5", "v", "GET", "u"), ("1-5", "v", "GET", "u")], columns)
    later = spark.createDataFrame([("0-5", "v", "GET", "u"), ("0-900000", "v", "GET", "u")], columns)

    def answer(method, url, key):
        """A fake transport: nothing is sent."""
        return 200, None

    for batch in (first, first, later, later):
        dispatch_stream_batch(spark, batch, answer, f"{work}/outcomes")
    log = spark.read.parquet(f"{work}/outcomes")
    assert sorted(r.idempotency_key for r in log.collect()) == ['["0-5","v"]', '["0-900000","v"]', '["1-5","v"]']
    near = outcomes_near(log, spark.createDataFrame([(0, 8), (0, 9)], "topic_partition int, offset_block bigint"))
    assert [r.idempotency_key for r in near.collect()] == ['["0-900000","v"]']
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "offset_block" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
