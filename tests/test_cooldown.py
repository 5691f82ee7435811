"""Cooldowns: a plain loop gives the same actions, and neither batches nor repeats change them."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from capacity_engine.session import read_table
from capacity_engine.sources.topics import read_landed_stream
from capacity_engine.streaming import cooldown
from capacity_engine.streaming.decision_stream import stream_actions

COLUMNS = cooldown.JUDGED.rsplit(", ", 1)[0]


def expected(decisions, minutes):
    """The actions among (publish_ms, kafka_offset, vnf_id, ts_ms, message_id), by a plain loop."""
    acted, actions = {}, set()
    for publish_ms, _, vnf_id, ts_ms, message in sorted(decisions):
        if vnf_id not in acted or ts_ms >= acted[vnf_id] + minutes * 60_000:
            acted[vnf_id] = publish_ms
            actions.add((message, vnf_id))
    return actions


@pytest.mark.parametrize("minutes", [0, 7, 60])
def test_batches_and_repeats_change_nothing(spark, minutes):
    draw = random.Random(minutes)
    rows, publish = [], 0
    for offset in range(600):
        publish += draw.choice([0, 20_000, 90_000])
        ts = publish - draw.choice([0, 5_000, 400_000, -30_000])
        rows.append((f"0-{offset}", draw.choice(["a", "a", "b", "c"]), "up", "GET", None, ts, publish, offset))
    wanted = expected([(r[6], r[7], r[1], r[5], r[0]) for r in rows], minutes)
    for bounds in ([0, 600], [0, 1, 250, 420, 600]):
        services, actions = spark.createDataFrame([], cooldown.SERVICES), set()
        for start, stop in zip(bounds, bounds[1:]):
            own = rows[max(0, start - 30) : stop]  # the last messages of the batch before are read again
            draw.shuffle(own)
            judged = spark.createDataFrame(cooldown.hold_back(spark.createDataFrame(own, COLUMNS), services, minutes).collect(), cooldown.JUDGED)
            actions |= {(r.message_id, r.vnf_id) for r in judged.where("acts").collect()}
            services = spark.createDataFrame(cooldown.remember(services, judged).collect(), cooldown.SERVICES)
        assert actions == wanted


def test_stream_with_restart_equals_one_pass(spark, sf001):
    work = tempfile.mkdtemp(prefix="cooldown-test-")
    sent = os.path.join(work, "sent")
    os.makedirs(sent)

    def transport(method, url, key):
        with open(os.path.join(sent, f"{abs(hash(key))}-{len(os.listdir(sent))}"), "w") as file:
            file.write(key)
        return 200, None

    once = cooldown.cooldown_decisions(spark, sf001, output_dir=f"{work}/once")
    feed = read_table(spark, sf001, "snapshot_feed")
    half = feed.approxQuantile("kafka_offset", [0.5], 0.0)[0]
    parts = feed.where(F.col("kafka_offset") <= half), feed.where(F.col("kafka_offset") >= half)
    for part in parts:  # the second run starts anew from the folder, with one message read again
        part.coalesce(1).write.mode("append").parquet(f"{work}/feed")
        messages = read_landed_stream(spark, f"{work}/feed", 1)
        cooldown.start_cooldown_decisions(messages, f"{work}/once/models", f"{work}/twice", transport=transport, availableNow=True).awaitTermination()
    twice = cooldown.cooldown_actions(spark, f"{work}/twice")
    assert sorted(twice.collect(), key=str) == sorted(once.collect(), key=str)

    decisions = stream_actions(spark, f"{work}/once").join(
        feed.selectExpr("concat_ws('-', kafka_partition, kafka_offset) AS message_id", "kafka_offset", "unix_millis(publish_ts) AS publish_ms").distinct(),
        "message_id",
    )
    times = spark.read.parquet(f"{work}/once/actions").select("message_id", "vnf_id", "ts_ms").distinct()
    rows = decisions.join(times, ["message_id", "vnf_id"]).select("publish_ms", "kafka_offset", "vnf_id", "ts_ms", "message_id").collect()
    actions = {(r.message_id, r.vnf_id) for r in once.collect()}
    assert actions == expected([tuple(r) for r in rows], 60) and 0 < len(actions) < len(rows)
    with_url = twice.where("url IS NOT NULL").count()
    assert len(os.listdir(sent)) == with_url
