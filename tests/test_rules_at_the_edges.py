"""Values and sizes at the edges: large and tiny labels, late times, big grids, interrupted streams."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from capacity_engine.functions.calendar import minute_of_day, minute_of_week_index, week_index
from capacity_engine.functions.capacity import integer_ms
from capacity_engine.operators import models, scoring
from capacity_engine.streaming import replay
from capacity_engine.streaming.decision_stream import models_folder

HISTORY = "vdu_id string, ts_ms long, cpu double, memory double, vnfcs double"


def test_no_label_is_dropped(spark):
    history = spark.createDataFrame([("a", 60_000, 2e12, 1e-7, None), ("a", 120_000, 1.0, 5.0, 1.0)], HISTORY)
    examples = {(r.target, r.minute): r.label for r in models.training_examples(history).collect()}
    assert examples[("cpu", 1)] == 2e12 and examples[("memory", 1)] == 1e-7 and ("vnfcs", 1) not in examples
    cells = models.history_cell_stats(history)
    assert {r.target: r.n for r in cells.groupBy("target").agg(F.sum("n").alias("n")).collect()} == {"cpu": 2, "memory": 2, "vnfcs": 1}
    rows = models.fit_models(cells).groupBy("target").agg(F.sum("rows").alias("rows")).collect()
    assert {r.target: r.rows for r in rows} == {"cpu": 2, "memory": 2, "vnfcs": 1}


def test_long_times_and_white_space(spark):
    times = [1_234_567_890_123_456_789, 9_007_199_254_799_999, -1, 0]
    table = spark.createDataFrame([(t, f"\t{t} \n") for t in times], "ms long, text string")
    for r in table.select("ms", minute_of_week_index(week_index("ms")).alias("a"), minute_of_day("ms").alias("b"), integer_ms(F.col("text")).alias("c")).collect():
        assert r.a == r.b == r.ms % 86_400_000 // 60_000 and r.c == r.ms


def test_a_large_grid_is_not_broadcast(spark):
    grid = spark.range(10).select(F.lit("a").alias("vdu_id"), F.col("id").cast("int").alias("w"), *(F.lit(1.0).alias(f"predicted_{c}") for c in ("cpu", "memory", "vnfcs")))
    rows = spark.createDataFrame([("a", 240_000)], "vdu_id string, ts_ms long")
    results = []
    for components, broadcast in ((50_000, False), (1, True)):
        scored = scoring.score_rows(rows, scoring.grid_for_join(grid, components))
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == broadcast
        results.append(scored.collect())
    assert results[0] == results[1]


def test_rows_are_scored_in_as_many_parts_as_the_grid_has(spark):
    # Made-up grid and snapshots: the same 2,000 cells on both sides.
    cells = spark.range(2000).select(F.concat(F.lit("vdu-"), F.col("id") % 7).alias("vdu_id"), F.col("id").cast("int").alias("w"))
    grid = cells.select("*", *(F.col("w").cast("double").alias(f"predicted_{c}") for c in ("cpu", "memory", "vnfcs")))
    rows = cells.select("vdu_id", (F.lit(3 * 86_400_000) + F.col("w") * 60_000).alias("ts_ms"))
    scored = scoring.score_rows(rows, scoring.grid_for_join(grid, 50_000))
    sizes = [r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 2000 / 4
    assert scored.where(F.col("predicted_cpu") == week_index("ts_ms")).count() == 2000


def test_a_stream_goes_on_in_its_folder(spark, sf001, tmp_path):
    """The landed topic grows between two calls; the second returns the whole result, nothing repeated."""
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    os.makedirs(f"{tables}/snapshot_feed.parquet")
    shutil.copy(f"{sf001}/load_history.parquet", tables)
    feed = spark.read.parquet(f"{sf001}/snapshot_feed.parquet")
    half = F.col("kafka_offset") % 2 == 0
    os.makedirs(f"{out}/models/_temporary")  # as a run that was stopped while writing its models leaves it
    feed.where(half).coalesce(1).write.mode("append").parquet(f"{tables}/snapshot_feed.parquet")
    first = replay.snapshot_decision_stream(spark, tables, out).count()
    feed.where(~half).coalesce(1).write.mode("append").parquet(f"{tables}/snapshot_feed.parquet")
    resumed = replay.snapshot_decision_stream(spark, tables, out)
    whole = replay.snapshot_decision_stream(spark, sf001)
    assert 0 < first < resumed.count()
    assert sorted(resumed.collect()) == sorted(whole.collect())
    assert models_folder(spark, out) == f"{out}/models-2"
