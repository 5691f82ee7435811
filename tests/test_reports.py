"""Reports without reference SQL, checked against exact or brute-force versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from capacity_engine.operators import quality as q
from capacity_engine.plans import reports


def test_approx_distinct_instances_close_to_exact(spark, sf01):
    approx = {r.vnf_id: r.instances for r in reports.approx_distinct_instances(spark, sf01).collect()}
    from capacity_engine.operators.topology import flatten_topology
    from capacity_engine.plans.common import landed_snapshots

    flat = flatten_topology(landed_snapshots(spark, sf01))
    exact = {r.vnf_id: r.n for r in flat.groupBy("vnf_id").agg(F.countDistinct("vnfc_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.05 * n), (k, approx[k], n)


def _flips_brute_force(rows):
    df = pd.DataFrame(rows, columns=["vnf_id", "ts_ms", "message_id", "scale_type"]).sort_values(["vnf_id", "ts_ms", "message_id"])
    out = {}
    for v, g in df.groupby("vnf_id"):
        t = g["scale_type"].tolist()
        out[v] = (len(t), t.count("up"), t.count("down"), sum(a != b for a, b in zip(t, t[1:])))
    return out


def test_decision_flapping_matches_brute_force_across_buckets(spark):
    rng = np.random.default_rng(5)
    # Made-up decisions: one busy service spanning many time buckets, ties in time.
    rows = []
    for i in range(400):
        v = "busy" if i % 3 else f"svc-{i % 7}"
        ts = int(1791072000000 + rng.integers(0, 6) * 3_600_000 + rng.integers(0, 3) * 60_000)
        rows.append((v, ts, f"m{i:04d}", "up" if rng.random() < 0.6 else "down"))
    df = spark.createDataFrame(rows, "vnf_id string, ts_ms bigint, message_id string, scale_type string")
    got = {r.vnf_id: (r.decisions, r.ups, r.downs, r.flips) for r in q.decision_flapping(df).collect()}
    assert got == _flips_brute_force(rows)


def test_utilization_quantiles_within_rank_bound(spark, sf01):
    from capacity_engine.session import read_table

    lh = read_table(spark, sf01, "load_history").toPandas()
    got = {r.vdu_id: r for r in reports.utilization_quantiles(spark, sf01).collect()}
    for vdu, g in lh.groupby("vdu", dropna=False):
        vals = np.sort(g["cpu"].dropna().to_numpy())
        n = vals.size
        if n == 0:
            assert got[vdu].cpu_p50 is None
            continue
        for q_, v in ((0.5, got[vdu].cpu_p50), (0.95, got[vdu].cpu_p95), (0.99, got[vdu].cpu_p99)):
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo - 0.01 * n - 1 <= q_ * n <= hi + 0.01 * n + 1, (vdu, q_, v)


def test_late_snapshots_lag(spark, sf01):
    rows = reports.late_snapshots(spark, sf01).collect()
    assert rows, "the feed holds late snapshots"
    for r in rows:
        assert r.publish_ms - r.ts_ms > 3_600_000
        assert r.lag == (r.publish_ms - r.ts_ms) // 60_000


def test_equal_rows_are_gathered_before_they_are_grouped(spark):
    # Made-up readings: each comes twice, in different splits, some without a number.
    once = spark.range(0, 4000, 1, 4).select(
        F.concat(F.lit("vdu-"), F.col("id") % 7).alias("vdu"),
        F.when(F.col("id") % 5 > 0, F.col("id") / 8).alias("cpu"),
        F.col("id").cast("string").alias("timestamp"),
    )
    found = q.dedupe_rows(once.union(once))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")  # nothing is grouped where the rows are read
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1000 / 4  # a quarter of one split at most
    assert found.exceptAll(once).isEmpty()
