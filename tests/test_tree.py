"""The grouped tree fit against a direct, exact restatement of the split rules."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from capacity_engine.operators.models import fit_history_models, history_cell_stats, leaf_grid, scoring_grid
from capacity_engine.operators.tree import fit_leaves
from capacity_engine.schemas import MODEL_LEAVES


def brute_force_leaves(rows, max_depth=10):
    """rows: list of (dow, minute, label as Fraction). Returns sorted leaf tuples."""
    all_vals = [sorted({r[0] for r in rows}), sorted({r[1] for r in rows})]

    def grow(part, box, depth):
        n = len(part)
        s = sum(r[2] for r in part)
        best = None
        if depth < max_depth and len({r[2] for r in part}) > 1:
            for f in (0, 1):
                vals = sorted({r[f] for r in part})
                for v in vals[:-1]:
                    left = [r for r in part if r[f] <= v]
                    nl, sl = len(left), sum(r[2] for r in left)
                    score = (sl * n - s * nl) ** 2 / (nl * (n - nl))
                    if score > 0 and (best is None or score > best[0]):
                        best = (score, f, v)
        if best is None:
            return [(*box, float(s / n), n)]
        _, f, v = best
        nxt = all_vals[f][all_vals[f].index(v) + 1]
        bound = (v + nxt) // 2
        lb, rb = list(box), list(box)
        lb[2 * f + 1] = bound
        rb[2 * f] = bound + 1
        return grow([r for r in part if r[f] <= v], lb, depth + 1) + grow([r for r in part if r[f] > v], rb, depth + 1)

    return sorted(grow(rows, [1, 7, 0, 1439], 0))


def cells_of(rows):
    df = pd.DataFrame(rows, columns=["dow", "minute", "label"])
    df["units"] = (df["label"].map(lambda x: x * 1_000_000)).map(int)
    df["label_f"] = df["label"].map(float)
    g = df.groupby(["dow", "minute"]).agg(
        n=("units", "size"), units_low=("units", "sum"), label_min=("label_f", "min"), label_max=("label_f", "max")
    ).reset_index()
    g["units_high"], g["units_low"] = g["units_low"] // 2**31, g["units_low"] % 2**31
    g["units_rest"] = 0
    return g


def fitted(rows, depth=10):
    out = fit_leaves(cells_of(rows), depth)
    return sorted(tuple(x) for x in out[["dow_from", "dow_to", "minute_from", "minute_to", "prediction", "rows"]].itertuples(index=False, name=None))


def same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and x[5] == y[5] and abs(x[4] - y[4]) <= 1e-12 * max(1.0, abs(y[4]))


@pytest.mark.parametrize("seed", range(12))
def test_matches_brute_force_on_random_series(seed):
    rng = np.random.default_rng(seed)
    k = int(rng.integers(1, 60))
    # Few distinct values and two-decimal labels make exact ties common.
    rows = [
        (int(rng.integers(1, 8)), int(rng.choice([0, 15, 30, 600, 601, 1439])), Fraction(int(rng.integers(0, 6)) * 25, 100))
        for _ in range(k)
    ]
    same(fitted(rows), brute_force_leaves(rows))


@pytest.mark.parametrize("depth", [0, 1, 2, 3])
def test_depth_limit(depth):
    rng = np.random.default_rng(7)
    rows = [(int(rng.integers(1, 8)), int(rng.integers(0, 1440)), Fraction(int(rng.integers(0, 10000)), 100)) for _ in range(200)]
    got = fitted(rows, depth)
    assert len(got) <= 2**depth
    same(got, brute_force_leaves(rows, depth))


def test_tie_prefers_day_then_lower_value():
    # Splitting at dow 2 and at minute 10 separate the same rows: day wins.
    rows = [(1, 5, Fraction(1)), (3, 20, Fraction(5))]
    got = fitted(rows)
    assert [g[:4] for g in got] == [(1, 2, 0, 1439), (3, 7, 0, 1439)]


def test_constant_labels_make_one_leaf():
    rows = [(d, m, Fraction(5001, 100)) for d in (1, 4, 7) for m in (0, 700, 1439)]
    got = fitted(rows)
    assert got == [(1, 7, 0, 1439, 50.01, 9)]


def test_leaves_partition_the_week(spark):
    rng = np.random.default_rng(3)
    rows = [("c", int(ts), float(rng.integers(0, 1000)) / 10, float(rng.integers(0, 100)), float(rng.integers(1, 5)))
            for ts in rng.integers(1788652800000, 1791072000000, 3000)]
    hist = spark.createDataFrame(rows, "vdu_id string, ts_ms bigint, cpu double, memory double, vnfcs double")
    leaves = fit_history_models(hist)
    grid = leaf_grid(leaves)
    per = grid.groupBy("target").count().collect()
    assert {r.target: r["count"] for r in per} == {"cpu": 10080, "memory": 10080, "vnfcs": 10080}
    assert grid.select("target", "dow", "minute").distinct().count() == 3 * 10080
    sums = leaves.groupBy("target").sum("rows").collect()
    assert all(r["sum(rows)"] == 3000 for r in sums)


def test_cell_stats_skip_null_labels_per_target(spark):
    hist = spark.createDataFrame(
        [("c", 1445126400000, None, 10.0, 1.0), ("c", 1445126400000, 30.0, None, 1.0)],
        "vdu_id string, ts_ms bigint, cpu double, memory double, vnfcs double",
    )
    cells = {r.target: (r.n, r.label_sum) for r in history_cell_stats(hist).collect()}
    assert cells == {"cpu": (1, 30.0), "memory": (1, 10.0), "vnfcs": (2, 2.0)}


def test_fit_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(11)
    rows = [("c", int(ts), float(rng.integers(0, 10000)) / 100, 1.0, 1.0) for ts in rng.integers(1445126400000, 1445731200000, 2000)]
    hist = spark.createDataFrame(rows, "vdu_id string, ts_ms bigint, cpu double, memory double, vnfcs double")
    a = sorted(fit_history_models(hist.repartition(1)).collect())
    b = sorted(fit_history_models(hist.repartition(7)).collect())
    assert a == b


def test_targets_mapping_can_swap_labels(spark):
    hist = spark.createDataFrame(
        [("c", 1445126400000, 90.0, 10.0, 1.0), ("c", 1445212800000, 90.0, 10.0, 1.0)],
        "vdu_id string, ts_ms bigint, cpu double, memory double, vnfcs double",
    )
    swapped = {"vnfcs": "vnfcs", "cpu": "memory", "memory": "cpu"}
    got = {r.target: r.prediction for r in fit_history_models(hist, swapped).collect()}
    assert got == {"vnfcs": 1.0, "cpu": 10.0, "memory": 90.0}


def test_leaf_means_keep_labels_of_any_size(spark):
    minutes = [1445126400000 + 60_000 * i for i in range(4)]
    small = [("small", t, label, 6.4e10, 0.1) for t, label in zip(minutes, [1e-7, 1e-7, 3e-7, 3e-7])]
    large = [("large", minutes[0], 1e-7, label, 0.1) for label in [6.4e10] * 400 + [6.8e10] * 400]
    hist = spark.createDataFrame(small + large, "vdu_id string, ts_ms bigint, cpu double, memory double, vnfcs double")
    got = {(r.vdu_id, r.target): r.prediction for r in fit_history_models(hist).collect()}
    assert got[("small", "cpu")] == pytest.approx(2e-7, rel=1e-12)
    assert got[("large", "cpu")] == 1e-7
    assert got[("large", "memory")] == 6.6e10
    assert got[("small", "vnfcs")] == got[("large", "vnfcs")] == 0.1


def test_a_reading_that_is_no_number_leaves_other_labels_and_models_alone(spark):
    schema = "vdu_id string, ts_ms bigint, cpu double, memory double, vnfcs double"
    good = [("a", 1445126400000, 10.0, 20.0, 1.0), ("b", 1445126400000, 30.0, 40.0, 2.0)]
    bad = [("a", 1445126400000, float("nan"), 20.0, 1.0), ("a", 1445126400000, float("inf"), 20.0, 1.0)]
    plain = {(r.vdu_id, r.target): r.prediction for r in fit_history_models(spark.createDataFrame(good, schema)).collect()}
    mixed = {(r.vdu_id, r.target): r.prediction for r in fit_history_models(spark.createDataFrame(good + bad, schema)).collect()}
    assert mixed == plain


def test_grid_brings_leaves_together_before_expanding_them(spark):
    # Made-up models: one leaf for each target, over the whole week.
    leaves = [(f"vdu-{i}", t, 1, 7, 0, 1439, float(i + k), 1) for i in range(3) for k, t in enumerate(("cpu", "memory", "vnfcs"))]
    grid = scoring_grid(spark.createDataFrame(leaves, MODEL_LEAVES))
    plan = grid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Generate") < plan.index("Exchange")  # leaves move, cells don't
    found = grid.groupBy("vdu_id", "predicted_cpu", "predicted_memory", "predicted_vnfcs").count().collect()
    assert sorted(map(tuple, found)) == [(f"vdu-{i}", i, i + 1, i + 2, 10_080) for i in range(3)]


def test_rows_of_a_cell_are_brought_together_before_they_are_combined(spark):
    # Made-up readings: 40 components over two weeks, each minute's readings next to each other.
    minute, first = 60_000, 1_788_652_800_000
    history = spark.range(0, 40 * 200, 1, 4).select(
        F.concat(F.lit("vdu-"), F.col("id") % 40).alias("vdu_id"),
        (F.lit(first) + F.floor(F.col("id") / 40) % 100 * minute + F.floor(F.col("id") / 4000) * 7 * 1440 * minute).alias("ts_ms"),
        *[(F.col("id") % 8).cast("double").alias(t) for t in ("vnfcs", "cpu", "memory")],
    )
    cells = history_cell_stats(history)
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")  # rows move, then combine
    assert {tuple(r) for r in cells.groupBy("target", "n").count().collect()} == {(t, 2, 4000) for t in ("vnfcs", "cpu", "memory")}
