"""Schedules, quantiles, level shifts and smoothing against brute force, on rows that the tests make up."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from capacity_engine.operators import trends
from capacity_engine.operators.planning import cheapest_schedule, need_intervals, plan_schedules
from capacity_engine.plans.planning import scaling_plan

HISTORY = "vdu_id string, ts_ms long, vnfcs double, metric double"


def cost(plan, change_cost):
    return sum(plan) + change_cost * sum(now != before for before, now in zip((plan[-1], *plan), plan))


@pytest.mark.parametrize("change_cost", [0, 1, 3, 10])
def test_schedules_are_the_cheapest_of_all(change_cost):
    draw = random.Random(change_cost)
    for _ in range(60):
        needed = [draw.randint(0, 4) for _ in range(draw.randint(1, 6))]
        allowed = (plan for plan in itertools.product(range(6), repeat=len(needed)) if all(p >= n for p, n in zip(plan, needed)))
        assert cheapest_schedule(needed, change_cost) == list(min(allowed, key=lambda plan: (cost(plan, change_cost), plan)))


def test_each_component_is_planned_on_its_own(spark, sf001):
    rows = [(vdu, dow, hour, 9 if hour in busy else 2) for vdu, busy in (("a", {8, 9, 11}), ("b", {12})) for dow in range(1, 8) for hour in range(24)]
    needs = spark.createDataFrame(rows, "vdu_id string, dow int, hour int, needed long")
    planned = {(r.vdu_id, r.dow, r.hour): r.planned for r in plan_schedules(needs, 4).collect()}
    assert len(planned) == 336
    assert [planned["a", 3, hour] for hour in (7, 8, 10, 11, 12)] == [2, 9, 9, 9, 2]
    stored = scaling_plan(spark, sf001)
    assert stored.where("planned < needed").isEmpty() and stored.count() == 168 * stored.select("vdu_id").distinct().count()


def test_quantiles_keep_their_rank(spark):
    draw = random.Random(2)
    sunday = 1_788_652_800_000
    rows = [("a", sunday + draw.randrange(7_200_000), float(draw.randint(0, 3000)), None) for _ in range(5000)]
    rows += [("b", sunday, 7.0, None), ("b", sunday, None, None), ("b", sunday, float("nan"), None), (None, sunday, 1.0, None), ("b", None, 1.0, None)]
    groups = defaultdict(list)
    for vdu, ts, need, _ in rows[:5001]:
        groups[vdu, 1, (ts - sunday) // 3_600_000].append(need)
    found = need_intervals(spark.createDataFrame(rows, HISTORY).repartition(4)).collect()
    assert {(r.vdu_id, r.dow, r.hour): r.n for r in found} == {key: len(own) for key, own in groups.items()}
    for row in found:
        own = groups[row.vdu_id, row.dow, row.hour]
        for share, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert value in own
            assert sum(x < value for x in own) <= (share + 0.01) * len(own) and sum(x <= value for x in own) >= (share - 0.01) * len(own)


def test_cuts_are_the_cheapest_of_all():
    draw = np.random.default_rng(4)
    for case in range(80):
        values = draw.integers(0, 4, draw.integers(1, 9)).astype(float)
        penalty = [0.0, 0.5, 2.0, 5.0][case % 4]

        def total(cuts):
            return sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(values, cuts[1:]))

        every = [(0, *cuts) for n in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), n)]
        least = min(map(total, every))
        best = min((cuts for cuts in every if total(cuts) <= least + 1e-9 * abs(least) + 1e-12), key=lambda cuts: (len(cuts), cuts))
        assert trends.cut_levels(values, penalty) == list(best)


def test_a_lasting_shift_is_found_and_the_weekly_pattern_is_not(spark):
    start = 1_788_652_800_000
    rows = []
    for day in range(28):
        weekend = 40.0 if day % 7 in (0, 6) else 100.0
        for minute in (0, 700):
            ts = start + day * 86_400_000 + minute * 60_000
            rows += [("steady", ts, None, weekend), ("shifted", ts, None, weekend * (1.5 if day >= 17 else 1)), ("steady", ts, None, None)]
    history = spark.createDataFrame(rows, HISTORY)
    found = sorted(trends.load_levels(history, start, start + 28 * 86_400_000).collect())
    first = datetime.date(2026, 9, 6)
    spans = [(r.vdu_id, (r.first_day - first).days, (r.last_day - first).days, r.days) for r in found]
    assert spans == [("shifted", 0, 16, 17), ("shifted", 17, 27, 11), ("steady", 0, 27, 28)]


@pytest.mark.parametrize("half_life", [60, 0.5, 10_000])
def test_smoothing_equals_a_plain_loop(spark, half_life):
    draw = random.Random(1)
    rows = [(vdu, 60_000 * minute + draw.randrange(60_000), None, draw.uniform(0, 900)) for vdu in "ab" for minute in draw.sample(range(-3000, 9000), 700)]
    rows += [*rows[:40], ("a", 5, None, None), ("a", 5, None, float("nan")), ("c", 10**12, None, 5.0)]
    minutes = defaultdict(list)
    for vdu, ts, _, metric in rows:
        if metric is not None and metric == metric:
            minutes[vdu, ts // 60_000].append(metric)
    expected, last = {}, {}
    for vdu, minute in sorted(minutes):
        load = sum(minutes[vdu, minute]) / len(minutes[vdu, minute])
        before, value = last.get(vdu, (minute, load))
        fade = 0.5 ** ((minute - before) / half_life)
        last[vdu] = minute, fade * value + (1 - fade) * load
        expected[vdu, minute * 60_000] = load, last[vdu][1]
    found = {(r.vdu_id, r.ts_ms): (r.load, r.smoothed) for r in trends.smoothed_loads(spark.createDataFrame(rows, HISTORY), half_life).collect()}
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in found)
