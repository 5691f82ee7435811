"""Follow-up jobs on small timelines with known answers, and their reruns."""

from __future__ import annotations

import tempfile

from capacity_engine.operators.timeline import held_hours, observed_around
from capacity_engine.streaming.service_state import latest_service_state

HOUR = 3_600_000


def test_observations_around_a_probe_cross_empty_hours(spark):
    seen = spark.createDataFrame(
        [("v", "b", 0, 1), ("v", "a", 0, 2), ("v", "c", 10, 3), ("v", "d", 50 * HOUR, 4)],
        "vnf_id string, message_id string, ts_ms bigint, n bigint",
    )
    probes = spark.createDataFrame(
        [(1, "v", 0, 10), (2, "v", 20 * HOUR, 21 * HOUR), (3, "v", -1, 51 * HOUR), (4, "w", 0, 0)],
        "probe_id bigint, vnf_id string, from_ms bigint, until_ms bigint",
    )
    got = {r.probe_id: (r.value_before, r.value_after) for r in observed_around(probes, seen, "n").collect()}
    assert got == {1: (2, 3), 2: (3, 4), 3: (None, None), 4: (None, None)}


def test_rates_hold_until_the_next_observation(spark):
    seen = spark.createDataFrame(
        [("v", "a", 0, 2.0), ("v", "b", HOUR // 2, 4.0), ("v", "c", 10 * HOUR, 9.0), ("w", "a", 5, 1.0)],
        "vnf_id string, message_id string, ts_ms bigint, extra double",
    )
    got = {r.vnf_id: (r.observed_hours, r.extra) for r in held_hours(seen, ["extra"]).collect()}
    assert got == {"v": (10.0, 2.0 * 0.5 + 4.0 * 9.5), "w": (0.0, 0.0)}
