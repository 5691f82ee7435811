"""Decided-row messages: export, decoding, rejection and re-nesting."""

from __future__ import annotations

import json

from capacity_engine.operators.topology import nest_topology


def _row(vdu, vnfc, st="down", **kw):
    r = {"vnfid": "v", "vduid": vdu, "vnfcid": vnfc, "vnfcCount": 2, "flavor": "m", "flavors": ["s", "m"],
         "scale_up": "http://u", "scale_down": "http://d", "scale_to_flavor": "http://{flavor}", "cpu": 70.0,
         "memory": 40.0, "predictedCpu": 50.0, "predictedMemory": 50.0, "predictedVnfc": 2.9, "scale_type": st}
    r.update(kw)
    return r


def test_nest_keeps_instances_and_truncates_forecast(spark):
    # Made-up decided rows of one service, with a repeated instance row.
    rows = [("m", "v", "b", "2", 1, "m", ["s"], "u", "d", "f", 1.0, 2.0, 5.0, 6.0, 2.9, "down"),
            ("m", "v", "a", "1", 2, "l", ["s"], "u", "d", "f", 3.0, 4.0, 7.0, 8.0, 1.5, "down"),
            ("m", "v", "a", "0", 2, "s", ["s"], "u", "d", "f", 3.0, 4.0, 9.0, 9.0, 3.7, "up"),
            ("m", "v", "a", "0", 2, "s", ["s"], "u", "d", "f", 3.0, 4.0, 9.0, 9.0, 3.7, "up")]
    df = spark.createDataFrame(
        rows,
        "message_id string, vnfid string, vduid string, vnfcid string, vnfcCount bigint, flavor string, flavors array<string>, "
        "scale_up string, scale_down string, scale_to_flavor string, cpu double, memory double, predictedCpu double, "
        "predictedMemory double, predictedVnfc double, scale_type string",
    )
    out = nest_topology(df).collect()
    assert len(out) == 1
    svc = out[0]
    assert svc.flavor == "s" and svc.scale_type == "up"
    assert [v.id for v in svc.vdus] == ["a", "b"]
    a, b = svc.vdus
    assert a.predicted_vnfcs == 3 and b.predicted_vnfcs == 2 and a.predicted_cpu == 9.0
    assert [c.id for c in a.vnfcs] == ["0", "0", "1"]
    assert sum(len(v.vnfcs) for v in svc.vdus) == len(rows)
