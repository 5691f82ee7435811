"""Flattening, counting, the vote truth table and action resolution."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from capacity_engine.operators import topology as topo
from capacity_engine.operators import vote as vt
from capacity_engine.schemas import SNAPSHOT


def _vnf(vid, vdus, links=True):
    lk = {"scale_up": {"href": f"http://s/{vid}/up"}, "scale_down": {"href": f"http://s/{vid}/down"},
          "scale_to_flavor": {"href": f"http://s/{vid}/{{flavor}}"}} if links else None
    return {"id": vid, "flavor": "m", "flavors": ["s", "m", "l"], "vdus": vdus, "_links": lk}


def _vdu(did, n, cpu=50.0, memory=50.0):
    return {"id": did, "vnfcs": [{"id": f"{did}-{i}", "cpu": cpu, "memory": memory} for i in range(n)]}


@pytest.fixture(scope="module")
def snapshots(spark):
    # Made-up snapshots: a redelivered copy, a service listed twice, empty lists.
    rows = [
        ("m1", 1445126400000, [_vnf("v1", [_vdu("a", 3), _vdu("b", 1)]), _vnf("v2", [_vdu("a", 2), {"id": "z", "vnfcs": []}])]),
        ("m1", 1445126400000, [_vnf("v1", [_vdu("a", 3), _vdu("b", 1)]), _vnf("v2", [_vdu("a", 2), {"id": "z", "vnfcs": []}])]),
        ("m2", 1445126460000, [_vnf("v1", [_vdu("a", 1)]), _vnf("v1", [_vdu("a", 2)], links=False), _vnf("v3", None)]),
        ("m3", 1445126400000, []),
    ]
    schema = "message_id string, ts_ms bigint, vnfs " + SNAPSHOT["vnfs"].dataType.simpleString()
    return spark.createDataFrame(rows, schema)


def test_flatten_counts_and_redelivery(snapshots):
    flat = topo.flatten_topology(snapshots)
    assert flat.count() == 3 + 1 + 2 + 1 + 2
    counts = {(r.message_id, r.vnf_id, r.vdu_id): r.vnfc_count for r in topo.instance_counts(flat).collect()}
    assert counts == {("m1", "v1", "a"): 3, ("m1", "v1", "b"): 1, ("m1", "v2", "a"): 2, ("m2", "v1", "a"): 3}


def test_component_rows_match_flattened_counts(snapshots):
    comp = topo.component_rows(snapshots).dropDuplicates(["message_id", "vnf_pos", "vdu_pos"])
    per = comp.groupBy("message_id", "vnf_id", "vdu_id").agg(F.sum("n").alias("n")).collect()
    flat = topo.instance_counts(topo.flatten_topology(snapshots)).collect()
    assert sorted((r.message_id, r.vnf_id, r.vdu_id, r.n) for r in per) == sorted(
        (r.message_id, r.vnf_id, r.vdu_id, r.vnfc_count) for r in flat
    )


# Predicted cpu and memory are 50 throughout: (cpu, memory, count, forecast, expected vote)
TRUTH_TABLE = [
    ([(80.0, 40.0, 3, 1.0)], "up"),
    ([(40.0, 40.0, 3, 3.2)], "up"),
    ([(40.0, 40.0, 3, 2.9)], "down"),
    ([(50.0, 50.0, 3, 3.0)], None),
    ([(40.0, 40.0, 3, 1.0), (40.0, 40.0, 1, 2.0)], "up"),
    ([(None, None, 3, 1.0)], "down"),
    ([(None, 60.0, 3, 3.0)], "up"),
    ([(40.0, 40.0, 3, None)], None),
]


@pytest.mark.parametrize("case,expected", TRUTH_TABLE)
def test_vote_truth_table(spark, case, expected):
    rows = [("m", "v", f"d{i}", cpu, mem, cnt, 50.0, 50.0, fc) for i, (cpu, mem, cnt, fc) in enumerate(case)]
    schema = ("message_id string, vnf_id string, vdu_id string, cpu double, memory double, vnfc_count bigint, "
              "predicted_cpu double, predicted_memory double, predicted_vnfcs double")
    scored = spark.createDataFrame(rows, schema)
    got = vt.vote(scored).collect()
    assert [r.scale_type for r in got] == ([expected] if expected else [])
    comp = scored.withColumnRenamed("cpu", "max_cpu").withColumnRenamed("memory", "max_memory")
    flags = vt.vote_components(comp).collect()
    assert [r.scale_type for r in flags] == [expected]
    ups = {tuple(r) for r in vt.scale_up_set(scored).collect()}
    downs = {tuple(r) for r in vt.scale_down_set(scored).collect()}
    assert not (ups & downs)
    assert ups | downs == {(r.message_id, r.vnf_id) for r in got}


def test_no_model_casts_no_vote(spark):
    schema = ("message_id string, vnf_id string, vdu_id string, cpu double, memory double, vnfc_count bigint, "
              "predicted_cpu double, predicted_memory double, predicted_vnfcs double")
    scored = spark.createDataFrame([("m", "v", "unregistered", 99.0, 99.0, 9, None, None, None)], schema)
    assert vt.vote(scored).count() == 0


def test_counting_by_component_only_spans_the_whole_batch(snapshots):
    flat = topo.flatten_topology(snapshots)
    per_component = {r.vdu_id: r.vnfc_count for r in topo.instance_counts(flat, by=("vdu_id",)).collect()}
    assert per_component == {"a": 3 + 2 + 3, "b": 1}


def test_instances_of_many_snapshots_stay_spread_over_tasks(spark):
    # Made-up snapshots of one service, each landed twice.
    snapshots = spark.range(0, 2000, 1, 2).selectExpr(
        "concat('m-', id) message_id", "id ts_ms",
        """array(named_struct('id', 's', 'flavor', 'f', 'flavors', array('f'),
             'vdus', array(named_struct('id', 'v', 'vnfcs', array(named_struct('id', 'i', 'cpu', 1D, 'memory', 2D)))),
             '_links', named_struct('scale_up', named_struct('href', 'u'), 'scale_down', named_struct('href', 'd'),
                                    'scale_to_flavor', named_struct('href', 't')))) vnfs""",
    )
    counted = topo.with_instance_count(topo.flatten_topology(snapshots.union(snapshots)))
    sizes = [r["count"] for r in counted.where("vnfc_count = 1").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 2000 / 4
