"""Flattening, counting and re-nesting of service > component > instance topology.

Snapshots carry services (VNF) holding components (VDU) holding running
instances (VNFC). Every operator here works row-locally on a snapshot or on
compact per-component rows; redelivered copies of a snapshot are identical,
so they are removed by their positions inside the message rather than by
shuffling whole nested snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.session import work_partitions

DEFAULT_COUNT_KEYS = ("message_id", "vnf_id", "vdu_id")


def snapshots_from_topology(topology: DataFrame) -> DataFrame:
    """Landed topology rows as snapshots: (message_id, ts_ms, vnfs), unusable rows dropped."""
    return topology.select(
        "message_id", F.col("timestamp").cast("bigint").alias("ts_ms"), "vnfs"
    ).where(F.col("ts_ms").isNotNull() & F.col("vnfs").isNotNull())


def _vnf_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "message_id",
        "ts_ms",
        F.posexplode("vnfs").alias("vnf_pos", "vnf"),
    )


def flatten_topology(snapshots: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per instance element under each service and component element.

    A null or empty array yields no rows for its parent. With ``dedupe``,
    repeated copies of one message_id collapse to one copy; copies are
    identical, so positions inside the message identify an instance.
    """
    vdus = _vnf_rows(snapshots).select(
        "message_id",
        "ts_ms",
        "vnf_pos",
        F.col("vnf.id").alias("vnf_id"),
        F.col("vnf.flavor").alias("flavor"),
        F.col("vnf.flavors").alias("flavors"),
        F.col("vnf._links.scale_up.href").alias("scale_up"),
        F.col("vnf._links.scale_down.href").alias("scale_down"),
        F.col("vnf._links.scale_to_flavor.href").alias("scale_to_flavor"),
        F.posexplode("vnf.vdus").alias("vdu_pos", "vdu"),
    )
    rows = vdus.select(
        "*",
        F.col("vdu.id").alias("vdu_id"),
        F.posexplode("vdu.vnfcs").alias("vnfc_pos", "vnfc"),
    )
    if dedupe:
        # Partitioning by message lets the per-component counts, windows and
        # per-service votes that follow reuse this one shuffle. All of them sort
        # their rows, so the number of parts is set and not left to their packed size.
        rows = rows.repartition(work_partitions(rows), "message_id").dropDuplicates(["message_id", "vnf_pos", "vdu_pos", "vnfc_pos"])
    return rows.select(
        "message_id",
        "ts_ms",
        "vnf_id",
        "vdu_id",
        F.col("vnfc.id").alias("vnfc_id"),
        F.col("vnfc.cpu").alias("cpu"),
        F.col("vnfc.memory").alias("memory"),
        "flavor",
        "flavors",
        "scale_up",
        "scale_down",
        "scale_to_flavor",
    )


def instance_counts(instances: DataFrame, by: Sequence[str] = DEFAULT_COUNT_KEYS) -> DataFrame:
    """Rows per key, not distinct instance ids: a service listed twice counts both listings."""
    return instances.groupBy(*by).agg(F.count(F.lit(1)).alias("vnfc_count"))


def with_instance_count(instances: DataFrame, by: Sequence[str] = DEFAULT_COUNT_KEYS) -> DataFrame:
    """Attach to every row the number of rows sharing its key.

    A window count keeps the plan to one shuffle on the key and avoids
    joining the counts back.
    """
    from pyspark.sql import Window

    return instances.withColumn(
        "vnfc_count", F.count(F.lit(1)).over(Window.partitionBy(*by))
    )


def distinct_vdus(df: DataFrame, col: str = "vdu_id") -> DataFrame:
    """The distinct component ids, exactly as stored."""
    return df.select(F.col(col).alias("vdu_id")).distinct()


def component_rows(snapshots: DataFrame, with_links: bool = False) -> DataFrame:
    """One compact row per component element of each service element.

    Carries what the vote needs without the instances: instance elements in
    the listing (``n``), and the highest CPU and memory among them (nulls
    skipped). Positions identify the element for redelivery removal.

    With ``with_links`` every service listing yields at least one row and all
    rows carry the listing's up and down links; rows that are not a component
    with instances have a null ``n``.
    """
    explode = F.posexplode_outer if with_links else F.posexplode
    links = (
        [
            F.col("vnf._links.scale_up.href").alias("scale_up"),
            F.col("vnf._links.scale_down.href").alias("scale_down"),
        ]
        if with_links
        else []
    )
    vdus = _vnf_rows(snapshots).select(
        "message_id",
        "ts_ms",
        "vnf_pos",
        F.col("vnf.id").alias("vnf_id"),
        *links,
        explode("vnf.vdus").alias("vdu_pos", "vdu"),
    )
    size = F.size("vdu.vnfcs")
    rows = vdus.select(
        "message_id",
        "ts_ms",
        "vnf_pos",
        "vdu_pos",
        "vnf_id",
        F.col("vdu.id").alias("vdu_id"),
        F.when(size > 0, size).alias("n"),
        F.array_max(F.transform("vdu.vnfcs", lambda x: x["cpu"])).alias("max_cpu"),
        F.array_max(F.transform("vdu.vnfcs", lambda x: x["memory"])).alias("max_memory"),
        *[c for c in ("scale_up", "scale_down") if with_links],
    )
    return rows if with_links else rows.where(F.col("n").isNotNull())


def service_links(snapshots: DataFrame) -> DataFrame:
    """One row per service element with its three link targets."""
    return _vnf_rows(snapshots).select(
        "message_id",
        F.col("vnf.id").alias("vnf_id"),
        F.col("vnf._links.scale_up.href").alias("scale_up"),
        F.col("vnf._links.scale_down.href").alias("scale_down"),
        F.col("vnf._links.scale_to_flavor.href").alias("scale_to_flavor"),
    )


def nest_topology(decided: DataFrame, by: Sequence[str] = ("message_id", "vnfid")) -> DataFrame:
    """Regroup flat decided rows into service > component > instance nesting.

    One row per ``by`` key. The service's first row, least by (vduid, vnfcid,
    then the remaining columns in table order, nulls first), supplies flavor,
    flavors, scale_type and links; each component's first row, chosen the same
    way, supplies its predictions, with the instance forecast truncated toward
    zero. Instances are sorted by id, then cpu, then memory. Both levels are
    distributed aggregations: no rows are collected to the driver.
    """
    by = list(by)
    # Both aggregation levels below are keyed by ``by`` first, so one shuffle serves both.
    decided = decided.repartition(*by)
    cols = [c for c in decided.columns if c not in by]
    order_cols = ["vduid", "vnfcid"] + [c for c in cols if c not in ("vduid", "vnfcid")]
    # A struct compares field by field with nulls first, giving a repeatable "first".
    order_key = F.struct(*[F.col(c) for c in order_cols])
    per_vdu = decided.groupBy(*by, "vduid").agg(
        F.min_by(
            F.struct("predictedCpu", "predictedMemory", "predictedVnfc"), order_key
        ).alias("first"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("vnfcid").alias("id"),
                    F.col("cpu").alias("cpu"),
                    F.col("memory").alias("memory"),
                )
            )
        ).alias("vnfcs"),
        F.min(order_key).alias("first_key"),
        F.min_by(
            F.struct("flavor", "flavors", "scale_type", "scale_up", "scale_down", "scale_to_flavor"),
            order_key,
        ).alias("first_vnf"),
    )
    vdu_struct = F.struct(
        F.col("vduid").alias("id"),
        F.col("first.predictedCpu").alias("predicted_cpu"),
        F.col("first.predictedMemory").alias("predicted_memory"),
        F.col("first.predictedVnfc").cast("int").alias("predicted_vnfcs"),
        F.col("vnfcs"),
    )
    nested = per_vdu.groupBy(*by).agg(
        F.min_by(F.col("first_vnf"), F.col("first_key")).alias("svc"),
        F.sort_array(F.collect_list(vdu_struct)).alias("vdus"),
    )
    return nested.select(
        *by,
        F.col("svc.flavor").alias("flavor"),
        F.col("svc.flavors").alias("flavors"),
        F.col("svc.scale_type").alias("scale_type"),
        F.col("svc.scale_up").alias("scale_up"),
        F.col("svc.scale_down").alias("scale_down"),
        F.col("svc.scale_to_flavor").alias("scale_to_flavor"),
        "vdus",
    )
