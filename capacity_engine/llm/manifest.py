"""A Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

Rows are leaves. Within a group, such as a source, they are ordered; every ``FAN_OUT``
neighbouring digests are hashed into one, and so on until one is left. The groups' digests
are then joined in the same way. Every hash is kept as a record from a digest to its
children, so the manifest is a directed graph addressed by content. A proof is found by
descending it from the root: the digits of a leaf's rank say which child to follow, and the
children not followed are the proof. Leaves that share their leading digits descend together,
so that no step meets all of them at one record.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.session import materialize

FAN_OUT = 16
NO_PATH = "CAST(array() AS array<struct<left: string, right: string>>)"


class Manifest(NamedTuple):
    """The stored graph; ``root`` is null for an empty dataset."""

    leaves: DataFrame  # row (all columns given), tree, rank, size (of the tree), digest
    subroots: DataFrame  # tree, digest, levels: the top of every group's tree, and how far it is above the leaves
    records: DataFrame  # digest, children
    tree_levels: int  # of the tallest group
    group_levels: int  # between the root and the groups' tops
    root: str | None


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's values: each as its number of UTF-8 bytes, a colon and the value, and a null as ``-``."""
    texts = [F.col(name).cast("string") for name in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str) -> Manifest:
    """Hash the digests in column ``leaf`` up to one root, by ``group`` in the order of ``key``.

    Groups are ordered by value, null first. Within a group null keys come first, and rows with equal keys are
    ordered by their digest, so that repeated rows are leaves of their own and a rerun gives the same root. All columns
    of ``rows`` are kept in the leaves' ``row``, whatever their names. An empty table has no root.
    """
    packed = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    packed = materialize(packed, "manifest-rows")  # texts are read and hashed once
    groups = _ranked(packed.select(F.lit(0).alias("tree"), "group").distinct(), ["group"], "manifest-groups")
    groups = groups.select(F.col("group").alias("same_group"), F.col("rank").alias("tree"))
    leaves = packed.join(groups, F.col("group").eqNullSafe(F.col("same_group"))).drop("group", "same_group")
    leaves = _ranked(leaves, ["key", "digest"], "manifest-leaves").drop("key")
    subroots, records, tree_levels = _hash_upwards(leaves)
    subroots = materialize(subroots, "manifest-subroots")
    top = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.lit(subroots.count()).alias("size"), "digest")
    tops, more, group_levels = _hash_upwards(top)
    records = [*records, *more] or [top.select("digest", F.array("digest").alias("children")).where("false")]
    store = materialize(reduce(DataFrame.unionByName, records).dropDuplicates(["digest"]), "manifest-records")
    root = tops.first()
    return Manifest(leaves, subroots, store, tree_levels, group_levels, root and root["digest"])


def _ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each row's ``rank`` in its ``tree``, from 0, and the tree's ``size``, however large a tree is.

    Rows are sorted in ranges over all tasks. A row's running number within its range and the number of rows in the
    ranges before it give the rank, so that only one row for each range and tree has to be summed up.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = materialize(ordered.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)  # the running number holds the range above the place within it
    stretches = placed.groupBy("tree", part.alias("part")).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = "sum(rows) OVER (PARTITION BY tree ORDER BY part) - rows - first"
    stretches = stretches.selectExpr("tree", "part", f"{before} AS shift", "sum(rows) OVER (PARTITION BY tree) AS size")
    ranked = placed.withColumn("part", part).join(stretches, ["tree", "part"])
    return ranked.withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _hash_upwards(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame], int]:
    """Hash ``nodes`` (``tree, rank, size, digest``) up to each tree's top: tops with their levels, records, most levels."""
    most = nodes.agg(F.max("size")).first()[0] or 0
    tops, records, level = [], [], 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", "digest", F.lit(level).alias("levels")))
        if most <= 1:
            return reduce(DataFrame.unionByName, tops), records, level
        run = nodes.where("size > 1").groupBy("tree", F.expr(f"rank div {FAN_OUT} AS rank"))
        children = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
        parents = run.agg(F.expr(f"(max(size) + {FAN_OUT - 1}) div {FAN_OUT} AS size"), children.alias("children"))
        nodes = materialize(parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-level")
        records.append(nodes.select("digest", "children"))
        most, level = -(-most // FAN_OUT), level + 1


def _siblings(place: str) -> Column:
    """The digests in ``children`` before and after the one at ``place``, as two texts."""
    return F.expr(
        f"struct(array_join(slice(children, 1, {place}), '') AS left, array_join(slice(children, {place} + 2, {FAN_OUT}), '') AS right)"
    )


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Add ``path`` to the given rows of ``manifest.leaves``, or to all: the siblings on the way from the leaf to the root.

    Each step of a path is one record's ``left`` and ``right`` siblings, which are empty where a node has none. With few
    leaves, only the records above them are read.
    """
    wanted, leaves = leaves, manifest.leaves if leaves is None else leaves
    if manifest.root is None:
        return leaves.withColumn("path", F.expr(NO_PATH))
    records = manifest.records.withColumnRenamed("digest", "record")

    def open_above(nodes: DataFrame, level: int) -> DataFrame:
        """Join ``nodes`` (``tree, rank, levels, digest, path``) with their children, where they are above ``level``."""
        return nodes.join(records, (F.col("digest") == F.col("record")) & (F.col("levels") > level), "left").drop("record")

    def descend(nodes: DataFrame, level: int, asked: DataFrame | None) -> DataFrame:
        """Go down to ``level``, to all nodes there or only to those that ``asked`` (``tree, rank``) names."""
        opened = open_above(nodes, level).select("*", F.posexplode_outer("children").alias("place", "child"))
        stays = F.col("child").isNull()
        found = opened.select(
            "tree",
            F.when(stays, F.col("rank")).otherwise(F.col("rank") * FAN_OUT + F.col("place")).alias("rank"),
            "levels",
            F.coalesce("child", "digest").alias("digest"),
            F.when(stays, F.col("path")).otherwise(F.array_append("path", _siblings("place"))).alias("path"),
        )
        return found if asked is None else found.join(asked.distinct(), ["tree", "rank"], "left_semi")

    nodes = leaves.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(0).cast("long").alias("rank"),
        F.lit(manifest.group_levels).alias("levels"),
        F.lit(manifest.root).alias("digest"),
        F.expr(NO_PATH).alias("path"),
    )
    for level in reversed(range(manifest.group_levels)):
        nodes = descend(nodes, level, wanted and wanted.selectExpr("0L AS tree", f"tree div {FAN_OUT**level} AS rank"))
    nodes = nodes.select(F.col("rank").alias("tree"), "path").join(manifest.subroots, "tree").withColumn("rank", F.lit(0).cast("long"))
    for level in reversed(range(1, manifest.tree_levels)):
        nodes = descend(nodes, level, wanted and wanted.selectExpr("tree", f"rank div {FAN_OUT**level} AS rank"))
    runs = open_above(nodes, 0).select("tree", F.col("rank").alias("run"), "children", "path")
    found = leaves.withColumn("run", F.expr(f"rank div {FAN_OUT}")).join(runs, ["tree", "run"])
    last = _siblings(f"CAST(rank % {FAN_OUT} AS int)")
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.array_append("path", last))  # a lone leaf has no run
    return found.withColumn("path", F.reverse(path)).drop("run", "children")


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest and its path lead to; it is the manifest's only if the row is unchanged."""
    return F.aggregate(path, F.col(leaf), lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: str = "path") -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
