"""The prefixes that conversations share, as a trie with counts for every node.

Serving and training can compute a shared opening once. The trie says which openings are
shared, by how many conversations, and how much text that saves.

Each task inserts its conversations into a compacted trie whose nodes are found by hashes: a
node's handle is the prefix at the depth, among those on its edge, that the largest power of
two divides. A binary search over such depths finds the node where a conversation leaves the
trie, in steps that grow with the logarithm of its length. The edges are then expanded
into single turns, and Spark adds up what different tasks found for the same prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.session import materialize

ROOT = bytes(16)
MOST_TURNS = 400_000
ENDS_TOGETHER = 1 << 16
NODE_SCHEMA = "node binary, parent binary, depth long, n_convs long, conv_id long, bytes long"


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A node with the edge above it: the turns after ``top`` and up to ``depth`` of ``path``."""

    __slots__ = ("parent", "top", "depth", "path", "sizes", "convs", "least")

    def __init__(self, parent: Node | None, top: int, depth: int, path: list[bytes], sizes: list[int]):
        self.parent, self.top, self.depth, self.path, self.sizes = parent, top, depth, path, sizes
        self.convs, self.least = 0, None

    def add(self, convs: int, least: int | None) -> None:
        self.convs += convs
        if self.least is None or (least is not None and least < self.least):
            self.least = least


class PrefixTrie:
    """A compacted trie of conversations given as paths: ``path[d]`` is the digest of the first d turns."""

    def __init__(self):
        self.root = Node(None, -1, 0, [ROOT], [0])
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}
        self.branches: dict[bytes, Node] = {}  # by the first turn of the edge
        self.turns = 0

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose edge, or at which, a conversation leaves the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(path[at])
            if found is None:
                high = at - 1
            elif found.depth >= len(path) or found.path[found.depth] != path[found.depth]:
                return found
            else:
                node, low = found, found.depth
        beyond = path[node.depth + 1] if node.depth + 1 < len(path) else None
        return self.branches.get(beyond, node)

    def insert(self, path: list[bytes], sizes: list[int], convs: int, least: int) -> None:
        """Add ``convs`` equal conversations, the smallest id being ``least``; ``sizes`` are the bytes of each turn's text."""
        node = self.exit_node(path)
        shared, beyond = max(node.top, 0), min(node.depth, len(path) - 1) + 1
        while beyond - shared > 1:
            middle = (shared + beyond) // 2
            shared, beyond = (middle, beyond) if node.path[middle] == path[middle] else (shared, middle)
        if shared < node.depth:
            node = self._split(node, shared)
        if shared < len(path) - 1:
            node = self._register(Node(node, shared, len(path) - 1, path, sizes))
            self.turns += len(path)
        node.add(convs, least)

    def _register(self, node: Node, new: bool = True) -> Node:
        self.handles[node.path[fattest(node.top, node.depth)]] = node
        self.branches[node.path[node.top + 1]] = node
        if new:
            self.nodes.append(node)
        return node

    def _split(self, node: Node, at: int) -> Node:
        """Cut a node's edge at a depth, and return the new node there."""
        del self.handles[node.path[fattest(node.top, node.depth)]]
        upper = self._register(Node(node.parent, node.top, at, node.path, node.sizes))
        node.parent, node.top = upper, at
        self._register(node, new=False)
        return upper

    def expand(self) -> pa.RecordBatch:
        """One row for every turn of every edge, with the conversations that start with it."""
        columns: list[list] = [[], [], [], [], [], []]
        for node in sorted(self.nodes, key=lambda node: -node.depth):
            if node.parent:
                node.parent.add(node.convs, node.least)
            depths = range(node.top + 1, node.depth + 1)
            columns[0] += node.path[node.top + 1 : node.depth + 1]
            columns[1] += [node.path[depth - 1] if depth else None for depth in depths]
            columns[2] += depths
            columns[3] += [node.convs] * len(depths)
            columns[4] += [node.least] * len(depths)
            columns[5] += node.sizes[node.top + 1 : node.depth + 1]
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 4]
        names = ["node", "parent", "depth", "n_convs", "conv_id", "bytes"]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from a table with one row per turn (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, and equal ones by role and text. A null role or text becomes empty. Rows without
    a ``conv_id`` belong to no conversation.
    """
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns.alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path, sizes``: the digests of a conversation's prefixes, from the empty one on, and the turns' bytes."""

    def digest(turn: Column) -> Column:
        whole = F.concat(F.octet_length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
        return F.unhex(F.sha2(whole, 256))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch["digests"].to_pylist():
                path = [ROOT]
                for turn in turns:
                    path.append(hashlib.sha256(path[-1] + turn).digest()[:16])
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), batch["sizes"]], ["conv_id", "path", "sizes"])

    sizes = F.concat(F.array(F.lit(0).cast("long")), F.transform("turns", lambda t: F.octet_length(t["text"]).cast("long")))
    digests = conversations.select(F.col("conv_id").cast("long"), F.transform("turns", digest).alias("digests"), sizes.alias("sizes"))
    return digests.mapInArrow(chained, "conv_id long, path array<binary>, sizes array<long>")


def _task_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert all conversations of a task, batch by batch, and start a new trie when one has grown large."""
    trie = PrefixTrie()
    for batch in batches:
        same: dict[bytes, list] = {}
        for conv, path, sizes in zip(*(batch[name].to_pylist() for name in ("conv_id", "path", "sizes"))):
            first = same.setdefault(path[-1], [path, sizes, 0, conv])
            first[2:] = first[2] + 1, min(first[3], conv)
        for path, sizes, convs, least in same.values():
            trie.insert(path, sizes, convs, least)
        if trie.turns > MOST_TURNS:
            yield trie.expand()
            trie = PrefixTrie()
    if trie.root.convs or len(trie.nodes) > 1:
        yield trie.expand()


def _sums_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every prefix of a conversation, what the nodes named after it add from there on down."""
    for batch in batches:
        nodes: list[bytes] = []
        saved, leaves = [], []
        for path, top, own, leaf in zip(*(batch[name].to_pylist() for name in ("path", "top", "saved", "leaves"))):
            below = np.zeros(len(path), np.int64)
            below[top : top + len(own)] = own
            nodes += path
            saved.append(below[::-1].cumsum()[::-1])
            leaves.append(np.full(len(path), leaf))
        columns = [pa.array(nodes, pa.binary()), *(pa.array(np.concatenate(c or [[]]), pa.int64()) for c in (saved, leaves))]
        yield pa.RecordBatch.from_arrays(columns, ["node", "saved_tokens", "n_leaves"])


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the id lists of each node one after the other; rows come sorted by node and list."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        nodes, digests = [], []
        for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if own != node:
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations`` (``conv_id, turns``), from the empty one on.

    ``turns`` is an array of ``role, text`` without nulls, as ``gather_turns`` gives it, and may be empty. A node has
    ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the childless
    nodes below it or itself; ``saved_tokens``, the bytes of text that its subtree's members share, each text counted once
    less than it occurs; and ``ends_sha256``, over the ids of the members that end there, in order and joined by commas.
    A task holds one conversation's digests at a time, and of a node that any number of conversations end at only a
    stretch of ids. No conversations give no rows. Every ``conv_id`` stands in one row only.
    """
    paths = materialize(_paths(conversations), "conversation-paths")
    merged = paths.mapInArrow(_task_tries, NODE_SCHEMA).groupBy("node")
    sums = {"parent": F.first("parent"), "depth": F.first("depth"), "bytes": F.first("bytes")}
    sums |= {"n_convs": F.sum("n_convs"), "conv_id": F.min("conv_id")}
    nodes = materialize(merged.agg(*(total.alias(name) for name, total in sums.items())), "prefix-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "prefix-families")

    # A conversation names all nodes on its way from some depth on: there its id is the smallest.
    named = nodes.select("conv_id", F.struct("depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")).alias("own"), "n_children")
    named = named.groupBy("conv_id").agg(F.array_sort(F.collect_list("own")).alias("own"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    named = named.select("conv_id", F.col("own")[0]["depth"].alias("top"), F.col("own")["saved"].alias("saved"), "leaves")
    below = paths.join(named, "conv_id").select("path", "top", "saved", "leaves")
    below = below.mapInArrow(_sums_below, "node binary, saved_tokens long, n_leaves long")
    below = below.groupBy("node").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id", F.expr(f"conv_id div {ENDS_TOGETHER}").alias("stretch"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ends = ends.groupBy("node", "stretch").agg(ids.alias("ids")).repartition("node").sortWithinPartitions("node", "stretch")
    ends = ends.select("node", "ids").mapInArrow(_hashed_ends, "node binary, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(below, "node").join(ends, "node", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
