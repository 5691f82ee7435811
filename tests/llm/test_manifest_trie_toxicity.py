"""Merkle manifests, prefix tries and toxicity scores, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from capacity_engine.llm import manifest, prefix_trie, toxicity
from capacity_engine.llm.language_id import is_held_out


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def hashed_up(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i : i + 16])) for i in range(0, len(last), 16)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    path = []
    for nodes in levels[:-1]:
        first = place // 16 * 16
        path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
        place //= 16
    return path


# Made-up rows: one large group, one row alone, a null group, copies, null keys and columns named like added ones.
LEAF_ROWS = [(i * 3 - 50, "large", f"text {i}", i, "own") for i in range(300)]
LEAF_ROWS += [(7, None, "a", 1, "own"), (None, None, None, 2, None), (1, "é", "", 3, "own"), (5, "b", "same", 4, "x"), (5, "b", "same", 4, "x")]
LEAF_SCHEMA = "key long, `group` string, text string, rank int, path string"


def test_proofs_match_a_tree_hashed_in_memory(spark):
    rows = spark.createDataFrame(LEAF_ROWS, LEAF_SCHEMA).repartition(3).withColumn("leaf", manifest.row_digest("key", "text"))
    made = manifest.build_manifest(rows, "group", "key", "leaf")

    def leaf(key, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)))

    groups = defaultdict(list)
    for key, group, text, *_ in LEAF_ROWS:
        groups[group].append((key is not None, key or 0, leaf(key, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: hashed_up([digest for *_, digest in sorted(groups[g])]) for g in names}
    top = hashed_up([trees[g][-1][0] for g in names])
    assert made.root == top[-1][0]
    expected = defaultdict(list)
    for place, group in enumerate(names):
        for rank, digest in enumerate(trees[group][0]):
            expected[digest].append(siblings(trees[group], rank) + siblings(top, place))
    proofs = manifest.prove(made).withColumn("folded", manifest.folded_root("digest")).withColumn("short", manifest.path_digest())
    found = defaultdict(list)
    for row in proofs.collect():
        assert row.row.asDict().keys() == set(rows.columns)
        assert row.folded == made.root
        assert row.short == sha("".join(left + right for left, right in row.path))
        found[row.digest].append([tuple(step) for step in row.path])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}

    few = made.leaves.where("row.text IN ('', 'text 50')")
    assert {r.digest: [tuple(step) for step in r.path] for r in manifest.prove(made, few).collect()} == {
        digest: expected[digest][0] for digest in (leaf(1, ""), leaf(100, "text 50"))
    }


def test_manifests_of_no_row_and_of_one_row(spark):
    rows = spark.createDataFrame(LEAF_ROWS[:1], LEAF_SCHEMA).withColumn("leaf", manifest.row_digest("key", "text"))
    one = manifest.build_manifest(rows, "group", "key", "leaf")
    assert one.root == rows.first()["leaf"] and manifest.prove(one).first()["path"] == []
    none = manifest.build_manifest(rows.where("false"), "group", "key", "leaf")
    assert none.root is None and manifest.prove(none).count() == 0


def expected_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    """All prefixes with the values that a plain walk over every conversation gives them."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, own in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += prefix not in children
            saved[prefix[:depth]] += (len(own) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    return sorted(
        (
            min(own),
            len(prefix),
            min(members[prefix[:-1]]) if prefix else -1,
            len(own),
            len(children[prefix]),
            leaves[prefix],
            saved[prefix],
            sha(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(prefix))),
        )
        for prefix, own in members.items()
    )


def made_up_conversations() -> dict[int, tuple]:
    """Made-up chat turns: few different ones, so that openings are shared; many equal conversations, one very long, one empty."""
    draw = random.Random(3)
    turns = [("user", "hello"), ("user", "é"), ("assistant", "hello"), ("", "")]
    found = {i * 7: tuple(draw.choices(turns, k=draw.randint(0, 7))) for i in range(400)}
    found |= {100_000 * i + 1: (("system", "be brief"), ("user", "hello")) for i in range(50)}
    return found | {5001: tuple(draw.choices(turns, k=700)), 5002: ()}


def test_prefix_nodes_match_a_plain_walk(spark, monkeypatch):
    conversations = made_up_conversations()
    schema = "conv_id long, turns array<struct<role: string, text: string>>"
    table = spark.createDataFrame(list(conversations.items()), schema).repartition(3)
    for most_turns in (prefix_trie.MOST_TURNS, 0):
        monkeypatch.setattr(prefix_trie, "MOST_TURNS", most_turns)
        rows = prefix_trie.prefix_nodes(table).collect()
        assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in rows) == expected_nodes(conversations)
    assert prefix_trie.prefix_nodes(table.where("false")).count() == 0


def test_exit_nodes_are_found_in_few_steps():
    trie = prefix_trie.PrefixTrie()
    paths = [[prefix_trie.ROOT, *(sha(f"{i}" if d > i else "shared" + str(d)).encode() + bytes([d % 256]) for d in range(1, 300))] for i in range(200)]
    for i, path in enumerate(paths):
        trie.insert(path, [0] * 300, 1, i)

    class Counted(dict):
        looked_up = 0

        def get(self, *key):
            self.looked_up += 1
            return super().get(*key)

    trie.handles = Counted(trie.handles)
    for path in paths:
        node = trie.exit_node(path)
        assert node.depth == 299 and node.path == path
    assert trie.handles.looked_up <= 200 * 9


def test_turns_are_ordered_and_nulls_become_empty(spark):
    rows = [(1, 2, "b", "two"), (1, None, None, "first"), (1, 1, "a", None), (1, 2, "a", "two"), (None, 1, "a", "lost")]  # made-up turns
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    gathered = prefix_trie.gather_turns(table).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in gathered] == [(1, [("", "first"), ("a", ""), ("a", "two"), ("b", "two")])]


def test_toxicity_learns_that_two_words_are_toxic_only_together(spark):
    # Made-up words: "grum" is an insult only beside "veldish"; "skrall" always is one.
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    texts, toxic = [], []
    for i in range(4000):
        kind = i % 8
        own = draw.choices(words, k=draw.randint(3, 60))
        own[draw.randrange(len(own)):0] = [["grum"], ["veldish"], ["Grum", "veldish!"], ["skrall"], [], [], [], []][kind]
        texts.append(" ".join(own))
        toxic.append(int(kind in (2, 3)))
    rows = [*zip(range(4000), texts, toxic), (4000, None, 0), (4001, "", 0), (4002, "x " * 400_000 + "skrall", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    labels = table.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int"))
    machine = toxicity.train_machine(table, labels.where(~is_held_out()))
    scored = toxicity.score_toxicity(table.withColumn("score", F.lit("own")), machine).withColumn("held_out", is_held_out()).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in scored)
    held_out = [r for r in scored if r.held_out]
    assert sum(r.predicted == r.toxic for r in held_out) >= 0.97 * len(held_out)
    assert {r.doc_id: r.predicted for r in scored if r.doc_id >= 4000} == {4000: 0, 4001: 0, 4002: 1}


def test_toxicity_without_labels_or_rows(spark):
    table = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity.train_machine(table, labels.where("false")) is None
    assert toxicity.score_toxicity(table, None).select("score", "predicted").first() == (0.0, 0)
    assert toxicity.score_toxicity(table.where("false"), toxicity.train_machine(table, labels)).count() == 0
