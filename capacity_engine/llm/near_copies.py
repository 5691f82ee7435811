"""Groups of near copies by an inverted join on MinHash coordinates.

Every distinct set of word shingles gets a signature of ``COORDINATES`` minimum
hashes; two sets share about as large a part of these as of their shingles.
Documents are posted under their coordinate-value pairs. Two documents that
agree in at least ``least_matches`` coordinates must meet under one of a document's few rarest
pairs, so that only these are posted, and pairs that nobody shares need no posting at all:
nearly all documents without near copies drop out here.

Under each pair, matching coordinates are counted between documents: first with one of them, which settles
most groups of copies at once, then between those that differ from it and all others. Documents with enough
matches form a neighbourhood. Inside it, pairs are confirmed on their full shingle sets, and only the links
that hold the group together leave the task. Long lists and large neighbourhoods are compared block by
block, so that no task sees more than about ``2 * BLOCK_ROWS`` documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.llm.batches import slices
from capacity_engine.llm.components import connected_components
from capacity_engine.llm.words import combine, hash_words, scramble
from capacity_engine.session import materialize

COORDINATES = 48
MISSED_PAIRS = 1e-6
BLOCK_ROWS = 256
BROADCAST_ROWS = 1_000_000


def least_matches(percent: int) -> int:
    """The match threshold that a pair at ``percent`` similarity fails with a chance below ``MISSED_PAIRS``."""
    share, missed = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        missed += comb(COORDINATES, matches) * share**matches * (1 - share) ** (COORDINATES - matches)
        if missed > MISSED_PAIRS:
            return max(1, matches)
    return COORDINATES


def shingle_sets(texts: pa.StringArray, shingle_words: int) -> Iterator[np.ndarray]:
    """Per text its distinct shingles as sorted hashes; a text with fewer words is one shingle."""
    words = hash_words(texts)
    shingles = combine(words.hashes, shingle_words)
    for start, stop in zip(words.first, words.first[1:]):
        if 0 < stop - start < shingle_words:
            yield combine(words.hashes[start:stop], int(stop - start))
        else:
            yield np.unique(shingles[start : max(start, stop - shingle_words + 1)])


def signature(shingles: np.ndarray) -> np.ndarray:
    """Per coordinate the smallest of the shingles' hashes."""
    keys = scramble(np.arange(1, COORDINATES + 1, dtype=np.uint64))
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        own = (shingles[start : start + 4096, None] ^ keys) * (keys | np.uint64(1))
        np.minimum(least, own.min(0), out=least)
    return least.view(np.int64)


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = list(shingle_sets(part["text"], shingle_words))
            signatures = np.concatenate([signature(own) for own in sets])
            sums = np.array([scramble(own).sum(dtype=np.uint64) for own in sets], np.uint64).view(np.int64)
            offsets = np.arange(0, len(signatures) + 1, COORDINATES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array(sums),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(signatures)),
                ],
                ["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash long, signature array<long>"
    )


def _neighbourhoods(sets: DataFrame, matches: int) -> DataFrame:
    """``id, component`` of the documents that agree with another one in ``matches`` coordinates, directly or in steps."""
    postings = sets.select("id", F.posexplode("signature").alias("place", "value")).select(
        "id", F.xxhash64("place", "value").alias("pair")
    )
    shared = materialize(postings.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1"), "shared-pairs")
    # Of a document's pairs, those that nobody shares are the rarest, and they take the first places.
    rarest = (
        postings.join(shared, "pair")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
        .where(F.size("pairs") >= matches)
        .select("id", F.explode(F.expr(f"slice(pairs, 1, size(pairs) - {matches - 1})")).alias("post"))
    )
    posted = materialize(rarest.select("id", F.col("post.pair").alias("pair")), "posted-pairs")
    lists = materialize(
        posted.groupBy("pair").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "posting-lists"
    )
    met = posted.join(lists, "pair").where("id != first")
    signatures = sets.select("id", "signature")
    agreeing = F.size(F.filter(F.zip_with("signature", "first_signature", lambda own, other: own == other), lambda same: same))
    compared = materialize(
        met.select("id", "first")
        .distinct()
        .join(signatures, "id")
        .join(signatures.select(F.col("id").alias("first"), F.col("signature").alias("first_signature")), "first")
        .select("id", "first", (agreeing >= matches).alias("alike")),
        "compared-with-first",
    )
    links = compared.where("alike").select(F.col("id").alias("a"), F.col("first").alias("b"))

    # Whoever differs from the first of a list may still be like others in it.
    others = met.where("n > 2").join(compared.where("NOT alike"), ["id", "first"]).select("pair", "id")
    others = materialize(others, "unlike-first")
    grids = others.groupBy("pair").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("asked_blocks"))
    grids = grids.join(lists, "pair").select("pair", "asked_blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))

    def in_cells(rows: DataFrame, asked: bool) -> DataFrame:
        """Each row in its own block of one side, once for every block of the other side."""
        own, other = ("asked_blocks", "blocks") if asked else ("blocks", "asked_blocks")
        return (
            rows.join(grids, "pair")
            .join(signatures, "id")
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .select(
                "pair",
                F.col("other" if asked else "own").alias("block"),
                F.col("own" if asked else "other").alias("asked_block"),
                F.lit(asked).alias("asked"),
                "id",
                "signature",
            )
        )

    cells = in_cells(posted, asked=False).unionByName(in_cells(others, asked=True))
    more = cells.groupBy("pair", "block", "asked_block").applyInPandas(
        lambda group: likely_links(group, matches), "a long, b long"
    )
    return connected_components(materialize(links.unionByName(more), "likely-links"))


def holding_links(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Links ``a, b`` that hold together what the symmetric matrix ``linked`` connects, in steps; no more than ids."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        least = np.where(linked, label, len(ids)).min(1, initial=len(ids))
        if (least == label).all():
            break
        label = least
    hung = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[hung], "b": ids[label[hung]]}, dtype="int64")


def likely_links(group: pd.DataFrame, matches: int) -> pd.DataFrame:
    """Links between the ``asked`` documents of a group and others that agree in ``matches`` coordinates."""
    coordinates = np.stack(group["signature"])
    asked = group["asked"].to_numpy()
    linked = np.zeros((len(group), len(group)), bool)
    agreeing = sum((own[asked][:, None] == own[None]).astype(np.uint8) for own in coordinates.T)
    linked[asked] = agreeing >= matches
    return holding_links(group["id"].to_numpy(), linked | linked.T)


def confirmed_links(group: pd.DataFrame, matches: int, percent: int) -> pd.DataFrame:
    """Links ``a, b`` that connect every document of a group with all those it is similar to, in steps."""
    none = pd.DataFrame({"a": [], "b": []}, dtype="int64")
    coordinates = np.stack(group["signature"])
    agreeing = sum((own[:, None] == own[None]).astype(np.uint8) for own in coordinates.T)
    candidate = np.triu(agreeing >= matches, 1)
    rows = np.flatnonzero(candidate.any(0) | candidate.any(1))
    if not len(rows):
        return none
    sets = [np.frombuffer(group["shingles"].iat[row], np.uint64) for row in rows]
    sizes = np.array([len(own) for own in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(rows)), sizes)
    repeated = times[column] > 1  # a shingle of one document alone is in no intersection
    owner, column = owner[repeated], (np.cumsum(times > 1) - 1)[column[repeated]]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = (column >= start) & (column < start + 4096)
        holds = np.zeros((len(rows), 4096), np.float32)
        holds[owner[here], column[here] - start] = 1
        common += holds @ holds.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    linked &= (candidate | candidate.T)[np.ix_(rows, rows)]
    return holding_links(group["id"].to_numpy()[rows], linked)


def group_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``; others are ignored).

    Two documents are linked if they have ``percent`` of all their distinct shingles in common;
    ``component_id`` is the smallest doc_id that links lead to, the own one included. A text that is null or has no word has no shingles and
    no links. Rows that repeat a doc_id should repeat its text too, and are then grouped alike.
    An empty table gives an empty result.
    """
    matches = least_matches(percent)
    sketches = materialize(_sketches(docs, shingle_words), "sketches")
    same_set = ["set_hash", "n_shingles"]
    sets = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    sets = materialize(sets.select(*same_set, F.col("first.doc_id").alias("id"), "first.signature"), "shingle-sets")
    near = _neighbourhoods(sets, matches)
    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    near = materialize(near.join(blocks, "component"), "neighbours")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            own = [shingles.tobytes() for shingles in shingle_sets(part["text"], shingle_words)]
            names = [name for name in part.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(own, pa.binary())], [*names, "shingles"])

    wanted = F.broadcast(near) if near.count() <= BROADCAST_ROWS else near
    members = (
        docs.select(F.col("doc_id").alias("id"), "text")
        .join(wanted, "id")
        .select("id", "text", "component", "blocks")
        .mapInArrow(with_sets, "id long, component long, blocks int, shingles binary")
        .join(sets.select("id", "signature").join(wanted.select("id"), "id"), "id")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )
    links = members.groupBy("component", "low", "high").applyInPandas(
        lambda group: confirmed_links(group, matches, percent), "a long, b long"
    )
    groups = connected_components(materialize(links, "links"))
    found = sets.join(groups, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    return sketches.join(materialize(found, "near-copy-groups"), same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id, with all its columns."""
    groups = group_near_copies(docs, shingle_words, percent)
    dropped = materialize(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    small = dropped.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(dropped) if small else dropped, "doc_id", "left_anti").select(docs.columns)
