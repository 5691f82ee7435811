"""Sharding into parts of near-equal bytes by histogram sort.

Rows are ordered by a key whose high bits are a hash of the text and whose low
bits are a hash of the id. The borders between shards are found without
sorting: exact bytes are counted between evenly spaced candidate keys, the gap
in which a border must lie is kept, and only that gap is counted again with
finer candidates, until the border is within tolerance. Then the rows move
once, straight to their shard.

Because the text leads the key, copies of a text share a shard, unless a border
could only meet the tolerance by splitting them. Where they must never be split, refining
stops at whole texts, and a text with very many copies may make its shard larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_engine.session import materialize

SHARDS = 8
TOLERANCE = 0.002
PROBE_BITS = 12
ROUNDS = 5
TEXT_BITS = 36
TEXT_ROUNDS = TEXT_BITS // PROBE_BITS
ID_BITS = 24
ROWS_PER_CELL = 4096

RESULT_COLUMNS = ("size", "shard", "slot")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, plus 1 for the end of the record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def sort_key(id_col: str, text_col: str) -> Column:
    """A key of ``PROBE_BITS * ROUNDS`` bits: the text's hash, then the id's."""
    text_part = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), 64 - TEXT_BITS)
    return F.shiftleft(text_part, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(id_col), 64 - ID_BITS))


def find_borders(keys: DataFrame, shards: int, tolerance: float = TOLERANCE, rounds: int = ROUNDS) -> list[int]:
    """The keys at which shards 1, 2, ... begin, from ``keys`` with columns ``key, size``.

    Each round brings at most ``shards * 2**PROBE_BITS`` sums to the driver,
    whatever the number of rows. With fewer ``rounds`` than ``ROUNDS`` a border may miss its tolerance.
    """
    borders: dict[int, int] = {}
    gaps = {shard: (0, 0) for shard in range(1, shards)}  # of each open border: its gap and the bytes below
    total = 0
    for done in range(1, rounds + 1):
        shift = PROBE_BITS * (ROUNDS - done)
        inside = keys
        if done > 1:
            wanted = sorted({gap for gap, _ in gaps.values()})
            inside = keys.where(F.shiftright("key", shift + PROBE_BITS).isin(wanted))
        counted = inside.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("size")).collect()
        cells = sorted((row["cell"], row["size"]) for row in counted)
        if done == 1:
            total = sum(size for _, size in cells)
        for shard, (gap, below) in list(gaps.items()):
            target = total * shard / shards
            for cell, size in cells:
                if done > 1 and cell >> PROBE_BITS != gap:
                    continue
                if below + size >= target:
                    break
                below += size
            else:
                continue  # an empty table
            miss = min(target - below, below + size - target)
            if miss <= tolerance * total / shards or done == rounds:
                borders[shard] = (cell + (below + size - target < target - below)) << shift
                del gaps[shard]
            else:
                gaps[shard] = (cell, below)
        if not gaps:
            break
    return [borders[shard] for shard in sorted(borders)]


def shard_by_bytes(
    docs: DataFrame,
    shards: int = SHARDS,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_texts: bool = False,
) -> DataFrame:
    """Add to every row its ``size`` in bytes, its ``shard`` and its ``slot`` there, gapless from 0.

    A null text counts as empty. Rows that repeat id and text stay together, and with ``whole_texts`` all rows with equal texts.
    An empty table gives an empty result. Columns of ``docs`` named like an added one are replaced.
    """
    docs = docs.drop(*RESULT_COLUMNS)
    keyed = docs.withColumn("size", text_bytes(F.col(text_col))).withColumn("_key", sort_key(id_col, text_col))
    keys = materialize(keyed.select(F.col("_key").alias("key"), "size"), "shard-keys")
    borders = find_borders(keys, shards, tolerance, TEXT_ROUNDS if whole_texts else ROUNDS)

    def placed(rows: DataFrame, key: str) -> DataFrame:
        shard = sum(((F.col(key) >= border).cast("int") for border in borders), F.lit(0))
        return rows.withColumn("shard", shard).withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(cells)))

    # Rows are numbered in cells of a few thousand, each of which starts where the one before it ends.
    cells = keys.count() // (shards * ROWS_PER_CELL) + 1
    counts = placed(keys, "key").groupBy("shard", "_cell").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    in_cell = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key", id_col)) - 1
    return (
        placed(keyed, "_key")
        .withColumn("_in_cell", in_cell)
        .join(materialize(starts, "shard-starts"), ["shard", "_cell"])
        .select(*docs.columns, "size", "shard", (F.col("_start") + F.col("_in_cell")).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` of Parquet files per shard into the new folder ``path``."""
    sharded.write.partitionBy("shard").parquet(path)
