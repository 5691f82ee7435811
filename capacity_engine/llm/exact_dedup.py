"""Exact duplicates of texts, found with a two-pass Bloom filter.

Pass one sets two bits of a filter for every text's hash and remembers only
the bits that were hit more than once. Pass two tests every text against those
bits: a text with a bit that nobody else hit is certainly unique and passes
straight through, without a shuffle. Only the texts that may be repeated are
grouped by their SHA-256, which settles them exactly, so a false positive of
the filter costs one shuffled row and never changes a result.

The filter grows with the number of texts up to ``MAX_SLICES`` slices of 4 KB,
which bounds the broadcast at 64 MB. A corpus beyond that fills the filter more
densely: more rows take the exact path, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.session import materialize

SLICE_BITS = 32_768
BITS_PER_TEXT = 16
MAX_SLICES = 1 << 14

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def _bit_is_set(bitmap: Column, position: Column) -> Column:
    byte = F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1


def _with_filter_bits(docs: DataFrame, text_col: str, slices: int) -> DataFrame:
    """Add the text's SHA-256 and its place in the filter: a slice and two bits of it."""
    return (
        docs.withColumn("text_sha256", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
        .withColumn("_slice", F.pmod(F.xxhash64("text_sha256"), F.lit(slices)))
        .withColumn("_bit_a", F.pmod(F.xxhash64("text_sha256", F.lit(1)), F.lit(SLICE_BITS)))
        .withColumn("_bit_b", F.pmod(F.xxhash64("text_sha256", F.lit(2)), F.lit(SLICE_BITS)))
    )


def repeated_bits(docs: DataFrame, text_col: str, slices: int) -> DataFrame:
    """Pass one: per slice of the filter, a bitmap of the bits that more than one text hit."""
    hits = _with_filter_bits(docs.select(text_col), text_col, slices).select(
        "_slice", F.explode(F.array_distinct(F.array("_bit_a", "_bit_b"))).alias("_bit")
    )
    return (
        hits.groupBy("_slice", "_bit")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .groupBy("_slice")
        .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tell for every row whether it stays, which row stands for it and how many share its text.

    Texts are equal when they are identical; a null text counts as empty. Of
    equal texts the row with the largest id stays; null ids stay only where the
    whole group has none. Rows that repeat both id and text are marked alike. An empty
    table gives an empty result. Columns of ``docs`` are kept, except those named like one
    of the added columns ``keep_id, group_size, kept, text_sha256``, which are replaced.
    """
    docs = docs.drop(*RESULT_COLUMNS)
    slices = min(MAX_SLICES, docs.count() * BITS_PER_TEXT // SLICE_BITS + 1)
    bitmaps = materialize(repeated_bits(docs, text_col, slices), "repeated-bits")
    tested = _with_filter_bits(docs, text_col, slices).join(F.broadcast(bitmaps), "_slice", "left")
    maybe_repeated = F.coalesce(
        _bit_is_set(F.col("_bitmap"), F.col("_bit_a")) & _bit_is_set(F.col("_bitmap"), F.col("_bit_b")),
        F.lit(False),
    )
    tested = tested.withColumn("_maybe", maybe_repeated)
    columns = [*docs.columns, "text_sha256"]
    unique = tested.where(~F.col("_maybe")).select(
        *columns, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    suspects = tested.where("_maybe").select(*columns)
    groups = (
        suspects.groupBy("text_sha256")
        .agg(F.max(id_col).alias("_keep_id"), F.count("*").alias("_size"))
        .where("_size > 1")
    )
    # Written out, so that the join below has two plain shuffles and a hot text can be split over tasks.
    groups = materialize(groups, "repeated-texts")
    settled = suspects.join(groups, "text_sha256", "left").select(
        *columns,
        F.when(F.col("_size").isNull(), F.col(id_col)).otherwise(F.col("_keep_id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).alias("group_size"),
    )
    marked = unique.unionByName(settled)
    return marked.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))).select(
        *docs.columns, *RESULT_COLUMNS
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each text, with exactly the columns of ``docs``; see ``mark_copies`` for which."""
    own = {c: f"_own_{c}" for c in docs.columns if c in RESULT_COLUMNS}
    kept = mark_copies(docs.withColumnsRenamed(own), id_col, text_col).where("kept")
    single = kept.where("group_size = 1")
    repeated = kept.where("group_size > 1").dropDuplicates(["text_sha256"])
    return (
        single.unionByName(repeated)
        .drop(*RESULT_COLUMNS)
        .withColumnsRenamed({renamed: c for c, renamed in own.items()})
    )
