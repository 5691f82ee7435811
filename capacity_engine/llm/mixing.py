"""Mixing of sources to target weights, by thresholds on a hash of the document id.

Every document draws a ticket, a hash of its id. A source's share of the mix is
taken as all documents whose ticket lies below a threshold, so that taking
needs no sort, and a larger budget always takes a superset of a smaller one.
The threshold comes from a histogram: words are summed by source and ticket
range, the range in which the budget is crossed is found, and only the rows of
that one range are summed again at a finer grain, until it holds single
documents. A source that must be repeated is taken whole as often as it fits,
and the threshold decides who is taken once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_engine.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
LEVEL_BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by a source's position, counted from 0."""
    return position % 3 + 1


def ticket(id_col: str, level: int) -> Column:
    """The first ``level`` groups of ``LEVEL_BITS`` bits of a document's ticket, as one number."""
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - LEVEL_BITS * level) if level else F.lit(0).cast("long")


def source_targets(
    sizes: DataFrame, weight: Callable[[Column], Column] = cyclic_weights, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source its size and its target share of the total size.

    Sources are ordered by code point, null last, and weighted by position.
    A target stops at ``max_repeats`` times the source's size; what is left
    over goes to the other sources by weight. At that point every target is
    ``min(max_repeats * source_size, level * weight)`` for one common level.
    With the sources in the order in which they fill up, each one in turn gives
    a level, as if all before it were full; the highest one that fits counts.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    fits = F.col("cap") >= F.col("level") * F.col("weight")
    return (
        sources.withColumn("weight", weight(F.row_number().over(by_name) - 1))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
        .withColumn("level", F.max(F.when(fits, F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def ticket_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source's target how many whole ``rounds`` it takes and the ``threshold`` for once more.

    Each level sums words by source and ticket range, but only inside the range
    in which the level before found the budget crossed.
    """
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(targets.withColumn("rounds", rounds.cast("int")), "mix-targets")
    edges = targets.select(
        F.col("source").alias("_source"),
        (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("range"),
    )
    up_to = F.sum("words").over(Window.partitionBy("_source").orderBy("cell"))
    for level in range(1, LEVELS + 1):
        inside = F.col("source").eqNullSafe(F.col("_source")) & (ticket("doc_id", level - 1) == F.col("range"))
        crossed = (
            sizes.join(edges, inside)
            .groupBy("_source", "budget", ticket("doc_id", level).alias("cell"))
            .agg(F.sum("size").alias("words"))
            .withColumn("up_to", up_to)
            .where("up_to > budget")
            .groupBy("_source", "budget")
            .agg(F.min(F.struct("cell", "up_to", "words")).alias("first"))
        )
        edges = materialize(
            crossed.select(
                "_source",
                (F.col("budget") - F.col("first.up_to") + F.col("first.words")).alias("budget"),
                F.col("first.cell").alias("range"),
                F.col("first.words").alias("words"),
            ),
            "mix-edges",
        )
    # The last range is a single document as a rule: take it where that ends nearer to the budget.
    threshold = F.col("range") + (F.col("budget") * 2 >= F.col("words")).cast("long")
    return targets.join(
        edges.select("_source", threshold.alias("threshold")), F.col("source").eqNullSafe(F.col("_source")), "left"
    ).select("source", "source_size", "target", "rounds", F.coalesce("threshold", F.lit(0)).alias("threshold"))


def mix(docs: DataFrame, weight: Callable[[Column], Column] = cyclic_weights) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target`` and ``copies``, how often the mix takes it.

    ``docs`` has ``doc_id, text, source``; other columns are ignored. Sizes are
    words. A null text has size 0, a null source is a source of its own, rows
    that repeat a doc_id are taken alike, and an empty table gives no rows. Sources
    come near their targets up to half the document at the threshold.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    thresholds = materialize(ticket_thresholds(sizes, source_targets(sizes, weight)), "mix-thresholds")
    once_more = (ticket("doc_id", LEVELS) < F.col("threshold")).cast("int")
    return sizes.join(
        thresholds.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).select("doc_id", "source", "size", "source_size", "target", F.least(F.col("rounds") + once_more, F.lit(MAX_REPEATS)).alias("copies"))


def mixed_documents(docs: DataFrame, weight: Callable[[Column], Column] = cyclic_weights) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the same columns."""
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    thresholds = ticket_thresholds(sizes, source_targets(sizes, weight)).select(
        F.col("source").alias("_source"), F.col("rounds").alias("_rounds"), F.col("threshold").alias("_threshold")
    )
    thresholds = materialize(thresholds, "mix-thresholds")
    copies = F.least(F.col("_rounds") + (ticket("doc_id", LEVELS) < F.col("_threshold")).cast("int"), F.lit(MAX_REPEATS))
    return (
        docs.join(thresholds, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select(docs.columns)
    )
