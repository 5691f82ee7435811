"""Training examples, per-cell reduction, grouped tree fits and weekly grids.

Training never loops over components on the driver. History of any size is
reduced by Spark to at most 10,080 cells per (component, target) with one
aggregation spread over all cells; the cells of each series then go to one
``applyInPandas`` group, whose size is bounded by the grid and not by the
data, so a component holding a third of all rows costs no more memory than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.functions.calendar import (
    MINUTES_PER_WEEK,
    day_of_week,
    dow_of_week_index,
    minute_of_day,
    minute_of_week_index,
    week_index,
    week_index_of,
)
from capacity_engine.functions.capacity import integer_ms
from capacity_engine.operators.tree import DEFAULT_MAX_DEPTH, UNITS_PER_HIGH, group_fitter
from capacity_engine.schemas import MODEL_LEAVES, TARGETS
from capacity_engine.session import work_partitions

# Label column of each target. Passing a different mapping, for example one
# that swaps cpu and memory, changes which column each tree learns.
DEFAULT_TARGETS: dict[str, str] = {t: t for t in TARGETS}
LARGEST_LABEL = 1e18
EXACT_SUMS = ("units_high", "units_low", "units_rest")


def usable_label(label: Column) -> Column:
    """The label where it is a finite number below ``LARGEST_LABEL``, else null: such a reading teaches nothing."""
    number = label.cast("double")
    return F.when(F.abs(number) < F.lit(LARGEST_LABEL), number)


def label_sums(label: Column) -> dict[str, Column]:
    """The exact sum of labels, as three sums of 64-bit integers.

    A label is counted in whole micro-units, split at ``UNITS_PER_HIGH``, and what it has beyond them in
    millionths of a micro-unit.
    """
    scaled = label * F.lit(1_000_000.0)
    units = F.rint(scaled)
    high = F.floor(units / F.lit(float(UNITS_PER_HIGH)))
    return {
        "units_high": F.sum(high),
        "units_low": F.sum((units - high * F.lit(float(UNITS_PER_HIGH))).cast("bigint")),
        "units_rest": F.sum(F.rint((scaled - units) * F.lit(1_000_000.0)).cast("bigint")),
    }


def history_from_landed(load_history: DataFrame) -> DataFrame:
    """Typed history from the landed table: integer-ms times, names as stored.

    Rows whose trimmed timestamp is not an optional minus sign and digits are
    dropped; ten-digit values are kept as given.
    """
    return load_history.select(
        F.col("vdu").alias("vdu_id"),
        integer_ms(F.col("timestamp")).alias("ts_ms"),
        F.col("cpu").cast("double").alias("cpu"),
        F.col("memory").cast("double").alias("memory"),
        F.col("metric").cast("double").alias("metric"),
        F.col("vnfcs").cast("double").alias("vnfcs"),
    ).where(F.col("ts_ms").isNotNull())


def _unpivot_targets(df: DataFrame, ids: list[str], targets: dict[str, str]) -> DataFrame:
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).alias("target"), usable_label(F.col(c)).alias("label"))
                for t, c in targets.items()
            ]
        )
    ).alias("e")
    return df.select(*ids, stack).select(*ids, "e.target", "e.label")


def training_examples(history: DataFrame, targets: dict[str, str] | None = None) -> DataFrame:
    """One labelled example per history row and target; a null, NaN or infinite label drops that example only.

    ``history`` has ``vdu_id, ts_ms`` and the label columns. Output columns
    are ``vdu_id, target, dow, minute, label``.
    """
    targets = targets or DEFAULT_TARGETS
    base = history.where(F.col("vdu_id").isNotNull() & F.col("ts_ms").isNotNull()).select(
        "vdu_id",
        day_of_week("ts_ms").alias("dow"),
        minute_of_day("ts_ms").alias("minute"),
        *[F.col(c) for c in dict.fromkeys(targets.values())],
    )
    ex = _unpivot_targets(base, ["vdu_id", "dow", "minute"], targets)
    return ex.where(F.col("label").isNotNull())


def assemble_features(examples: DataFrame) -> DataFrame:
    """Pack day of week and minute of day into a two-element double array, day first."""
    return examples.select(
        "vdu_id",
        "target",
        "label",
        F.array(F.col("dow").cast("double"), F.col("minute").cast("double")).alias("features"),
    )


def assemble_vector(examples: DataFrame, output_col: str = "features") -> DataFrame:
    """The same features as an MLlib vector, for use with ``pyspark.ml`` estimators."""
    from pyspark.ml.feature import VectorAssembler

    cast = examples.withColumn("dow", F.col("dow").cast("double")).withColumn(
        "minute", F.col("minute").cast("double")
    )
    return VectorAssembler(inputCols=["dow", "minute"], outputCol=output_col).transform(cast)


def history_cell_stats(history: DataFrame, targets: dict[str, str] | None = None) -> DataFrame:
    """Reduce history to (vdu_id, target, dow, minute) cells: n, label_sum, label_min, label_max.

    ``EXACT_SUMS`` add the exact sum that the tree fit uses. A label that is null or not a finite number is left
    out of its own target only.

    One aggregation computes every target at once over the week index, so the
    input is scanned and shuffled once. A cell comes back once a week: history
    in the order in which it landed has few rows of a cell in one split, and
    combining them there would hold nearly a split's worth of cells, each wider
    than a row. So a cell's rows are brought together first.
    """
    targets = targets or DEFAULT_TARGETS
    base = history.where(F.col("vdu_id").isNotNull() & F.col("ts_ms").isNotNull()).select(
        "vdu_id",
        week_index("ts_ms").alias("w"),
        *[usable_label(F.col(c)).alias(f"label_{t}") for t, c in targets.items()],
    )
    aggs = []
    for t in targets:
        c = F.col(f"label_{t}")
        aggs += [
            F.count(c).alias(f"n_{t}"),
            F.sum(c).alias(f"sum_{t}"),
            F.min(c).alias(f"min_{t}"),
            F.max(c).alias(f"max_{t}"),
            *[total.alias(f"{name}_{t}") for name, total in label_sums(c).items()],
        ]
    cells = base.repartition(work_partitions(base), "vdu_id", "w").groupBy("vdu_id", "w").agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("target"),
                    F.col(f"n_{t}").alias("n"),
                    F.col(f"sum_{t}").alias("label_sum"),
                    F.col(f"min_{t}").alias("label_min"),
                    F.col(f"max_{t}").alias("label_max"),
                    *[F.col(f"{name}_{t}").alias(name) for name in EXACT_SUMS],
                )
                for t in targets
            ]
        )
    ).alias("e")
    return (
        cells.select("vdu_id", "w", stack)
        .where(F.col("e.n") > 0)
        .select(
            "vdu_id",
            "e.target",
            dow_of_week_index("w").alias("dow"),
            minute_of_week_index("w").alias("minute"),
            "e.n",
            "e.label_sum",
            "e.label_min",
            "e.label_max",
            *[f"e.{name}" for name in EXACT_SUMS],
        )
    )


def fit_models(cells: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH, partitions: int | None = None) -> DataFrame:
    """Fit one tree per (vdu_id, target) from its cells; one output row per leaf.

    Cells are hash-partitioned by series into a fixed number of partitions
    (four per core, at least the session's shuffle partitions) so the fits
    run in parallel and a few large series do not share one task; adaptive
    execution would otherwise pack the small cell table into a single task.
    """
    return (
        cells.repartition(partitions or work_partitions(cells), "vdu_id", "target")
        .groupBy("vdu_id", "target")
        .applyInPandas(group_fitter(max_depth), schema=MODEL_LEAVES)
    )


def fit_history_models(
    history: DataFrame,
    targets: dict[str, str] | None = None,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Examples, cells and trees in one plan: the model registry as leaf rows."""
    return fit_models(history_cell_stats(history, targets), max_depth)


def leaf_grid(models: DataFrame) -> DataFrame:
    """Expand every model to its 10,080 weekly cells: (vdu_id, target, dow, minute, prediction).

    Each leaf expands only over its own ranges, so the work is one row per
    output cell and runs without a shuffle.
    """
    return (
        models.select(
            "vdu_id",
            "target",
            F.explode(F.sequence("dow_from", "dow_to")).alias("dow"),
            "minute_from",
            "minute_to",
            "prediction",
        )
        .select(
            "vdu_id",
            "target",
            "dow",
            F.explode(F.sequence("minute_from", "minute_to")).alias("minute"),
            "prediction",
        )
    )


def scoring_grid(models: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """One row per (vdu_id, week index) with everything a snapshot needs.

    ``predicted_cpu`` and ``predicted_memory`` are the cpu and memory trees at
    the cell itself; ``predicted_vnfcs`` is the instance-count tree at the
    cell shifted by the forecast horizon. Shifting an instant by whole minutes
    rotates its week index by the same amount, so the horizon is applied once
    here instead of once per snapshot row, and scoring becomes a single
    equi-join on (vdu_id, w).

    A component's leaves are brought together while they are few, so that its
    cells meet in the task that expands them and a task holds the cells of its
    own components only.
    """
    together = models.repartition(work_partitions(models), "vdu_id")
    grid = leaf_grid(together).select(
        "vdu_id", "target", week_index_of("dow", "minute").alias("w"), "prediction"
    )
    shift = int(horizon_minutes) % MINUTES_PER_WEEK
    at_cell = F.col("w")
    before = F.pmod(F.col("w") - F.lit(shift), F.lit(MINUTES_PER_WEEK)).cast("int")
    keyed = grid.select(
        "vdu_id",
        F.when(F.col("target") == "vnfcs", before).otherwise(at_cell).alias("w"),
        "target",
        "prediction",
    )
    return keyed.groupBy("vdu_id", "w").agg(
        F.max(F.when(F.col("target") == "cpu", F.col("prediction"))).alias("predicted_cpu"),
        F.max(F.when(F.col("target") == "memory", F.col("prediction"))).alias("predicted_memory"),
        F.max(F.when(F.col("target") == "vnfcs", F.col("prediction"))).alias("predicted_vnfcs"),
    )


def lookup_week_index(ts_ms: Column | str) -> Column:
    """Join key of a snapshot instant against :func:`scoring_grid`."""
    return week_index(ts_ms)
