"""Scoring of instances and components against the weekly model grid.

Scoring is an equi-join on (vdu_id, week index) against
:func:`capacity_engine.operators.models.scoring_grid`. The grid holds 10,080
rows per modelled component, so its size is known from the number of
components; it is broadcast only when that bound is under a limit, and joined
by a shuffle on (vdu_id, w) otherwise. Spreading one component over 10,080
join keys also keeps a hot component from landing on a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.functions.calendar import MINUTES_PER_WEEK, week_index
from capacity_engine.session import work_partitions

# Largest grid, in rows, that is shipped whole to every executor: 10,080 rows
# per component, about 40 bytes each, so about 50 components or 20 MB. Larger
# grids are joined by a shuffle on (vdu_id, w), which a busy component cannot
# skew because its rows spread over 10,080 keys.
DEFAULT_BROADCAST_GRID_ROWS = 500_000


def grid_for_join(
    grid: DataFrame,
    modelled_components: int | None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_GRID_ROWS,
    keys: Sequence[str] = ("vdu_id", "w"),
) -> DataFrame:
    """Broadcast the grid when its row bound is known and small, else rule a broadcast out.

    The grid is expanded from a small table of leaves, whose size would mislead the planner.
    A grid that is not broadcast is partitioned by ``keys``, the columns it is joined on, into a set number of parts;
    the rows to score follow it, so a task sorts one part of both sides however large they are.
    """
    if modelled_components is not None and modelled_components * MINUTES_PER_WEEK <= max_broadcast_rows:
        return F.broadcast(grid)
    return grid.repartition(work_partitions(grid), *keys).hint("merge")


def score_rows(rows: DataFrame, grid: DataFrame, ts_col: str = "ts_ms") -> DataFrame:
    """Attach predicted_cpu, predicted_memory and predicted_vnfcs to rows with vdu_id and a time.

    Rows whose component has no model keep null predictions.
    """
    keyed = rows.withColumn("_w", week_index(ts_col))
    g = grid.select(
        F.col("vdu_id").alias("_g_vdu"),
        F.col("w").alias("_g_w"),
        "predicted_cpu",
        "predicted_memory",
        "predicted_vnfcs",
    )
    joined = keyed.join(
        g,
        (keyed["vdu_id"] == g["_g_vdu"]) & (keyed["_w"] == g["_g_w"]),
        "left",
    )
    return joined.drop("_w", "_g_vdu", "_g_w")


def predict_utilization(instances: DataFrame, grid: DataFrame) -> DataFrame:
    """Each instance with its component's CPU and memory predictions at the snapshot time."""
    return score_rows(instances, grid).drop("predicted_vnfcs")


def predict_capacity(instances: DataFrame, grid: DataFrame) -> DataFrame:
    """Each instance with its component's instance forecast at snapshot time plus the horizon.

    The horizon is built into the grid (see ``scoring_grid``).
    """
    return score_rows(instances, grid).drop("predicted_cpu", "predicted_memory")
