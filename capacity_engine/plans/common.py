"""Pieces shared by the jobs: landed inputs, trained models and the scoring grid."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from capacity_engine.operators import models as mdl
from capacity_engine.operators import scoring
from capacity_engine.operators import topology as topo
from capacity_engine.session import materialize, read_table, spread

DEFAULT_HORIZON_MINUTES = 60


def landed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed history from the ``load_history`` table of a folder of tables."""
    return mdl.history_from_landed(spread(read_table(spark, base_dir, "load_history")))


def landed_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable snapshots of the ``topology`` table."""
    return topo.snapshots_from_topology(read_table(spark, base_dir, "topology"))


@dataclass
class ModelSet:
    """Fitted leaves, materialized once, and what scoring needs from them."""

    leaves: DataFrame
    components: int

    def grid(self, horizon_minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
        """The scoring grid, broadcast only when its known row bound is small."""
        return scoring.grid_for_join(mdl.scoring_grid(self.leaves, horizon_minutes), self.components)


def model_set(leaves: DataFrame) -> ModelSet:
    """Materialize fitted leaves and count their components (a single scalar)."""
    stored = materialize(leaves, "models")
    components = stored.select("vdu_id").distinct().count()
    return ModelSet(stored, components)


def stored_model_set(spark: SparkSession, path: str) -> ModelSet:
    """A model set from a written models table."""
    leaves = spark.read.parquet(path)
    return ModelSet(leaves, leaves.select("vdu_id").distinct().count())


def history_models(history: DataFrame, targets: dict[str, str] | None = None) -> ModelSet:
    return model_set(mdl.fit_history_models(history, targets))


def scored_instances(snapshots: DataFrame, models: ModelSet, horizon_minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """Flattened instances with their component count and all three predictions."""
    inst = topo.with_instance_count(topo.flatten_topology(snapshots))
    return scoring.score_rows(inst, models.grid(horizon_minutes))
