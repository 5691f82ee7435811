"""Jobs that plan ahead from landed history: schedules, safe counts, level shifts and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.operators import planning, trends
from capacity_engine.plans.common import landed_history
from capacity_engine.plans.training import BACKTEST_END_MS, capacity_forecast_week
from capacity_engine.session import scratch_path

HISTORY_START_MS = 1_788_652_800_000


def scaling_plan(spark: SparkSession, base_dir: str, change_cost: int = 3, output_dir: str | None = None) -> DataFrame:
    """The cheapest weekly schedule of instance counts that always covers each component's forecast need.

    ``change_cost`` says how many instance-hours a change of the count is worth, however large the step; a higher one
    gives calmer schedules with more spare instances. The plan is written to a table and returned.
    """
    out = output_dir or scratch_path(spark, "scaling-plan")
    needs = capacity_forecast_week(spark, base_dir).withColumn("needed", F.col("instances"))
    planning.plan_schedules(needs, change_cost).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def forecast_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instances that cover 5%, half and 95% of what each component needed in every hour of the week."""
    return planning.need_intervals(landed_history(spark, base_dir))


def load_change_points(
    spark: SparkSession, base_dir: str, from_ms: int = HISTORY_START_MS, to_ms: int = BACKTEST_END_MS
) -> DataFrame:
    """When each component's load level shifted for good; models are best trained on the days since then."""
    return trends.load_levels(landed_history(spark, base_dir), from_ms, to_ms)


def smoothed_load(spark: SparkSession, base_dir: str, half_life_minutes: float = 60) -> DataFrame:
    """Each component's load per minute with short spikes smoothed out."""
    return trends.smoothed_loads(landed_history(spark, base_dir), half_life_minutes)
