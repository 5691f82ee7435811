"""Generated load history: a minute clock, load profiles and the fan-out to components.

Rows are generated by Spark: the clock is a distributed ``range`` and the
fan-out expands each component row into its ticks, so no table is built on
the driver and no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.functions.calendar import MS_PER_MINUTE, epoch_minute
from capacity_engine.functions.capacity import instances_needed, stored_metric, thirteen_digit_ms

# The default generated week: 2015-10-18 00:00 UTC (a Sunday) up to, not
# including, 2015-10-25 00:00 UTC; 10,080 one-minute ticks.
DEFAULT_WEEK_START_MS = 1_445_126_400_000
DEFAULT_WEEK_END_MS = 1_445_731_200_000

# Square wave: minutes ending 0-4 are busy, 5-9 quiet (cpu, memory, raw metric).
SQUARE_HIGH = (90.0, 85.0, 200.0)
SQUARE_LOW = (10.0, 15.0, 20.0)
# CPU and memory of every tick of a cyclic profile.
CYCLIC_CPU = 50.01
CYCLIC_MEMORY = 50.01

# Largest profile shipped whole to every task; larger ones are joined by shuffle.
MAX_BROADCAST_PROFILE_ROWS = 1_000_000


def tick_count(start_ms: int, end_ms: int, step_ms: int = MS_PER_MINUTE) -> int:
    if end_ms <= start_ms:
        return 0
    return -(-(end_ms - start_ms) // step_ms)


def time_spine(
    spark: SparkSession,
    start_ms: int = DEFAULT_WEEK_START_MS,
    end_ms: int = DEFAULT_WEEK_END_MS,
    step_ms: int = MS_PER_MINUTE,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per tick: ``tick`` from 0 and ``ts_ms = start_ms + tick * step_ms`` below ``end_ms``."""
    n = tick_count(start_ms, end_ms, step_ms)
    ticks = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    return ticks.select(
        F.col("id").alias("tick"),
        (F.lit(int(start_ms)) + F.col("id") * F.lit(int(step_ms))).alias("ts_ms"),
    )


def history_span(load_history: DataFrame, step_ms: int = MS_PER_MINUTE) -> tuple[int, int] | None:
    """Clock bounds of landed history: least and greatest 13-digit time, floored to the step.

    Returns ``(start_ms, end_ms)`` with the end one step past the greatest
    time, or None when no time counts. Only the two bounds reach the driver.
    """
    ms = thirteen_digit_ms(F.col("timestamp"))
    row = load_history.agg(F.min(ms).alias("lo"), F.max(ms).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    lo, hi = int(row["lo"]), int(row["hi"])
    return lo - lo % step_ms, hi - hi % step_ms + step_ms


def history_spine(spark: SparkSession, load_history: DataFrame, step_ms: int = MS_PER_MINUTE) -> DataFrame:
    """The minute clock across the span of landed history; empty when no time counts."""
    span = history_span(load_history, step_ms)
    if span is None:
        return time_spine(spark, 0, 0, step_ms)
    return time_spine(spark, span[0], span[1], step_ms)


def square_level(ts_ms):
    """(cpu, memory, metric) columns of the square wave at an instant."""
    minute = F.pmod(epoch_minute(ts_ms), F.lit(60))
    busy = F.pmod(minute, F.lit(10)) <= 4
    return [
        F.when(busy, F.lit(SQUARE_HIGH[i])).otherwise(F.lit(SQUARE_LOW[i])).alias(name)
        for i, name in enumerate(("cpu", "memory", "metric"))
    ]


def with_square_load(spine: DataFrame) -> DataFrame:
    """Square-wave load along a clock: five busy minutes, then five quiet ones.

    The values depend only on the time; ``metric`` is the raw load, before headroom.
    """
    return spine.select("*", *square_level("ts_ms"))


def _profile_for_join(profile: DataFrame, n: int) -> DataFrame:
    p = profile.select("position", F.col("metric").cast("double").alias("metric"))
    return F.broadcast(p) if n <= MAX_BROADCAST_PROFILE_ROWS else p


def with_cyclic_load(spine: DataFrame, profile: DataFrame) -> DataFrame:
    """Repeat a load profile along a clock: metric at position ``tick mod n``.

    CPU and memory are constant. The profile's length is read once as a scalar.
    """
    n = profile.count()
    if n == 0:
        return spine.select("*", *[F.lit(None).cast("double").alias(c) for c in ("cpu", "memory", "metric")]).where(F.lit(False))
    keyed = spine.withColumn("position", F.pmod(F.col("tick"), F.lit(n)).cast("int"))
    joined = keyed.join(_profile_for_join(profile, n), "position", "left")
    return joined.select(
        *spine.columns,
        F.lit(CYCLIC_CPU).alias("cpu"),
        F.lit(CYCLIC_MEMORY).alias("memory"),
        "metric",
    )


def fan_out(load: DataFrame, vdus: DataFrame, key: str = "position", vdu_col: str = "vdu") -> DataFrame:
    """Copy each load row to every distinct component and add capacity.

    ``load`` has ``key`` and a raw ``metric`` (plus any other columns). The
    components are distinct values exactly as stored. Each component row is
    expanded to the load's keys (0 to n-1) and then equi-joined to the load.
    """
    n = load.count()
    comps = vdus.select(F.col(vdu_col).alias("vdu")).distinct()
    expanded = comps.select("vdu", F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)))).alias(key))
    if n == 0:
        expanded = expanded.where(F.lit(False))
    l = load.withColumnRenamed("metric", "_raw_metric")
    l = F.broadcast(l) if n <= MAX_BROADCAST_PROFILE_ROWS else l
    joined = expanded.join(l, key, "inner")
    stored = stored_metric(F.col("_raw_metric"))
    return joined.select(
        "vdu",
        *[c for c in load.columns if c not in ("metric", "vdu")],
        stored.alias("metric"),
        instances_needed(stored).alias("vnfcs"),
    )


def component_week(spark: SparkSession, vdus: DataFrame, start_ms: int, end_ms: int, step_ms: int = MS_PER_MINUTE, vdu_col: str = "vdu") -> DataFrame:
    """Every distinct component (as stored) with every tick of a clock: (vdu, tick, ts_ms)."""
    n = tick_count(start_ms, end_ms, step_ms)
    comps = vdus.select(F.col(vdu_col).alias("vdu")).distinct()
    rows = comps.select("vdu", F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)))).alias("tick"))
    if n == 0:
        rows = rows.where(F.lit(False))
    return rows.select(
        "vdu",
        F.col("tick").cast("bigint").alias("tick"),
        (F.lit(int(start_ms)) + F.col("tick").cast("bigint") * F.lit(int(step_ms))).alias("ts_ms"),
    )
