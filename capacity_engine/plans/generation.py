"""History generation and export jobs.

Generated history lays a load profile on a minute clock and copies it to
every catalog component with capacity headroom. Exported history goes out as
JSON-lines training records or keyless topic messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.functions.capacity import integer_ms, instances_needed, stored_metric
from capacity_engine.operators import generate as gen
from capacity_engine.session import read_table, scratch_path
from capacity_engine.sources import history_sinks as sinks

RECORD_COLUMNS = ["vdu", "ts_ms", "timestamp", "cpu", "memory", "metric", "vnfcs"]


def time_spine(spark: SparkSession, base_dir: str, step_ms: int = 60_000) -> DataFrame:
    """The minute clock across the span of landed history."""
    return gen.history_spine(spark, read_table(spark, base_dir, "load_history"), step_ms)


def square_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Square-wave load along the clock of landed history."""
    return gen.with_square_load(time_spine(spark, base_dir))


def cyclic_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored load profile repeated along the default week."""
    spine = gen.time_spine(spark)
    return gen.with_cyclic_load(spine, read_table(spark, base_dir, "load_profile"))


def with_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headroom and instances needed for every profile position."""
    profile = read_table(spark, base_dir, "load_profile")
    stored = stored_metric(F.col("metric"))
    return profile.select(
        "position", "metric", stored.alias("stored_metric"), instances_needed(stored).alias("vnfcs")
    )


def fan_out_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile position copied to every distinct catalog component, with capacity."""
    profile = read_table(spark, base_dir, "load_profile").select("position", "metric")
    catalog = read_table(spark, base_dir, "vdu_catalog")
    return gen.fan_out(profile, catalog).select("vdu", "position", "metric", "vnfcs")


def _records(week: DataFrame) -> DataFrame:
    stored = stored_metric(F.col("raw_metric"))
    return week.select(
        "vdu",
        "ts_ms",
        F.col("ts_ms").cast("string").alias("timestamp"),
        "cpu",
        "memory",
        stored.alias("metric"),
        instances_needed(stored).alias("vnfcs"),
    )


def cyclic_history(spark: SparkSession, catalog: DataFrame, profile: DataFrame) -> DataFrame:
    """A week of per-minute cyclic records for every distinct component."""
    week = gen.component_week(spark, catalog, gen.DEFAULT_WEEK_START_MS, gen.DEFAULT_WEEK_END_MS)
    n = profile.count()
    keyed = week.withColumn("position", F.pmod(F.col("tick"), F.lit(max(n, 1))).cast("int"))
    p = profile.select("position", F.col("metric").cast("double").alias("raw_metric"))
    p = F.broadcast(p) if n <= gen.MAX_BROADCAST_PROFILE_ROWS else p
    joined = keyed.join(p, "position", "left").select(
        "vdu", "ts_ms", F.lit(gen.CYCLIC_CPU).alias("cpu"), F.lit(gen.CYCLIC_MEMORY).alias("memory"), "raw_metric"
    )
    return _records(joined)


def square_history(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """A week of per-minute square-wave records for every distinct component."""
    week = gen.component_week(spark, catalog, gen.DEFAULT_WEEK_START_MS, gen.DEFAULT_WEEK_END_MS)
    levels = gen.square_level("ts_ms")
    with_load = week.select("vdu", "ts_ms", levels[0], levels[1], levels[2].alias("raw_metric"))
    return _records(with_load)


def _write_records(records: DataFrame, path: str, start_ms: int) -> None:
    """Add the generated week to a JSON-lines history folder.

    Each generated week lands in its own subfolder named by its start: other
    weeks in the folder are kept, and a rerun into the same folder stops with
    an error instead of duplicating records or deleting the earlier ones.
    """
    hist = records.select(
        F.col("vdu").alias("vdu_id"), "ts_ms", "vnfcs", "cpu", "memory", "metric"
    )
    sinks.write_history_json(hist, f"{path.rstrip('/')}/week_start_ms={start_ms}", mode="errorifexists")


def generate_cyclic_history(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole cyclic history job: generate, write JSON-lines training records, return the rows."""
    out = output_dir or scratch_path(spark, "cyclic-history")
    records = cyclic_history(
        spark, read_table(spark, base_dir, "vdu_catalog"), read_table(spark, base_dir, "load_profile")
    )
    _write_records(records, out, gen.DEFAULT_WEEK_START_MS)
    return records.select(*RECORD_COLUMNS)


def generate_square_history(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole square-wave history job: generate, write JSON-lines training records, return the rows."""
    out = output_dir or scratch_path(spark, "square-history")
    records = square_history(spark, read_table(spark, base_dir, "vdu_catalog"))
    _write_records(records, out, gen.DEFAULT_WEEK_START_MS)
    return records.select(*RECORD_COLUMNS)


def exportable_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed history rows whose trimmed timestamp is an integer, in typed form."""
    lh = read_table(spark, base_dir, "load_history")
    return lh.select(
        F.col("vdu").alias("vdu_id"),
        integer_ms(F.col("timestamp")).alias("ts_ms"),
        "vnfcs",
        "cpu",
        "memory",
        "metric",
    ).where(F.col("ts_ms").isNotNull())


def write_history_json(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append exportable history to a JSON-lines folder and read the folder back."""
    out = output_dir or scratch_path(spark, "history-json")
    sinks.write_history_json(exportable_history(spark, base_dir), out, mode="append")
    return sinks.read_history_json(spark, out)


def publish_history_topic(
    spark: SparkSession, base_dir: str, brokers: str | None = None, topic: str = "training", output_dir: str | None = None
) -> DataFrame:
    """Publish exportable history as keyless messages and return them.

    They go to a Kafka topic if ``brokers`` are given, else to a landed topic folder.
    """
    history = exportable_history(spark, base_dir)
    if brokers:
        sinks.write_history_topic(history, brokers, topic)
        return sinks.history_messages(history)
    out = output_dir or scratch_path(spark, "published-history")
    sinks.history_messages(history).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


_EXPORT_CTE = """
WITH x AS (
  SELECT vdu, vnfcs, cpu, memory, metric,
         CASE WHEN regexp_full_match(trim(timestamp), '-?[0-9]+') THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS ts_ms
  FROM load_history
)"""

WRITE_HISTORY_JSON_SQL = (
    _EXPORT_CTE
    + """
SELECT vdu AS Vdu, vnfcs AS Vnfcs, cpu AS Cpu, memory AS Memory, metric AS Metric, CAST(ts_ms AS VARCHAR) AS Timestamp
FROM x WHERE ts_ms IS NOT NULL"""
)

WITH_CAPACITY_SQL = """
SELECT position, metric, metric * 1.01 AS stored_metric, CAST(ceil(metric * 1.01 / 100) AS DOUBLE) AS vnfcs
FROM load_profile"""

FAN_OUT_HISTORY_SQL = """
SELECT c.vdu, p.position, p.metric * 1.01 AS metric, CAST(ceil(p.metric * 1.01 / 100) AS DOUBLE) AS vnfcs
FROM (SELECT DISTINCT vdu FROM vdu_catalog) c JOIN load_profile p ON TRUE"""

_WEEK_CTE = """
WITH week AS (
  SELECT c.vdu, r.tick, 1445126400000 + r.tick * 60000 AS ts_ms
  FROM (SELECT DISTINCT vdu FROM vdu_catalog) c, range(0, 10080) r(tick)
)"""

GENERATE_CYCLIC_HISTORY_SQL = (
    _WEEK_CTE
    + """,
n AS (SELECT count(*) AS n FROM load_profile)
SELECT w.vdu, w.ts_ms, CAST(w.ts_ms AS VARCHAR) AS timestamp, 50.01 AS cpu, 50.01 AS memory,
       p.metric * 1.01 AS metric, CAST(ceil(p.metric * 1.01 / 100) AS DOUBLE) AS vnfcs
FROM week w, n LEFT JOIN load_profile p ON p.position = w.tick % n.n"""
)

GENERATE_SQUARE_HISTORY_SQL = (
    _WEEK_CTE
    + """
SELECT vdu, ts_ms, CAST(ts_ms AS VARCHAR) AS timestamp,
       CASE WHEN (ts_ms // 60000) % 60 % 10 <= 4 THEN 90.0 ELSE 10.0 END AS cpu,
       CASE WHEN (ts_ms // 60000) % 60 % 10 <= 4 THEN 85.0 ELSE 15.0 END AS memory,
       CASE WHEN (ts_ms // 60000) % 60 % 10 <= 4 THEN 200.0 * 1.01 ELSE 20.0 * 1.01 END AS metric,
       CAST(ceil(CASE WHEN (ts_ms // 60000) % 60 % 10 <= 4 THEN 200.0 * 1.01 ELSE 20.0 * 1.01 END / 100) AS DOUBLE) AS vnfcs
FROM week"""
)

CYCLIC_LOAD_SQL = """
WITH n AS (SELECT count(*) AS n FROM load_profile)
SELECT r.tick, 1445126400000 + r.tick * 60000 AS ts_ms, 50.01 AS cpu, 50.01 AS memory, p.metric
FROM range(0, 10080) r(tick), n LEFT JOIN load_profile p ON p.position = r.tick % n.n"""

_SPAN_CTE = """
WITH ms AS (
  SELECT CAST(trim(timestamp) AS BIGINT) AS ms FROM load_history WHERE regexp_full_match(trim(timestamp), '[0-9]{13}')
),
b AS (SELECT min(ms) - min(ms) % 60000 AS lo, max(ms) - max(ms) % 60000 + 60000 AS hi FROM ms),
spine AS (SELECT r.tick, b.lo + r.tick * 60000 AS ts_ms FROM b, range(0, (b.hi - b.lo) // 60000) r(tick))"""

TIME_SPINE_SQL = _SPAN_CTE + "\nSELECT tick, ts_ms FROM spine"

SQUARE_LOAD_SQL = (
    _SPAN_CTE
    + """
SELECT tick, ts_ms,
       CASE WHEN (ts_ms // 60000) % 60 % 10 <= 4 THEN 90.0 ELSE 10.0 END AS cpu,
       CASE WHEN (ts_ms // 60000) % 60 % 10 <= 4 THEN 85.0 ELSE 15.0 END AS memory,
       CASE WHEN (ts_ms // 60000) % 60 % 10 <= 4 THEN 200.0 ELSE 20.0 END AS metric
FROM spine"""
)
