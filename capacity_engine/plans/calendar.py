"""Calendar queries over snapshot times: day, minute and the forecast instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.functions import calendar as cal
from capacity_engine.session import read_table

DEFAULT_HORIZON_MINUTES = 60


def snapshot_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """One (message_id, timestamp) per snapshot with a time; redelivered copies collapse."""
    topo = read_table(spark, base_dir, "topology").select("message_id", "timestamp")
    return topo.where(F.col("timestamp").isNotNull()).dropDuplicates(["message_id"])


def day_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    t = snapshot_times(spark, base_dir)
    return t.select("message_id", "timestamp", cal.day_of_week("timestamp").alias("dow"))


def minute_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    t = snapshot_times(spark, base_dir)
    return t.select("message_id", "timestamp", cal.minute_of_day("timestamp").alias("minute"))


def forecast_instant(spark: SparkSession, base_dir: str, horizon_minutes: int = DEFAULT_HORIZON_MINUTES) -> DataFrame:
    """The instant, day and minute a capacity forecast is made for."""
    t = snapshot_times(spark, base_dir).withColumn(
        "future_ms", cal.add_minutes("timestamp", horizon_minutes)
    )
    return t.select(
        "message_id",
        "timestamp",
        "future_ms",
        cal.day_of_week("future_ms").alias("future_dow"),
        cal.minute_of_day("future_ms").alias("future_minute"),
    )


def calendar_sql_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session SQL functions ts2Day, ts2HrMin and tsAddMin applied from SQL."""
    cal.register_functions(spark)
    t = snapshot_times(spark, base_dir)
    return t.selectExpr(
        "message_id",
        "ts2Day(timestamp) AS day",
        "ts2HrMin(timestamp) AS minute",
        "tsAddMin(timestamp, 60) AS later",
    )


_TIMES_CTE = """
WITH t AS (
  SELECT message_id, timestamp FROM topology WHERE timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY message_id) = 1
)"""


def _dow_sql(ms: str) -> str:
    return f"CAST((((({ms} - ((({ms} % 86400000) + 86400000) % 86400000)) // 86400000 + 4) % 7) + 7) % 7 + 1 AS INTEGER)"


def _minute_sql(ms: str) -> str:
    return f"CAST(((({ms} % 86400000) + 86400000) % 86400000) // 60000 AS INTEGER)"


DAY_OF_WEEK_SQL = _TIMES_CTE + f"\nSELECT message_id, timestamp, {_dow_sql('timestamp')} AS dow FROM t"

MINUTE_OF_DAY_SQL = _TIMES_CTE + f"\nSELECT message_id, timestamp, {_minute_sql('timestamp')} AS minute FROM t"

FORECAST_INSTANT_SQL = (
    _TIMES_CTE
    + f"""
SELECT message_id, timestamp, timestamp + 3600000 AS future_ms,
       {_dow_sql('(timestamp + 3600000)')} AS future_dow, {_minute_sql('(timestamp + 3600000)')} AS future_minute
FROM t"""
)

CALENDAR_SQL_FUNCTIONS_SQL = (
    _TIMES_CTE
    + f"""
SELECT message_id, CAST({_dow_sql('timestamp')} AS DOUBLE) AS day, CAST({_minute_sql('timestamp')} AS DOUBLE) AS minute,
       timestamp + 3600000 AS later
FROM t"""
)
