"""Calendar features of epoch-millisecond instants.

All arithmetic is on 64-bit integers with floor division, so the results
are independent of the session time zone and correct for instants before
1970. The week index folds day of week and minute of day into one key,
``(dow - 1) * 1440 + minute``, which lets a forecast horizon be applied
as a rotation of the weekly grid.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_DAY = 86_400_000
MINUTES_PER_DAY = 1_440
MINUTES_PER_WEEK = 10_080
# 1970-01-01 was a Thursday: day 0 of the epoch has Sunday-based index 4.
EPOCH_DAY_OFFSET = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column | str, d: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    x = _col(x)
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def epoch_minute(ts_ms: Column | str) -> Column:
    """Whole minutes since the epoch, rounded toward minus infinity."""
    return floor_div(ts_ms, MS_PER_MINUTE)


def week_index(ts_ms: Column | str) -> Column:
    """Minute of the UTC week, 0 to 10079, with Sunday 00:00 as 0."""
    return F.pmod(
        epoch_minute(ts_ms) + F.lit(EPOCH_DAY_OFFSET * MINUTES_PER_DAY),
        F.lit(MINUTES_PER_WEEK),
    ).cast("int")


def local_ms(ts_ms: Column | str, tz: str = "UTC") -> Column:
    """The instant shifted by the zone's offset, so UTC arithmetic gives its wall clock.

    Independent of the session time zone; the identity for UTC.
    """
    if tz.upper() == "UTC":
        return _col(ts_ms)
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(_col(ts_ms)), tz))


def day_of_week(ts_ms: Column | str, tz: str = "UTC") -> Column:
    """Day of week, Sunday 1 to Saturday 7, in UTC unless another zone is named."""
    day = floor_div(local_ms(ts_ms, tz), MS_PER_DAY)
    return (F.pmod(day + F.lit(EPOCH_DAY_OFFSET), F.lit(7)) + F.lit(1)).cast("int")


def minute_of_day(ts_ms: Column | str, tz: str = "UTC") -> Column:
    """Minute of the day, 0 to 1439, in UTC unless another zone is named."""
    return (F.pmod(local_ms(ts_ms, tz), F.lit(MS_PER_DAY)) / F.lit(MS_PER_MINUTE)).cast("int")


def hour_of_day(ts_ms: Column | str) -> Column:
    """UTC hour of the day, 0 to 23."""
    return (F.pmod(_col(ts_ms), F.lit(MS_PER_DAY)) / F.lit(3_600_000)).cast("int")


def add_minutes(ts_ms: Column | str, minutes: int | Column) -> Column:
    """Shift an instant by whole minutes, in 64-bit integers."""
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return _col(ts_ms) + m.cast("bigint") * F.lit(MS_PER_MINUTE).cast("bigint")


def week_index_of(dow: Column | str, minute: Column | str) -> Column:
    """Week index of a (day of week, minute of day) cell."""
    return ((_col(dow) - F.lit(1)) * F.lit(MINUTES_PER_DAY) + _col(minute)).cast("int")


def dow_of_week_index(w: Column | str) -> Column:
    return (F.floor(_col(w) / F.lit(MINUTES_PER_DAY)) + F.lit(1)).cast("int")


def minute_of_week_index(w: Column | str) -> Column:
    return F.pmod(_col(w), F.lit(MINUTES_PER_DAY)).cast("int")


# SQL bodies of the session functions; ``ms`` and ``minutes`` are the arguments.
_DAY_SQL = "CAST(pmod(((ms - pmod(ms, 86400000)) div 86400000) + 4, 7) + 1 AS DOUBLE)"
_MINUTE_SQL = "CAST(CAST(pmod(ms, 86400000) / 60000 AS INT) AS DOUBLE)"
_ADD_SQL = "ms + CAST(minutes AS BIGINT) * 60000"


def register_functions(spark: SparkSession) -> None:
    """Make the calendar functions callable by name from SQL in this session.

    ``ts2Day(ms)`` is the UTC day of week as a double (Sunday 1),
    ``ts2HrMin(ms)`` the UTC minute of the day as a double and
    ``tsAddMin(ms, minutes)`` the shifted instant as a bigint. They are SQL
    functions, so Catalyst inlines them and no Python runs per row.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION ts2Day(ms BIGINT) RETURNS DOUBLE RETURN {_DAY_SQL}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION ts2HrMin(ms BIGINT) RETURNS DOUBLE RETURN {_MINUTE_SQL}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION tsAddMin(ms BIGINT, minutes INT) "
        f"RETURNS BIGINT RETURN {_ADD_SQL}"
    )
