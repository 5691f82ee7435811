"""Calendar vectors: UTC day of week and minute of day, horizon shifts, SQL functions."""

from __future__ import annotations

import pytest

from capacity_engine.functions import calendar as cal

# (epoch ms, UTC day of week with Sunday 1, UTC minute of day)
VECTORS = [
    (1445126400000, 1, 0),
    (1445097660000, 7, 961),
    (1445729400000, 7, 1410),
    (2354244234, 4, 357),
    (0, 5, 0),
    (-1, 4, 1439),
]


@pytest.fixture(scope="module")
def times(spark):
    return spark.createDataFrame([(ms,) for ms, _, _ in VECTORS], "ts_ms bigint")


def test_day_and_minute(times):
    rows = times.select(
        "ts_ms", cal.day_of_week("ts_ms").alias("d"), cal.minute_of_day("ts_ms").alias("m")
    ).collect()
    got = {r.ts_ms: (r.d, r.m) for r in rows}
    for ms, d, m in VECTORS:
        assert got[ms] == (d, m), ms


def test_week_index_agrees_with_day_and_minute(times):
    rows = times.select(
        cal.week_index("ts_ms").alias("w"), cal.day_of_week("ts_ms").alias("d"), cal.minute_of_day("ts_ms").alias("m")
    ).collect()
    for r in rows:
        assert r.w == (r.d - 1) * 1440 + r.m


def test_horizon_rolls_over_day_and_week(spark):
    df = spark.createDataFrame([(1445729400000,)], "ts_ms bigint").withColumn(
        "f", cal.add_minutes("ts_ms", 60)
    )
    r = df.select(cal.day_of_week("f").alias("d"), cal.minute_of_day("f").alias("m")).first()
    assert (r.d, r.m) == (1, 30)


def test_independent_of_session_time_zone(spark, times):
    before = times.select(cal.day_of_week("ts_ms"), cal.minute_of_day("ts_ms")).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = times.select(cal.day_of_week("ts_ms"), cal.minute_of_day("ts_ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_sql_functions(spark, times):
    cal.register_functions(spark)
    times.createOrReplaceTempView("calendar_vectors")
    rows = spark.sql(
        "SELECT ts_ms, ts2Day(ts_ms) AS d, ts2HrMin(ts_ms) AS m, tsAddMin(ts_ms, 60) AS later FROM calendar_vectors"
    ).collect()
    got = {r.ts_ms: r for r in rows}
    for ms, d, m in VECTORS:
        assert got[ms].d == float(d) and got[ms].m == float(m)
        assert got[ms].later == ms + 3_600_000
    assert isinstance(rows[0].d, float)


def test_sql_functions_have_no_python_in_the_plan(spark, times):
    cal.register_functions(spark)
    times.createOrReplaceTempView("calendar_vectors")
    plan = spark.sql("SELECT ts2Day(ts_ms) FROM calendar_vectors")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_other_time_zone(spark):
    # 1445097660000 is Saturday 16:01 UTC and Sunday 00:01 at UTC+8.
    df = spark.createDataFrame([(1445097660000,)], "ts_ms bigint")
    r = df.select(
        cal.day_of_week("ts_ms", "Asia/Shanghai").alias("d"), cal.minute_of_day("ts_ms", "Asia/Shanghai").alias("m")
    ).first()
    assert (r.d, r.m) == (1, 1)


def test_other_time_zone_ignores_session_zone(spark):
    df = spark.createDataFrame([(1445097660000,)], "ts_ms bigint")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select(
            cal.day_of_week("ts_ms", "Asia/Shanghai").alias("d"), cal.minute_of_day("ts_ms", "Asia/Shanghai").alias("m")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.d, r.m) == (1, 1)
