"""Generated history: clock, square wave, cyclic profile and fan-out."""

from __future__ import annotations

from pyspark.sql import functions as F

from capacity_engine.operators import generate as gen
from capacity_engine.plans.generation import cyclic_history, square_history


def test_default_week_has_10080_ticks(spark):
    spine = gen.time_spine(spark)
    assert spine.count() == 10080
    r = spine.agg(F.min("ts_ms"), F.max("ts_ms"), F.max("tick")).first()
    assert tuple(r) == (1445126400000, 1445731200000 - 60000, 10079)


def test_square_wave_pattern(spark):
    rows = gen.with_square_load(gen.time_spine(spark)).orderBy("tick").limit(11).collect()
    assert [r.cpu for r in rows] == [90.0] * 5 + [10.0] * 5 + [90.0]
    assert gen.with_square_load(gen.time_spine(spark)).where(F.col("cpu") == 90.0).count() == 5040


def test_cyclic_profile_repeats(spark):
    # Made-up profile starting 389; its 48th value is 360.
    prof = spark.createDataFrame([(i, 389.0 if i == 0 else (360.0 if i == 47 else float(i))) for i in range(100)],
                                 "position int, metric double")
    hist = cyclic_history(spark, spark.createDataFrame([(0, "c")], "list_position int, vdu string"), prof)
    rows = {r.ts_ms: r for r in hist.where(F.col("ts_ms") < 1445126400000 + 60000 * 200).collect()}
    first = rows[1445126400000]
    assert abs(first.metric - 392.89) < 1e-9 and first.vnfcs == 4.0 and first.cpu == 50.01
    assert abs(rows[1445126400000 + 47 * 60000].metric - 363.6) < 1e-9
    assert rows[1445126400000 + 100 * 60000].metric == first.metric
    assert first.timestamp == "1445126400000"


def test_fan_out_uses_distinct_components_as_stored(spark):
    cat = spark.createDataFrame([(0, "a"), (1, "a"), (2, " a"), (3, "b ")], "list_position int, vdu string")
    hist = square_history(spark, cat)
    assert hist.count() == 3 * 10080
    assert {r.vdu for r in hist.select("vdu").distinct().collect()} == {"a", " a", "b "}
    high = hist.where(F.col("cpu") == 90.0).first()
    assert abs(high.metric - 202.0) < 1e-9 and high.vnfcs == 3.0
