"""Capacity headroom vectors and the landed-time parsers."""

from __future__ import annotations

from pyspark.sql import functions as F

from capacity_engine.functions.capacity import integer_ms, thirteen_digit_ms, with_capacity

# (raw metric, stored metric, instances needed)
HEADROOM = [(200.0, 202.0, 3.0), (20.0, 20.2, 1.0), (389.0, 392.89, 4.0), (360.0, 363.6, 4.0),
            (99.0, 99.99, 1.0), (100.0, 101.0, 2.0), (0.0, 0.0, 0.0)]


def test_headroom_vectors(spark):
    df = spark.createDataFrame([(m,) for m, _, _ in HEADROOM] + [(None,)], "metric double")
    rows = with_capacity(df, out_metric="stored").select("metric", "stored", "vnfcs").collect()
    got = {r.metric: (r.stored, r.vnfcs) for r in rows}
    for raw, stored, vnfcs in HEADROOM:
        assert abs(got[raw][0] - stored) < 1e-9 and got[raw][1] == vnfcs
    assert got[None] == (None, None)


def test_integer_time_text(spark):
    # Made-up landed time texts, including junk and padding.
    texts = ["1788652860000", " 1788652860000 ", "1789179900", "-5", "2026-09-30T22:24:00Z", "", "NaN",
             "tbd", "-", None, "99999999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", integer_ms(F.col("t")).alias("ms"), thirteen_digit_ms(F.col("t")).alias("ms13")).collect()
    got = {r.t: (r.ms, r.ms13) for r in rows}
    assert got["1788652860000"] == (1788652860000, 1788652860000)
    assert got[" 1788652860000 "] == (1788652860000, 1788652860000)
    assert got["1789179900"] == (1789179900, None)
    assert got["-5"] == (-5, None)
    for junk in ["2026-09-30T22:24:00Z", "", "NaN", "tbd", "-", None, "99999999999999999999999"]:
        assert got[junk] == (None, None), junk
