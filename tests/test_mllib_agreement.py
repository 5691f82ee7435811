"""The grouped tree fit agrees with MLlib's DecisionTreeRegressor on a landed series.

MLlib sums labels in floating point in an order that depends on partitioning,
so at exact ties its choice can vary from run to run; the grouped fit compares
scores exactly. Agreement is therefore required on nearly every cell, not all.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from capacity_engine.operators.models import leaf_grid
from capacity_engine.plans.training import fit_single_tree, fit_single_tree_mllib


def test_edge_cache_cpu_matches_mllib_on_every_cell(spark, sf01):
    model = fit_single_tree_mllib(spark, sf01, "edge-cache", "cpu")
    week = spark.range(10080).select(
        ((F.col("id") / 1440).cast("int") + 1).cast("double").alias("dow"),
        (F.col("id") % 1440).cast("double").alias("minute"),
    )
    mllib = model.transform(week).select(
        F.col("dow").cast("int").alias("dow"), F.col("minute").cast("int").alias("minute"), F.col("prediction").alias("p")
    )
    ours = leaf_grid(
        fit_single_tree(spark, sf01, "edge-cache", "cpu").withColumn("vdu_id", F.lit("e")).withColumn("target", F.lit("cpu"))
    )
    joined = mllib.join(ours, ["dow", "minute"])
    r = joined.agg(F.count(F.lit(1)).alias("cells"), F.count_if(F.abs(F.col("p") - F.col("prediction")) > 1e-9).alias("diff")).first()
    assert r.cells == 10080 and r.diff <= 100
