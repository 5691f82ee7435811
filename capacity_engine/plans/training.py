"""Training jobs: examples, cell statistics, trees and the weekly model grid.

Each public function takes a session and the folder holding the landed tables
and returns a DataFrame. The module also keeps reference SQL (DuckDB dialect,
tables registered as views under their names) that states what the model
queries return; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.operators import models as mdl
from capacity_engine.operators.scoring import grid_for_join
from capacity_engine.operators.tree import DEFAULT_MAX_DEPTH
from capacity_engine.plans.common import history_models, landed_history
from capacity_engine.schemas import MODEL_LEAVES
from capacity_engine.session import path_exists, read_table, scratch_path
from capacity_engine.sources.history_messages import (
    parse_history_messages as decode_history,
)
from capacity_engine.sources.history_messages import quarantined_history_messages
from capacity_engine.sources.topics import landed_messages

# Start of the last of the four landed weeks, and its end (UTC, epoch ms).
BACKTEST_SPLIT_MS = 1_790_467_200_000
BACKTEST_END_MS = 1_791_072_000_000


def training_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return mdl.training_examples(landed_history(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return mdl.assemble_features(mdl.training_examples(landed_history(spark, base_dir)))


def history_cell_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return mdl.history_cell_stats(landed_history(spark, base_dir)).drop(*mdl.EXACT_SUMS)


def distinct_vdus(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_history").select(F.col("vdu").alias("vdu_id")).distinct()


def fit_vdu_models(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Three trees for every component of the landed history, written as the models table."""
    out = output_dir or scratch_path(spark, "models")
    mdl.fit_history_models(landed_history(spark, base_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def fit_single_tree(
    spark: SparkSession,
    base_dir: str,
    vdu_id: str = "edge-cache",
    target: str = "cpu",
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """The leaves of one tree: one component's series of one target."""
    history = landed_history(spark, base_dir).where(F.col("vdu_id") == vdu_id)
    cells = mdl.history_cell_stats(history, {target: target})
    return mdl.fit_models(cells, max_depth, partitions=1).select(
        "dow_from", "dow_to", "minute_from", "minute_to", "prediction", "rows"
    )


def fit_single_tree_mllib(
    spark: SparkSession,
    base_dir: str,
    vdu_id: str = "edge-cache",
    target: str = "cpu",
):
    """The same series fitted with MLlib's DecisionTreeRegressor (depth 10, 10,000 bins).

    Returns the fitted ``PipelineModel``; useful to compare the grouped fit
    with the library implementation on one series.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    ex = mdl.training_examples(landed_history(spark, base_dir)).where(
        (F.col("vdu_id") == vdu_id) & (F.col("target") == target)
    )
    ex = ex.select(F.col("dow").cast("double"), F.col("minute").cast("double"), "label")
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["dow", "minute"], outputCol="features"),
            DecisionTreeRegressor(maxDepth=10, maxBins=10_000, labelCol="label"),
        ]
    )
    return pipe.fit(ex)


def model_leaf_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    models = history_models(landed_history(spark, base_dir))
    return mdl.leaf_grid(models.leaves)


def capacity_forecast_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak forecast instances per component, day and hour of the week."""
    models = history_models(landed_history(spark, base_dir))
    grid = mdl.leaf_grid(models.leaves.where(F.col("target") == "vnfcs"))
    per_hour = grid.groupBy(
        "vdu_id", "dow", (F.col("minute") / 60).cast("int").alias("hour")
    ).agg(F.max("prediction").alias("peak"))
    return per_hour.select("vdu_id", "dow", "hour", "peak", F.ceil("peak").cast("bigint").alias("instances"))


def vdu_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    from capacity_engine.operators.quality import vdu_hourly_profile as profile

    return profile(landed_history(spark, base_dir))


def forecast_backtest(
    spark: SparkSession,
    base_dir: str,
    split_ms: int = BACKTEST_SPLIT_MS,
    end_ms: int = BACKTEST_END_MS,
) -> DataFrame:
    """Fit on history before ``split_ms``, score [split_ms, end_ms) and report errors.

    Test examples are scored with a join on (vdu_id, target, dow, minute)
    against the fitted grid; the baseline predicts the training mean label,
    taken from the fitted leaves rather than a second pass over history.
    """
    history = landed_history(spark, base_dir)
    train = history.where(F.col("ts_ms") < split_ms)
    test = history.where((F.col("ts_ms") >= split_ms) & (F.col("ts_ms") < end_ms))
    models = history_models(train)
    cell = ["vdu_id", "target", "dow", "minute"]
    grid = grid_for_join(mdl.leaf_grid(models.leaves), models.components * len(mdl.DEFAULT_TARGETS), keys=cell)
    # The training mean follows from the leaves: each holds its rows' mean.
    means = models.leaves.groupBy("vdu_id", "target").agg(
        (F.sum(F.col("prediction") * F.col("rows")) / F.sum("rows")).alias("train_mean")
    )
    ex = mdl.training_examples(test)
    scored = ex.join(grid, cell, "inner").join(
        means, ["vdu_id", "target"], "inner"
    )
    err = F.col("prediction") - F.col("label")
    base_err = F.col("train_mean") - F.col("label")
    return scored.groupBy("vdu_id", "target").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
    )


def read_training_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training message, all partitions, value as stored; keys dropped."""
    return read_table(spark, base_dir, "train_feed").select("kafka_partition", "kafka_offset", "value")


def parse_history_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = landed_messages(read_table(spark, base_dir, "train_feed")).select("kafka_offset", "value")
    return decode_history(feed)


def land_training_history(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decode the whole training topic, write the typed history and the quarantine.

    Called again with the same folder, it adds only messages that a table does not hold yet, so
    it takes in new offsets and completes an interrupted run. Returns the written history.
    """
    out = output_dir or scratch_path(spark, "landed-history")
    feed = landed_messages(read_table(spark, base_dir, "train_feed")).select(
        "kafka_partition", "kafka_offset", "value"
    )
    _append_new_messages(spark, decode_history(feed), f"{out}/history")
    _append_new_messages(spark, quarantined_history_messages(feed), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/history")


def _append_new_messages(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append the rows of messages that the table at ``path`` does not hold yet."""
    offsets = ["kafka_partition", "kafka_offset"]
    if path_exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).select(offsets).distinct()
        rows = rows.join(held, offsets, "left_anti")
    rows.write.mode("append").parquet(path)


def topic_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed history decoded from the training topic: usable records only."""
    feed = landed_messages(read_table(spark, base_dir, "train_feed")).select("kafka_offset", "value")
    return decode_history(feed).where(F.col("vdu_id").isNotNull() & F.col("ts_ms").isNotNull())


def train_vdu_models(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the training topic, fit three trees per component and write the models once.

    Refuses to write anything when the topic yields no usable record.
    """
    history = topic_history(spark, base_dir)
    if history.isEmpty():
        return spark.createDataFrame([], MODEL_LEAVES)
    out = output_dir or scratch_path(spark, "topic-models")
    mdl.fit_history_models(history).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). History rows with an integer time, the examples of
# every target, their cells, and the trees unrolled level by level.
# ---------------------------------------------------------------------------

HISTORY_EXAMPLES_CTES = """
timed AS (
  SELECT vdu AS vdu_id,
         CASE WHEN regexp_full_match(trim(timestamp), '-?[0-9]+') THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS ts_ms,
         vnfcs, cpu, memory, metric
  FROM load_history
),
timed_ok AS (
  SELECT *,
         (((((ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) // 86400000) + 4) % 7) + 7) % 7 + 1 AS dow,
         CAST(((((ts_ms % 86400000) + 86400000) % 86400000) // 60000) AS INTEGER) AS minute
  FROM timed WHERE ts_ms IS NOT NULL
),
examples AS (
  SELECT vdu_id, 'vnfcs' AS target, dow, minute, vnfcs AS label FROM timed_ok WHERE vnfcs IS NOT NULL
  UNION ALL
  SELECT vdu_id, 'cpu', dow, minute, cpu FROM timed_ok WHERE cpu IS NOT NULL
  UNION ALL
  SELECT vdu_id, 'memory', dow, minute, memory FROM timed_ok WHERE memory IS NOT NULL
)"""


def _tree_level_ctes(level: int) -> str:
    k, nxt = level, level + 1
    return f"""
st{k} AS MATERIALIZED (
  SELECT vdu_id, target, node, sum(n) AS nn, sum(s) AS ss, sum(su) AS ssu, min(lo) AS lo, max(hi) AS hi,
         min(dlo) AS dlo, min(dhi) AS dhi, min(mlo) AS mlo, min(mhi) AS mhi
  FROM t{k} GROUP BY vdu_id, target, node
),
cv{k} AS (
  SELECT vdu_id, target, node, 0 AS fi, dow AS v, sum(n) AS nv, sum(su) AS sv FROM t{k} GROUP BY vdu_id, target, node, dow
  UNION ALL
  SELECT vdu_id, target, node, 1 AS fi, minute AS v, sum(n) AS nv, sum(su) AS sv FROM t{k} GROUP BY vdu_id, target, node, minute
),
cs{k} AS (
  SELECT *, sum(nv) OVER w AS nl, sum(sv) OVER w AS sl,
         max(v) OVER (PARTITION BY vdu_id, target, node, fi) AS vmax
  FROM cv{k}
  WINDOW w AS (PARTITION BY vdu_id, target, node, fi ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sq{k} AS (
  SELECT c.vdu_id, c.target, c.node, c.fi, c.v,
         (c.sl * st.nn - st.ssu * c.nl) * (c.sl * st.nn - st.ssu * c.nl) AS num,
         CAST(c.nl * (st.nn - c.nl) AS HUGEINT) AS den
  FROM cs{k} c JOIN st{k} st USING (vdu_id, target, node)
  WHERE c.v < c.vmax AND st.lo <> st.hi
),
sc{k} AS (
  -- Equal fractions reduce to equal terms, hence to equal doubles.
  SELECT vdu_id, target, node, fi, v,
         CAST(num // gcd(num, den) AS DOUBLE) / CAST(den // gcd(num, den) AS DOUBLE) AS score
  FROM sq{k}
),
b{k} AS MATERIALIZED (
  SELECT s.vdu_id, s.target, s.node, s.fi, s.v, (s.v + g.nxt) // 2 AS bound
  FROM sc{k} s JOIN gv g ON g.vdu_id = s.vdu_id AND g.target = s.target AND g.fi = s.fi AND g.v = s.v
  WHERE s.score > 0
  QUALIFY row_number() OVER (PARTITION BY s.vdu_id, s.target, s.node ORDER BY s.score DESC, s.fi, s.v) = 1
),
leaf{k} AS (
  SELECT st.vdu_id, st.target, st.dlo, st.dhi, st.mlo, st.mhi, st.ss / st.nn AS prediction, st.nn AS rows
  FROM st{k} st ANTI JOIN b{k} b USING (vdu_id, target, node)
),
t{nxt} AS MATERIALIZED (
  SELECT t.vdu_id, t.target, t.dow, t.minute, t.n, t.s, t.su, t.lo, t.hi,
         CASE WHEN (CASE WHEN b.fi = 0 THEN t.dow ELSE t.minute END) <= b.v THEN 2 * t.node ELSE 2 * t.node + 1 END AS node,
         CASE WHEN b.fi = 0 AND t.dow > b.v THEN b.bound + 1 ELSE t.dlo END AS dlo,
         CASE WHEN b.fi = 0 AND t.dow <= b.v THEN b.bound ELSE t.dhi END AS dhi,
         CASE WHEN b.fi = 1 AND t.minute > b.v THEN b.bound + 1 ELSE t.mlo END AS mlo,
         CASE WHEN b.fi = 1 AND t.minute <= b.v THEN b.bound ELSE t.mhi END AS mhi
  FROM t{k} t JOIN b{k} b USING (vdu_id, target, node)
),"""


def tree_leaves_ctes(depth: int = DEFAULT_MAX_DEPTH) -> str:
    """SQL CTEs from an ``examples`` CTE (vdu_id, target, dow, minute, label) to ``models`` leaves."""
    levels = "".join(_tree_level_ctes(k) for k in range(depth))
    last = depth
    leaves = "\n  UNION ALL\n  ".join(f"SELECT * FROM leaf{k}" for k in range(depth + 1))
    return f"""
cells AS (
  -- su: label sums in exact micro-units, so that scores compare exactly.
  SELECT vdu_id, target, dow, minute, count(*) AS n, sum(label) AS s,
         sum(CAST(round(label * 1000000) AS HUGEINT)) AS su, min(label) AS lo, max(label) AS hi
  FROM examples GROUP BY vdu_id, target, dow, minute
),
gv AS (
  SELECT vdu_id, target, fi, v, lead(v) OVER (PARTITION BY vdu_id, target, fi ORDER BY v) AS nxt
  FROM (SELECT DISTINCT vdu_id, target, 0 AS fi, dow AS v FROM cells
        UNION ALL SELECT DISTINCT vdu_id, target, 1 AS fi, minute AS v FROM cells)
),
t0 AS MATERIALIZED (
  SELECT vdu_id, target, dow, minute, n, s, su, lo, hi, CAST(1 AS BIGINT) AS node,
         1 AS dlo, 7 AS dhi, 0 AS mlo, 1439 AS mhi
  FROM cells
),{levels}
st{last} AS (
  SELECT vdu_id, target, node, sum(n) AS nn, sum(s) AS ss,
         min(dlo) AS dlo, min(dhi) AS dhi, min(mlo) AS mlo, min(mhi) AS mhi
  FROM t{last} GROUP BY vdu_id, target, node
),
leaf{last} AS (
  SELECT vdu_id, target, dlo, dhi, mlo, mhi, ss / nn AS prediction, nn AS rows FROM st{last}
),
models AS (
  SELECT vdu_id, target, CAST(dlo AS INTEGER) AS dow_from, CAST(dhi AS INTEGER) AS dow_to,
         CAST(mlo AS INTEGER) AS minute_from, CAST(mhi AS INTEGER) AS minute_to,
         CAST(prediction AS DOUBLE) AS prediction, CAST(rows AS BIGINT) AS rows
  FROM ({leaves})
)"""


# CTEs ending in ``models``: the leaves of every (vdu_id, target) tree of load_history.
LANDED_MODELS_CTES = "WITH" + HISTORY_EXAMPLES_CTES + "," + tree_leaves_ctes()

FIT_VDU_MODELS_SQL = LANDED_MODELS_CTES + "\nSELECT * FROM models"

MODEL_LEAF_GRID_SQL = (
    LANDED_MODELS_CTES
    + """
SELECT vdu_id, target, CAST(d AS INTEGER) AS dow, CAST(m AS INTEGER) AS minute, prediction
FROM models, range(dow_from, dow_to + 1) r1(d), range(minute_from, minute_to + 1) r2(m)"""
)

CAPACITY_FORECAST_WEEK_SQL = (
    LANDED_MODELS_CTES
    + """,
grid AS (
  SELECT vdu_id, d AS dow, m AS minute, prediction
  FROM models, range(dow_from, dow_to + 1) r1(d), range(minute_from, minute_to + 1) r2(m)
  WHERE target = 'vnfcs'
)
SELECT vdu_id, CAST(dow AS INTEGER) AS dow, CAST(minute // 60 AS INTEGER) AS hour, max(prediction) AS peak,
       CAST(ceil(max(prediction)) AS BIGINT) AS instances
FROM grid GROUP BY ALL"""
)

TRAINING_EXAMPLES_SQL = "WITH" + HISTORY_EXAMPLES_CTES + "\nSELECT vdu_id, target, CAST(dow AS INTEGER) AS dow, minute, CAST(label AS DOUBLE) AS label FROM examples"

ASSEMBLE_FEATURES_SQL = (
    "WITH"
    + HISTORY_EXAMPLES_CTES
    + "\nSELECT vdu_id, target, CAST(label AS DOUBLE) AS label, [CAST(dow AS DOUBLE), CAST(minute AS DOUBLE)] AS features FROM examples"
)

HISTORY_CELL_STATS_SQL = (
    "WITH"
    + HISTORY_EXAMPLES_CTES
    + """
SELECT vdu_id, target, CAST(dow AS INTEGER) AS dow, minute, count(*) AS n, sum(label) AS label_sum,
       min(label) AS label_min, max(label) AS label_max
FROM examples GROUP BY ALL"""
)

DISTINCT_VDUS_SQL = "SELECT DISTINCT vdu AS vdu_id FROM load_history"

VDU_HOURLY_PROFILE_SQL = (
    "WITH"
    + HISTORY_EXAMPLES_CTES
    + """
SELECT vdu_id, CAST(dow AS INTEGER) AS dow, CAST(minute // 60 AS INTEGER) AS hour, count(*) AS rows,
       avg(cpu) AS avg_cpu, avg(memory) AS avg_memory, avg(metric) AS avg_metric
FROM timed_ok GROUP BY ALL"""
)

FIT_SINGLE_TREE_SQL = (
    "WITH"
    + HISTORY_EXAMPLES_CTES.replace(
        "FROM load_history", "FROM load_history WHERE vdu = 'edge-cache'"
    ).replace(
        "FROM timed_ok WHERE vnfcs IS NOT NULL", "FROM timed_ok WHERE vnfcs IS NOT NULL AND FALSE"
    ).replace(
        "FROM timed_ok WHERE memory IS NOT NULL", "FROM timed_ok WHERE memory IS NOT NULL AND FALSE"
    )
    + ","
    + tree_leaves_ctes()
    + "\nSELECT dow_from, dow_to, minute_from, minute_to, prediction, rows FROM models"
)

READ_TRAINING_TOPIC_SQL = "SELECT kafka_partition, kafka_offset, value FROM train_feed"

# Every example with its time, as ``all_examples``.
DATED_EXAMPLES_CTES = (
    HISTORY_EXAMPLES_CTES.replace(
        "examples AS (", "all_examples AS ("
    ).replace(
        "SELECT vdu_id, 'vnfcs' AS target, dow, minute, vnfcs AS label FROM timed_ok",
        "SELECT vdu_id, ts_ms, 'vnfcs' AS target, dow, minute, vnfcs AS label FROM timed_ok",
    ).replace(
        "SELECT vdu_id, 'cpu', dow, minute, cpu FROM timed_ok",
        "SELECT vdu_id, ts_ms, 'cpu', dow, minute, cpu FROM timed_ok",
    ).replace(
        "SELECT vdu_id, 'memory', dow, minute, memory FROM timed_ok",
        "SELECT vdu_id, ts_ms, 'memory', dow, minute, memory FROM timed_ok",
    )
)

# Fit on examples before the split, score examples in [split, end) through the
# leaf ranges, and compare with the training mean.
FORECAST_BACKTEST_SQL = (
    "WITH"
    + DATED_EXAMPLES_CTES
    + """,
examples AS (SELECT vdu_id, target, dow, minute, label FROM all_examples WHERE ts_ms < 1790467200000),
test AS (SELECT * FROM all_examples WHERE ts_ms >= 1790467200000 AND ts_ms < 1791072000000),"""
    + tree_leaves_ctes()
    + """,
means AS (SELECT vdu_id, target, avg(label) AS train_mean FROM examples GROUP BY ALL),
scored AS (
  SELECT t.vdu_id, t.target, t.label, m.prediction, mm.train_mean
  FROM test t
  JOIN models m ON m.vdu_id = t.vdu_id AND m.target = t.target
       AND t.dow BETWEEN m.dow_from AND m.dow_to AND t.minute BETWEEN m.minute_from AND m.minute_to
  JOIN means mm ON mm.vdu_id = t.vdu_id AND mm.target = t.target
)
SELECT vdu_id, target, count(*) AS n, sqrt(avg((prediction - label) * (prediction - label))) AS rmse,
       avg(abs(prediction - label)) AS mae, sqrt(avg((train_mean - label) * (train_mean - label))) AS baseline_rmse
FROM scored GROUP BY vdu_id, target"""
)


def _json_number(field: str) -> str:
    return (
        f"CASE WHEN json_type(e, '$.{field}') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
        f"THEN CAST(json_extract(e, '$.{field}') AS DOUBLE) END"
    )


# Records of the training topic: a bare object is element 0, an array gives
# its object elements by index; numbers must be JSON numbers; the time is the
# field's text (a JSON number's digits count) when, trimmed, it is an integer.
TOPIC_RECORDS_CTES = f"""
m AS (SELECT kafka_partition, kafka_offset, value FROM train_feed WHERE json_valid(value)),
arr AS (SELECT kafka_partition, kafka_offset, json_extract(value, '$[*]') AS a FROM m WHERE json_type(value) = 'ARRAY'),
el AS (
  SELECT kafka_partition, kafka_offset, unnest(generate_series(0, len(a) - 1)) AS element, unnest(a) AS e FROM arr WHERE len(a) > 0
  UNION ALL
  SELECT kafka_partition, kafka_offset, 0 AS element, CAST(value AS JSON) AS e FROM m WHERE json_type(value) = 'OBJECT'
),
records AS (
  SELECT kafka_partition, kafka_offset, CAST(element AS INTEGER) AS element,
         json_extract_string(e, '$.Vdu') AS vdu_id,
         CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.Timestamp')), '-?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(e, '$.Timestamp')) AS BIGINT) END AS ts_ms,
         {_json_number('Cpu')} AS cpu, {_json_number('Memory')} AS memory,
         {_json_number('Metric')} AS metric, {_json_number('Vnfcs')} AS vnfcs
  FROM el WHERE json_type(e) = 'OBJECT'
)"""

PARSE_HISTORY_MESSAGES_SQL = (
    "WITH"
    + TOPIC_RECORDS_CTES
    + "\nSELECT kafka_offset, element, vdu_id, ts_ms, cpu, memory, metric, vnfcs FROM records"
)

LAND_TRAINING_HISTORY_SQL = (
    "WITH"
    + TOPIC_RECORDS_CTES
    + "\nSELECT kafka_partition, kafka_offset, element, vdu_id, ts_ms, cpu, memory, metric, vnfcs FROM records"
)

TRAIN_VDU_MODELS_SQL = (
    "WITH"
    + TOPIC_RECORDS_CTES
    + """,
timed_ok AS (
  SELECT *,
         (((((ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) // 86400000) + 4) % 7) + 7) % 7 + 1 AS dow,
         CAST(((((ts_ms % 86400000) + 86400000) % 86400000) // 60000) AS INTEGER) AS minute
  FROM records WHERE ts_ms IS NOT NULL AND vdu_id IS NOT NULL
),
examples AS (
  SELECT vdu_id, 'vnfcs' AS target, dow, minute, vnfcs AS label FROM timed_ok WHERE vnfcs IS NOT NULL
  UNION ALL
  SELECT vdu_id, 'cpu', dow, minute, cpu FROM timed_ok WHERE cpu IS NOT NULL
  UNION ALL
  SELECT vdu_id, 'memory', dow, minute, memory FROM timed_ok WHERE memory IS NOT NULL
),"""
    + tree_leaves_ctes()
    + "\nSELECT * FROM models"
)
