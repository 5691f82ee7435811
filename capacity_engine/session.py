"""Session helpers: table paths, the shared checkpoint folder and materialization.

Lineage is cut with reliable checkpoints or written tables under the folder
named by ``spark.checkpoint.dir``, which on a cluster must be shared storage
that survives the loss of an executor. Only a local-mode session without that
setting gets a folder of its own under the machine's temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Partitions that rows are gathered into for each split of their input.
PARTS_PER_SPLIT = 16
# Texts go to Python in batches, each of which is in memory several times, on both sides.
BATCH_BYTES = 4 << 20


def build_session(
    app_name: str = "capacity-engine",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed parquet table from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when a scan yields fewer partitions.

    A large input spans many files and row groups and is already split; a
    table stored as one row group is read by one task, and row-level work
    (JSON parsing, exploding, partial aggregation) would then run on one core.
    Only when at least eight cores would share a split, the rows are
    redistributed round-robin; a scan of many splits stays as it is on any cluster.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 8 <= cores:
        return df.repartition(cores)
    return df


def gather_equal(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together ahead of a grouping in which most keys are rare.

    Combining such rows before the shuffle saves little and holds nearly a whole split of
    the input in one task's memory. Gathered first, a task groups about as many rows as a
    sixteenth of a split, however many splits the table has.
    """
    return df.repartition(PARTS_PER_SPLIT * df.rdd.getNumPartitions(), *keys)


def work_partitions(df: DataFrame) -> int:
    """Partitions for work that needs memory: four per core, at least the session's shuffle partitions.

    Given as a number, adaptive execution does not pack them into a few large tasks.
    """
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh temporary folder is used; on a cluster
    an unset folder is an error, since machine-local paths do not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="capacity-engine-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, batches of rows for Python hold about ``BATCH_BYTES`` at most; then the session's own setting is back."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Cut lineage by writing a parquet table under the shared checkpoint folder.

    Used for derived tables (models) that several later stages read: they are
    computed once, survive the loss of executors, and the planner knows their
    size from the files when it chooses join strategies.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
