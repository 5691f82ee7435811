"""Dispatch of scaling actions as body-less HTTP GET requests.

Requests are sent from the executors with ``mapInPandas``: each task opens
one client, sends its slice of actions concurrently and returns one outcome
row per action with the HTTP status or the error. Failures are recorded, not
retried. Task retries and replayed batches make sending at-least-once, so
every action carries an idempotency key and actions whose key already has an
outcome are skipped.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.session import path_exists

# Sending runs in Python workers; ship this module by value so they need
# nothing installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOME_SCHEMA = (
    "idempotency_key string, method string, url string, status int, error string, sent_ms bigint"
)

# Offsets of a topic partition whose outcomes are stored together.
OFFSETS_PER_BLOCK = 100_000


class HttpTransport:
    """Sends one request per action with the standard library client."""

    def __init__(self, timeout_s: float = 5.0, max_workers: int = 8):
        self.timeout_s = timeout_s
        self.max_workers = max_workers

    def __call__(self, method: str, url: str, idempotency_key: str) -> tuple[int | None, str | None]:
        import urllib.error
        import urllib.request

        req = urllib.request.Request(url, method=method, headers={"Idempotency-Key": idempotency_key})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return int(resp.status), None
        except urllib.error.HTTPError as e:
            return int(e.code), str(e.reason)
        except Exception as e:
            return None, f"{type(e).__name__}: {e}"


def dry_run_transport(method: str, url: str, idempotency_key: str) -> tuple[int | None, str | None]:
    """A transport that records each request without sending it."""
    return None, "not sent: dry run"


def _send_batches(transport: Callable, max_workers: int, also: Sequence[str] = ()):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max_workers) as pool:
            for pdf in batches:
                if pdf.empty:
                    continue

                def one(row):
                    if row.url is None or (isinstance(row.url, float) and pd.isna(row.url)):
                        return None, "missing url"
                    try:
                        return transport(row.method, row.url, row.idempotency_key)
                    except Exception as e:
                        return None, f"{type(e).__name__}: {e}"

                results = list(pool.map(one, pdf.itertuples(index=False)))
                yield pd.DataFrame(
                    {
                        "idempotency_key": pdf["idempotency_key"],
                        "method": pdf["method"],
                        "url": pdf["url"],
                        "status": pd.array([r[0] for r in results], dtype="Int32"),
                        "error": [r[1] for r in results],
                        "sent_ms": int(time.time() * 1000),
                        **{c: pdf[c] for c in also},
                    }
                )

    return run


def with_idempotency_key(actions: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add a stable key naming the decision an action carries out."""
    return actions.withColumn(
        "idempotency_key", F.to_json(F.array(*[F.col(c).cast("string") for c in key_cols]))
    )


def dispatch(
    actions: DataFrame,
    transport: Callable[[str, str, str], tuple[int | None, str | None]],
    key_cols: list[str],
    max_workers: int = 8,
) -> DataFrame:
    """Send each action once through ``transport`` and return one outcome row per action.

    ``actions`` needs ``method`` and ``url``. Nothing is sent until the
    returned DataFrame is written or otherwise evaluated once.
    """
    keyed = with_idempotency_key(actions, key_cols).select("idempotency_key", "method", "url")
    return keyed.mapInPandas(_send_batches(transport, max_workers), schema=OUTCOME_SCHEMA)


def _in_spans(spans: list) -> Column:
    """Whether a row lies in one of the (topic_partition, first block, last block) spans."""
    near = F.lit(False)
    for partition, first, last in spans:
        near = near | ((F.col("topic_partition") == partition) & F.col("offset_block").between(first, last))
    return near


def outcomes_near(outcomes: DataFrame, actions: DataFrame) -> DataFrame:
    """The outcomes whose messages lie in the actions' own offset ranges.

    Both tables have topic_partition and offset_block. Outcomes are stored by them, so only
    matching folders are read. One range per topic partition reaches the driver.
    """
    spans = actions.groupBy("topic_partition").agg(F.min("offset_block"), F.max("offset_block")).collect()
    return outcomes.where(_in_spans(spans))


def dispatch_once(
    spark: SparkSession,
    actions: DataFrame,
    transport: Callable[[str, str, str], tuple[int | None, str | None]],
    key_cols: list[str],
    outcomes_path: str,
    max_workers: int = 8,
) -> DataFrame:
    """Send only actions whose idempotency key has no outcome yet; append the new outcomes."""
    keyed = with_idempotency_key(actions, key_cols)
    if path_exists(spark, outcomes_path):
        done = spark.read.parquet(outcomes_path).select("idempotency_key")
        keyed = keyed.join(done, "idempotency_key", "left_anti")
    outcomes = keyed.select("idempotency_key", "method", "url").mapInPandas(
        _send_batches(transport, max_workers), schema=OUTCOME_SCHEMA
    )
    outcomes.write.mode("append").parquet(outcomes_path)
    return spark.read.parquet(outcomes_path)


def dispatch_stream_batch(
    spark: SparkSession,
    actions: DataFrame,
    transport: Callable[[str, str, str], tuple[int | None, str | None]],
    outcomes_path: str,
    max_workers: int = 8,
) -> None:
    """Send a micro-batch's actions that have no outcome yet, reading only outcomes of its own offsets.

    ``actions`` has message_id (``<partition>-<offset>``), vnf_id, method and url. Outcomes are
    stored by topic partition and block of offsets, so the work does not grow with the log.
    """
    offset = F.split("message_id", "-")
    placed = with_idempotency_key(actions, ["message_id", "vnf_id"]).select(
        "idempotency_key",
        "method",
        "url",
        offset[0].cast("int").alias("topic_partition"),
        F.floor(offset[1].cast("bigint") / OFFSETS_PER_BLOCK).alias("offset_block"),
    )
    if path_exists(spark, outcomes_path):
        done = outcomes_near(spark.read.parquet(outcomes_path), placed).select("idempotency_key")
        placed = placed.join(done, "idempotency_key", "left_anti")
    places = ["topic_partition", "offset_block"]
    sent = placed.mapInPandas(
        _send_batches(transport, max_workers, places), schema=f"{OUTCOME_SCHEMA}, topic_partition int, offset_block bigint"
    )
    sent.write.mode("append").partitionBy(*places).parquet(outcomes_path)
