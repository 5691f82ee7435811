"""Shared fixtures: one local session, the test-data folder and a DuckDB runner."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="capacity-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("capacity-engine-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def run_duckdb(base_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL over every parquet table of a folder, registered as views by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(
                lambda v: repr([float(x) if isinstance(x, (float, np.floating)) else x for x in v])
                if isinstance(v, (list, np.ndarray))
                else v
            )
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Multiset equality of two frames, doubles compared with a relative tolerance."""
    a, b = _normalize(actual), _normalize(expected)
    assert sorted(a.columns) == sorted(b.columns), (list(a.columns), list(b.columns))
    b = b[list(a.columns)]
    assert len(a) == len(b), (len(a), len(b))
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xx, yy = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xx, yy, rtol=rtol, atol=1e-9) | (np.isnan(xx) & np.isnan(yy))
        else:
            xo = x.astype(object).where(x.notna(), None)
            yo = y.astype(object).where(y.notna(), None)
            ok = np.array([p == q for p, q in zip(xo, yo)])
        assert ok.all(), f"column {c}: {(~ok).sum()} differing rows"
