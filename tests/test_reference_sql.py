"""Every query that has reference SQL equals it on the sf0.01 tables."""

from __future__ import annotations

import pytest
from capacity_engine.plans import decisions, dispatch_side
from tests.conftest import run_duckdb


def _plain(v):
    """Rows, dicts, arrays and numpy scalars as plain Python values for comparison."""
    import numpy as np

    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x) for x in v]
    if isinstance(v, np.floating):
        v = float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, float) and v != v:
        return None
    return v


NESTED_CASES = [
    (dispatch_side.nest_topology, dispatch_side.NEST_TOPOLOGY_SQL),
    (decisions.parse_snapshot_messages, decisions.PARSE_SNAPSHOT_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", NESTED_CASES, ids=[q.__name__ for q, _ in NESTED_CASES])
def test_nested_query_equals_reference_sql(spark, data_root, folder, query, sql):
    import json

    base = f"{data_root}/{folder}"
    actual = sorted(json.dumps(_plain(r.asDict()), sort_keys=True) for r in query(spark, base).collect())
    expected = sorted(json.dumps(_plain(rec), sort_keys=True) for rec in run_duckdb(base, sql).to_dict("records"))
    assert actual == expected
