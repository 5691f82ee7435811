"""Greedy variance-reduction regression tree over weekly cells.

Each tree models one label of one component on two integer features, day of
week (1-7) and minute of day (0-1439). Spark first reduces the examples to
cells ``(dow, minute) -> (n, sum, min, max)``, so a tree sees at most 10,080
rows however long the history is. The fit here is plain numpy on those cells
and runs inside ``applyInPandas``, one group per (component, target); all
nodes of one depth are processed together with array operations.

Labels are summed as whole micro-units and split scores are compared as
exact fractions, so thresholds that split a node into the same two sides
always tie, and ties follow the rule below rather than rounding noise.

Rules:

* A node with ``n`` rows and label sum ``s`` may split on a feature at a
  value ``v`` present in the node below the node's maximum; rows with
  ``feature <= v`` go left. The split maximizes
  ``(sl*n - s*nl)^2 / (nl*(n - nl))`` over the left side's ``nl, sl``.
* Ties go to day of week before minute of day, then to the lower ``v``.
* A node becomes a leaf at depth ``max_depth``, when the best score is 0, or
  when all its labels are equal (every split would score exactly 0).
* A leaf predicts the mean label of its rows.
* Leaves are reported as inclusive ranges on the weekly grid. A split at
  ``v`` bounds the left side by the floor of the midpoint between ``v`` and
  the next larger value of that feature among all of the tree's examples.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# The fit runs in Python workers; shipping this module by value means the
# workers need nothing installed beyond numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOW_RANGE = (1, 7)
MINUTE_RANGE = (0, 1439)
DEFAULT_MAX_DEPTH = 10
# Labels are decimal numbers carried as whole micro-units (1e-6), so every
# sum and score is exact and independent of summation order.
LABEL_UNITS_PER_ONE = 1_000_000
# Sums of units come in two parts, so that each fits 64 bits.
UNITS_PER_HIGH = 1 << 31
# What a label has beyond whole micro-units counts in the leaf means, in millionths of a unit.
REST_PER_UNIT = 1_000_000

LEAF_COLUMNS = [
    "dow_from",
    "dow_to",
    "minute_from",
    "minute_to",
    "prediction",
    "rows",
]


def _units(cells: pd.DataFrame) -> np.ndarray:
    """Label sums in micro-units: 64-bit integers where all later arithmetic fits them, else Python integers.

    It fits while ``|sl*n - s*nl| <= 2 * n^2 * max|units|`` does.
    """
    high, low = (cells[c].to_numpy(dtype=np.int64) for c in ("units_high", "units_low"))
    largest = np.abs(high.astype(np.float64) * UNITS_PER_HIGH + low).max(initial=0)
    if 2.0 * float(cells["n"].sum()) ** 2 * largest + 1.0 < 2.0**62:
        return high * UNITS_PER_HIGH + low
    return high.astype(object) * UNITS_PER_HIGH + low.astype(object)


def _segment_starts(*keys: np.ndarray) -> np.ndarray:
    """Start positions of runs of equal keys in arrays already sorted by them."""
    brk = np.zeros(keys[0].size, dtype=bool)
    brk[0] = True
    for k in keys:
        brk[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(brk)


def _exact_score(diff: int, nl: int, total: int) -> Fraction:
    return Fraction(diff * diff, nl * (total - nl))


def _level_best(node, values, n, units, node_n, node_units, n_nodes):
    """Best threshold of one feature for every node of a level.

    Returns arrays over nodes: ``approx`` score (-1 when the node has no
    threshold), ``value``, ``diff`` and ``nl`` of the chosen threshold. Within
    a node the first maximum in increasing order of the value wins; near-equal
    float scores are settled exactly.
    """
    order = np.lexsort((values, node))
    nd, vv = node[order], values[order]
    starts = _segment_starts(nd, vv)
    g_node, g_val = nd[starts], vv[starts]
    c_n = np.cumsum(np.add.reduceat(n[order], starts))
    c_u = np.cumsum(np.add.reduceat(units[order], starts))
    node_start = _segment_starts(g_node)
    first = np.zeros(g_node.size, dtype=np.int64)
    first[node_start] = node_start
    first = np.maximum.accumulate(first)
    before = first - 1
    has_before = before >= 0
    base_n = np.where(has_before, c_n[np.maximum(before, 0)], 0)
    nl = c_n - base_n
    if c_u.dtype == object:
        base_u = np.array([c_u[b] if b >= 0 else 0 for b in before.tolist()], dtype=object)
    else:
        base_u = np.where(has_before, c_u[np.maximum(before, 0)], 0)
    sl = c_u - base_u
    last = np.r_[g_node[1:] != g_node[:-1], True]
    cand = ~last
    cn, cv, cnl, csl = g_node[cand], g_val[cand], nl[cand], sl[cand]
    out_approx = np.full(n_nodes, -1.0)
    out_val = np.zeros(n_nodes, dtype=np.int64)
    out_diff = np.zeros(n_nodes, dtype=object)
    out_nl = np.zeros(n_nodes, dtype=np.int64)
    if cn.size == 0:
        return out_approx, out_val, out_diff, out_nl
    tot_n = node_n[cn]
    tot_u = node_units[cn]
    diff = csl * tot_n - tot_u * cnl
    diff_f = diff.astype(np.float64)
    approx = diff_f * diff_f / (cnl.astype(np.float64) * (tot_n - cnl).astype(np.float64))
    cstarts = _segment_starts(cn)
    top = np.maximum.reduceat(approx, cstarts)
    seg = np.repeat(np.arange(cstarts.size), np.diff(np.r_[cstarts, cn.size]))
    near = approx >= top[seg] * (1.0 - 1e-9)
    near_count = np.add.reduceat(near.astype(np.int64), cstarts)
    # First near-maximal candidate of each node; exact comparison where several are near.
    first_near = np.flatnonzero(near)
    chosen = np.full(cstarts.size, -1, dtype=np.int64)
    for i in first_near.tolist():
        g = seg[i]
        if chosen[g] < 0:
            chosen[g] = i
        elif near_count[g] > 1:
            j = chosen[g]
            total = int(tot_n[i])
            if _exact_score(int(diff[i]), int(cnl[i]), total) > _exact_score(int(diff[j]), int(cnl[j]), total):
                chosen[g] = i
    nodes = cn[chosen]
    out_approx[nodes] = approx[chosen]
    out_val[nodes] = cv[chosen]
    out_diff[nodes] = [int(x) for x in diff[chosen].tolist()]
    out_nl[nodes] = cnl[chosen]
    return out_approx, out_val, out_diff, out_nl


def fit_leaves(cells: pd.DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> pd.DataFrame:
    """Grow one tree over the cells of one series and return its leaves.

    ``cells`` holds columns ``dow, minute, n, units_high, units_low,
    units_rest, label_min, label_max`` with one row per populated cell; the
    units are the exact sum of the cell's labels. All nodes of a depth are
    processed together with array operations.
    """
    if cells.empty:
        return pd.DataFrame(columns=LEAF_COLUMNS)
    feats = (
        cells["dow"].to_numpy(dtype=np.int64),
        cells["minute"].to_numpy(dtype=np.int64),
    )
    n = cells["n"].to_numpy(dtype=np.int64)
    units = _units(cells)
    rest = cells["units_rest"].to_numpy(dtype=np.int64)
    lo = cells["label_min"].to_numpy(dtype=np.float64)
    hi = cells["label_max"].to_numpy(dtype=np.float64)
    distinct = tuple(np.unique(f) for f in feats)

    leaves: list[tuple] = []
    boxes = np.array([[DOW_RANGE[0], DOW_RANGE[1], MINUTE_RANGE[0], MINUTE_RANGE[1]]], dtype=np.int64)
    active = np.arange(n.size)
    node = np.zeros(n.size, dtype=np.int64)
    for depth in range(max_depth + 1):
        k = boxes.shape[0]
        if k == 0:
            break
        nd = node[active]
        node_n = np.zeros(k, dtype=np.int64)
        np.add.at(node_n, nd, n[active])
        node_units = np.zeros(k, dtype=units.dtype)
        np.add.at(node_units, nd, units[active])
        node_rest = np.zeros(k, dtype=np.int64)
        np.add.at(node_rest, nd, rest[active])
        node_lo = np.full(k, np.inf)
        np.minimum.at(node_lo, nd, lo[active])
        node_hi = np.full(k, -np.inf)
        np.maximum.at(node_hi, nd, hi[active])
        splittable = (node_lo != node_hi) if depth < max_depth else np.zeros(k, dtype=bool)
        best_f = np.full(k, -1, dtype=np.int64)
        best_v = np.zeros(k, dtype=np.int64)
        if splittable.any():
            keep = splittable[nd]
            cells_in = active[keep]
            per_f = [
                _level_best(node[cells_in], feats[f][cells_in], n[cells_in], units[cells_in], node_n, node_units, k)
                for f in (0, 1)
            ]
            (a0, v0, d0, l0), (a1, v1, d1, l1) = per_f
            for j in np.flatnonzero(splittable).tolist():
                choice = -1
                if a0[j] > 0:
                    choice = 0
                if a1[j] > 0:
                    if choice < 0:
                        choice = 1
                    elif a1[j] > a0[j] * (1.0 + 1e-9):
                        choice = 1
                    elif a1[j] >= a0[j] * (1.0 - 1e-9):
                        total = int(node_n[j])
                        if _exact_score(int(d1[j]), int(l1[j]), total) > _exact_score(int(d0[j]), int(l0[j]), total):
                            choice = 1
                if choice >= 0:
                    best_f[j] = choice
                    best_v[j] = (v0 if choice == 0 else v1)[j]
        split = best_f >= 0
        for j in np.flatnonzero(~split).tolist():
            total = int(node_units[j]) * REST_PER_UNIT + int(node_rest[j])
            mean = float(Fraction(total, int(node_n[j]) * LABEL_UNITS_PER_ONE * REST_PER_UNIT))
            if node_lo[j] == node_hi[j]:
                mean = float(node_lo[j])
            leaves.append((*boxes[j].tolist(), mean, int(node_n[j])))
        if not split.any():
            break
        split_ids = np.flatnonzero(split)
        rank = np.full(k, -1, dtype=np.int64)
        rank[split_ids] = np.arange(split_ids.size)
        new_boxes = np.repeat(boxes[split_ids], 2, axis=0)
        for r, j in enumerate(split_ids.tolist()):
            f, v = int(best_f[j]), int(best_v[j])
            values = distinct[f]
            bound_v = (v + int(values[np.searchsorted(values, v, side="right")])) // 2
            new_boxes[2 * r, 2 * f + 1] = bound_v
            new_boxes[2 * r + 1, 2 * f] = bound_v + 1
        moving = active[split[node[active]]]
        parent = node[moving]
        f_cell = best_f[parent]
        value = np.where(f_cell == 0, feats[0][moving], feats[1][moving])
        node[moving] = 2 * rank[parent] + (value > best_v[parent])
        active = moving
        boxes = new_boxes
    out = pd.DataFrame(leaves, columns=LEAF_COLUMNS)
    return out.astype(
        {
            "dow_from": "int32",
            "dow_to": "int32",
            "minute_from": "int32",
            "minute_to": "int32",
            "prediction": "float64",
            "rows": "int64",
        }
    )


def fit_group(cells: pd.DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> pd.DataFrame:
    """One (vdu_id, target) group of cells to its leaves."""
    leaves = fit_leaves(cells, max_depth)
    if leaves.empty:
        return pd.DataFrame(columns=["vdu_id", "target", *LEAF_COLUMNS])
    leaves.insert(0, "target", cells["target"].iloc[0])
    leaves.insert(0, "vdu_id", cells["vdu_id"].iloc[0])
    return leaves


def group_fitter(max_depth: int = DEFAULT_MAX_DEPTH):
    """The ``applyInPandas`` body for trees of the given depth."""

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        return fit_group(cells, max_depth)

    return fit
