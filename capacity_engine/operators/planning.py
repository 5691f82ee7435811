"""Weekly schedules of instance counts, and the spread of observed need around the forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.functions.calendar import day_of_week, minute_of_day

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_ACCURACY = 1_000  # ranks are off by at most this part of a group, a tenth of what is allowed


def cheapest_schedule(needed: list[int], change_cost: int) -> list[int]:
    """The cheapest counts that cover ``needed`` in every slot of a repeating cycle.

    A count costs itself per slot, and every slot that differs from the one before it, cyclically, costs
    ``change_cost``. Of equally cheap schedules the one with the smaller count in the first slot that differs wins.

    A cheapest schedule only uses counts that are needed at some time: one that stays on any other could
    be lowered. ``rest[slot, first, now]`` is the least cost from a slot on, with the counts of the first slot and of this one.
    """
    levels = np.unique(np.asarray(needed, np.int64))
    never = np.int64(1) << 60
    changes = change_cost * (levels[:, None] != levels[None]).astype(np.int64)
    rest = np.empty((len(needed) + 1, len(levels), len(levels)), np.int64)
    rest[-1] = changes  # back to the first slot's count
    for slot in range(len(needed) - 1, -1, -1):
        own = np.where(levels >= needed[slot], levels, never)
        after = rest[slot + 1]
        if slot < len(needed) - 1:
            after = np.minimum(after, after.min(1, keepdims=True) + change_cost)
        rest[slot] = np.minimum(after + own, never)
    first = now = int(rest[0].diagonal().argmin())
    chosen = [now]
    for slot in range(1, len(needed)):
        now = int((rest[slot, first] + changes[now]).argmin())
        chosen.append(now)
    return levels[chosen].tolist()


def plan_schedules(needs: DataFrame, change_cost: int) -> DataFrame:
    """``vdu_id, dow, hour, needed, planned`` from the hours of every component's week (``vdu_id, dow, hour, needed``).

    A component's week is 168 rows, whatever its history, and is planned in one group.
    """

    def plan(week: pd.DataFrame) -> pd.DataFrame:
        week = week.sort_values(["dow", "hour"])
        return week.assign(planned=cheapest_schedule(week["needed"].to_list(), change_cost))

    schema = "vdu_id string, dow int, hour int, needed bigint, planned bigint"
    return needs.select("vdu_id", "dow", "hour", "needed").groupBy("vdu_id").applyInPandas(plan, schema)


def need_intervals(history: DataFrame) -> DataFrame:
    """``n, p05, p50, p95`` of the instance counts that every component needed in each hour of the week.

    The quantiles are values of the group, off by at most a thousandth of its rows in rank. They come from mergeable
    sketches that each task fills on its own, so that a component with very many rows sends no more than others.
    Null and NaN counts are left out.
    """
    usable = history.where("vdu_id IS NOT NULL AND ts_ms IS NOT NULL AND vnfcs IS NOT NULL AND NOT isnan(vnfcs)")
    hours = usable.select(
        "vdu_id", day_of_week("ts_ms").alias("dow"), (minute_of_day("ts_ms") / 60).cast("int").alias("hour"), "vnfcs"
    )
    quantiles = F.percentile_approx("vnfcs", list(QUANTILES.values()), QUANTILE_ACCURACY)
    spread = hours.groupBy("vdu_id", "dow", "hour").agg(F.count("*").alias("n"), quantiles.alias("q"))
    return spread.select("vdu_id", "dow", "hour", "n", *(F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)))
