"""Load over time: lasting shifts of its level, and the load with short spikes smoothed out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_MINUTE = 60_000
SHIFT_SHARE = 0.1
SHIFT_DAYS = 7
SAME_COST = 1e-9
CHUNK_HALF_LIVES = 500  # 2 to this power is still a double


def loads(history: DataFrame, slot_ms: int) -> DataFrame:
    """``vdu_id, slot, load``: the mean metric of every component in each slot of ``slot_ms`` that has one."""
    usable = history.where("vdu_id IS NOT NULL AND ts_ms IS NOT NULL AND metric IS NOT NULL AND NOT isnan(metric)")
    slot = F.floor((F.col("ts_ms") - F.pmod("ts_ms", F.lit(slot_ms))) / slot_ms).alias("slot")
    return usable.groupBy("vdu_id", slot).agg(F.avg("metric").alias("load"))


def cut_levels(values: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of ``values`` begin that cost least: squared distances to their means, and ``penalty`` for each.

    Of costs within a relative ``SAME_COST`` the one with fewer segments wins, then the one that is cut earlier. A start
    that has become dearer than the best by more than a segment's penalty can never win again and is dropped.
    """
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values**2))
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    starts = [0]
    for stop in range(1, len(values) + 1):
        begin = np.array(starts)
        inside = squares[stop] - squares[begin] - (sums[stop] - sums[begin]) ** 2 / (stop - begin)
        open_costs = np.array([best[start][0] for start in starts]) + np.maximum(inside, 0)
        least = open_costs.min() + penalty
        near = np.flatnonzero(open_costs + penalty <= least + SAME_COST * abs(least))
        cuts = min(((*best[starts[i]][1], starts[i]) for i in near), key=lambda own: (len(own), own))
        best.append((float(least), cuts))
        starts = [start for start, cost in zip(starts, open_costs) if cost <= least * (1 + 2 * SAME_COST)] + [stop]
    return list(best[-1][1])


def load_levels(history: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """``vdu_id, first_day, last_day, days, load``: the stretches of days between lasting shifts of a component's load.

    Days are compared with the mean of their weekday, so that the weekly pattern is no shift. A shift counts if it
    explains more than a ``SHIFT_SHARE`` change over ``SHIFT_DAYS`` days would. One group holds one row per day.
    """

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("slot").reset_index(drop=True)
        usual = days.groupby((days["slot"] + 4) % 7)["load"].transform("mean")
        penalty = SHIFT_DAYS * (SHIFT_SHARE * days["load"].mean()) ** 2
        starts = cut_levels((days["load"] - usual).to_numpy(), penalty)
        segment = days.groupby(np.searchsorted(starts, days.index, "right"))
        found = segment.agg(vdu_id=("vdu_id", "first"), first=("slot", "min"), last=("slot", "max"), days=("slot", "size"), load=("load", "mean"))
        return found.reset_index(drop=True)

    days = loads(history.where(F.col("ts_ms").between(from_ms, to_ms - 1)), MS_PER_DAY)
    found = days.groupBy("vdu_id").applyInPandas(levels, "vdu_id string, first bigint, last bigint, days bigint, load double")
    day = {name: F.date_from_unix_date(F.col(name).cast("int")).alias(f"{name}_day") for name in ("first", "last")}
    return found.select("vdu_id", day["first"], day["last"], "days", "load")


def smoothed_loads(history: DataFrame, half_life_minutes: float) -> DataFrame:
    """``vdu_id, ts_ms, load, smoothed``: per minute, the mean load and its average over the past, which fades by half-lives.

    Each minute's value depends on the one before it. To spread a long series over many tasks it is cut into
    chunks of time. Inside a chunk every value is a share of the chunk's first one plus a running sum; only the first
    values are then carried from chunk to chunk, one row for each.
    """
    minutes = loads(history, MS_PER_MINUTE)
    length = int(max(1, min(1440, CHUNK_HALF_LIVES * half_life_minutes)))
    rows = minutes.withColumn("chunk", F.floor(F.col("slot") / length))
    by_time = Window.partitionBy("vdu_id", "chunk").orderBy("slot")
    since_first = F.col("slot") - F.first("slot").over(by_time)
    faded = F.pow(F.lit(0.5), (F.col("slot") - F.lag("slot").over(by_time)) / half_life_minutes)
    # The first row has no row before it in the chunk and adds nothing to the running sum.
    rows = rows.select("*", since_first.alias("since"), F.coalesce((1 - faded) * F.col("load"), F.lit(0.0)).alias("added"))
    growth = F.pow(F.lit(2.0), F.col("since") / half_life_minutes)
    rows = rows.withColumn("own", F.sum(F.col("added") * growth).over(by_time) / growth).withColumn("share", 1 / growth)

    def carry(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("chunk")
        firsts, value, last = [], 0.0, None
        for first, load, end, own, share in chunks[["first", "load", "end", "own", "share"]].itertuples(index=False):
            kept = 0.0 if last is None else 0.5 ** ((first - last) / half_life_minutes)
            firsts.append(kept * value + (1 - kept) * load)
            value, last = share * firsts[-1] + own, end
        return chunks[["vdu_id", "chunk"]].assign(first_value=firsts)

    ends = rows.groupBy("vdu_id", "chunk").agg(
        F.min(F.struct("slot", "load")).alias("first"), F.max(F.struct("slot", "own", "share")).alias("end")
    )
    ends = ends.selectExpr("vdu_id", "chunk", "first.slot AS first", "first.load", "end.slot AS end", "end.own", "end.share")
    carried = ends.groupBy("vdu_id").applyInPandas(carry, "vdu_id string, chunk bigint, first_value double")
    smoothed = (F.col("share") * F.col("first_value") + F.col("own")).alias("smoothed")
    return rows.join(carried, ["vdu_id", "chunk"]).select("vdu_id", (F.col("slot") * MS_PER_MINUTE).alias("ts_ms"), "load", smoothed)
