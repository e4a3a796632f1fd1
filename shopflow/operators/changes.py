"""Days on which the level of arrivals changed suddenly and lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import floor_to

DAY = 86_400


def arrivals_per_day(visits: DataFrame) -> DataFrame:
    """Visits by the UTC day in which they start: ``time, num``; days without any are left out."""
    return visits.where("in_time is not null").groupBy(floor_to("in_time", DAY).alias("time")).agg(F.count("*").alias("num"))


def level_runs(nums: np.ndarray, penalty: float) -> list[int]:
    """First places of the runs into which counts fall, with the least total cost.

    A run costs ``penalty`` and twice the sum of ``x ln(x / mean)`` over its counts, which is
    how much less likely they are under one common rate than each under its own. Of equal
    totals, fewer runs and then earlier cuts win.
    """
    sums = np.concatenate([[0], np.cumsum(nums)])
    logs = np.concatenate([[0.0], np.cumsum(nums * np.log(nums))])
    best: list[tuple[float, int, tuple[int, ...]]] = [(0.0, 0, ())]
    for end in range(1, len(nums) + 1):
        start = np.arange(end)
        total, days = sums[end] - sums[:end], end - start
        costs = penalty + 2 * (logs[end] - logs[:end] - total * np.log(total / days)) + [b[0] for b in best]
        near = np.flatnonzero(costs <= costs.min() + 1e-7)  # equal but for rounding
        _, cuts, k = min((best[k][1], best[k][2] + (int(k),), int(k)) for k in near)
        best.append((float(costs[k]), len(cuts), cuts))
    return list(best[-1][2])


def level_changes(days: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Runs of days with one level of arrivals: ``time, last_time, days, mean_num, change``.

    ``days`` has one row per day (``time, num``, above 0). ``change`` is the run's mean over the
    one before, null for the first. The days are few, whatever the number of visits, so
    one task finds the runs.
    """

    def find(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("time", ignore_index=True)
        nums = table["num"].to_numpy()
        starts = level_runs(nums, penalty)
        ends = [*starts[1:], len(nums)]
        means = np.array([nums[a:b].sum() / (b - a) for a, b in zip(starts, ends, strict=True)])
        columns = {
            "time": table["time"].to_numpy()[starts],
            "last_time": table["time"].to_numpy()[[b - 1 for b in ends]],
            "days": np.subtract(ends, starts),
            "mean_num": means,
            "change": pd.Series([None, *(means[1:] / means[:-1])], dtype="Float64"),
        }
        return pd.DataFrame(columns)

    schema = "time long, last_time long, days long, mean_num double, change double"
    return days.select("time", "num").groupBy().applyInPandas(find, schema)
