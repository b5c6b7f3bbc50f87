"""Dates on which daily figures moved to a lasting new level."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.config import write_once

MIN_DAYS = 28  # a level lasts at least this long
_PENALTY = 3.0  # times ln(days) and the usual day-to-day variance: the price of a level


def segment_starts(values: np.ndarray, min_days: int = MIN_DAYS) -> list[int]:
    """Where the segments of the cheapest division begin.

    A division costs the squared differences from the mean of each segment and a fixed
    price per segment. The best division up to each day follows from those up to earlier
    days. A start that is already dearer than a new segment from today on cannot win
    again once that segment is long enough, and is dropped then.
    """
    n = len(values)
    if n < 2 * min_days or np.ptp(values) == 0:
        return [0]
    price = _PENALTY * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    open_ = np.array([0])
    dropped: dict[int, np.ndarray] = {}
    for end in range(min_days, n + 1):
        if end - min_days >= min_days:
            open_ = np.append(open_, end - min_days)
        if end in dropped:
            open_ = np.setdiff1d(open_, dropped.pop(end), assume_unique=True)
        cost = best[open_] + squares[end] - squares[open_] - (sums[end] - sums[open_]) ** 2 / (end - open_)
        least = int(np.argmin(cost))
        best[end], start[end] = cost[least] + price, open_[least]
        beaten = open_[cost > best[end]]
        if len(beaten):
            dropped[end + min_days] = beaten
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def daily_level_shifts(flat: DataFrame) -> DataFrame:
    """Segments of steady daily revenue and late lines of each category, with their means.

    Lines are summed per category and day first, so a task holds one number for each day of
    one series, however many lines there are. Only these sums are written and read again.
    """
    dated = flat.filter(F.col("order_date").isNotNull())
    days = write_once(dated.groupBy("category", "order_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"), F.count_if("is_late").cast("double").alias("late_lines")
    ), "daily-sums")
    first, last = days.agg(F.min("order_date"), F.max("order_date")).first()
    series = days.unpivot(["category", "order_date"], ["revenue", "late_lines"], "measure", "value")
    series = series.select("category", "measure", F.date_diff("order_date", F.lit(first).cast("date")).alias("day"), "value")
    length = (last - first).days + 1 if first else 0

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(length)
        values[rows["day"]] = rows["value"]
        starts = segment_starts(values)
        ends = [*starts[1:], length]
        return pd.DataFrame({
            "category": rows["category"].iloc[0],
            "measure": rows["measure"].iloc[0],
            "start_date": [date.fromordinal(first.toordinal() + a) for a in starts],
            "end_date": [date.fromordinal(first.toordinal() + b - 1) for b in ends],
            "daily_mean": [values[a:b].mean() for a, b in zip(starts, ends)],
        })

    return series.groupBy("category", "measure").applyInPandas(
        divide, "category string, measure string, start_date date, end_date date, daily_mean double"
    )
