from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from layerwise.plans import level_shifts
from layerwise.plans.level_shifts import daily_level_shifts, segment_starts

SCHEMA = "category string, order_date date, revenue decimal(12,2), is_late boolean"


def cost(values, starts):
    price = 3 * np.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(starts, [*starts[1:], len(values)]))


def least_cost(values, min_days):
    """The cheapest division, from every start of every last segment."""
    n = len(values)
    price = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    best = [0.0] + [np.inf] * n
    for b in range(min_days, n + 1):
        for a in range(b - min_days + 1):
            best[b] = min(best[b], best[a] + ((values[a:b] - values[a:b].mean()) ** 2).sum() + price)
    return best[n]


@pytest.mark.parametrize("seed", range(6))
def test_divisions_are_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.integers(0, 6, 8), rng.integers(3, 40, 8))
    values = levels + rng.normal(0, 1 + seed % 3, len(levels))
    starts = segment_starts(values, 7)
    assert min(np.diff([*starts, len(values)])) >= 7
    assert cost(values, starts) == pytest.approx(least_cost(values, 7), rel=1e-9)


def test_flat_and_short_series_stay_whole():
    assert segment_starts(np.zeros(500)) == [0]
    assert segment_starts(np.arange(55.0)) == [0]
    assert segment_starts(np.random.default_rng(1).normal(5, 1, 900)) == [0]


def test_planted_shift_is_found(spark):
    start = date(2024, 1, 1)
    lines = [("Bikes", start + timedelta(i), Decimal(100 + i % 7 if i < 60 else 300 + i % 5), i % 2 == 0) for i in range(120)]
    lines += [("Bikes", start, None, None), ("Bikes", None, Decimal(9), True), (None, start + timedelta(5), Decimal(1), False)]
    found = daily_level_shifts(spark.createDataFrame(lines, SCHEMA)).collect()
    bikes = sorted((r.start_date, r.end_date) for r in found if r.category == "Bikes" and r.measure == "revenue")
    last = start + timedelta(119)
    assert bikes == [(start, start + timedelta(59)), (start + timedelta(60), last)]
    other = {r.measure: r for r in found if r.category is None}
    assert other["late_lines"].daily_mean == 0 and (other["late_lines"].start_date, other["late_lines"].end_date) == (start, last)
    assert other["revenue"].daily_mean == pytest.approx(1 / 120)
    assert sum(r.category == "Bikes" and r.measure == "late_lines" for r in found) == 1


def test_only_daily_sums_are_written(spark, monkeypatch):
    written = []
    monkeypatch.setattr(level_shifts, "write_once", lambda df, purpose: written.append(df.count()) or df)
    lines = [("Bikes", date(2024, 1, 1 + i % 3), Decimal(1), False) for i in range(50)]
    daily_level_shifts(spark.createDataFrame(lines, SCHEMA))
    assert written == [3]


def test_no_lines_give_no_series(spark):
    assert daily_level_shifts(spark.createDataFrame([], SCHEMA)).count() == 0
