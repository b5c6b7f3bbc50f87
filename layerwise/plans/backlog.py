"""Delivery backlog per day, from the days on which lines, orders and delays begin and end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = {
    "open_lines": "bigint", "open_orders": "bigint", "open_revenue": "decimal(22,2)",
    "overdue_lines": "bigint", "unknown_lines": "bigint",
}


def _change(day: Column, sign: int, **amounts: Column) -> Column:
    """A day on which running totals rise or fall by the given amounts."""
    return F.struct(day.alias("day"), *[
        (F.lit(sign) * amounts.get(name, F.lit(0))).cast(kind).alias(name) for name, kind in MEASURES.items()
    ])


def _between(start: Column, end: Column, **amounts: Column) -> list[Column]:
    """Totals that rise on ``start`` and fall on ``end``, if that is later."""
    return [F.when(end > start, _change(start, 1, **amounts)), F.when(end > start, _change(end, -1, **amounts))]


def _changes(spans: DataFrame, *changes: Column) -> DataFrame:
    return spans.select(F.explode(F.array_compact(F.array(*changes))).alias("change")).select("change.*")


def orders_in_transit(sales: DataFrame) -> DataFrame:
    """Open, overdue and never shipped lines, open orders and their revenue on every calendar day.

    A line is open from its order date until the day before it ships. One without a ship
    date is never open but counts as unknown from its order date on. Lines are first
    summed per combination of dates. An order's lines may overlap: each period adds only
    the days that earlier ones leave uncovered. The last window runs over one row per
    calendar day.
    """
    dated = sales.filter(F.col("order_date").isNotNull())
    ordered, shipped, due = F.col("order_date"), F.col("ship_date"), F.col("due_date")
    spans = dated.groupBy("order_date", "ship_date", "due_date").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    overdue_from = F.when(due.isNotNull(), F.greatest(ordered, F.date_add(due, 1)))
    of_lines = _changes(
        spans,
        *_between(ordered, shipped, open_lines=F.col("lines"), open_revenue=F.col("revenue")),
        *_between(overdue_from, shipped, overdue_lines=F.col("lines")),
        F.when(shipped.isNull(), _change(ordered, 1, unknown_lines=F.col("lines"))),
    )

    waiting = dated.filter(F.col("order_number").isNotNull() & (shipped > ordered))
    earlier = Window.partitionBy("order_number").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    periods = waiting.groupBy("order_number", "order_date").agg(F.max("ship_date").alias("ship_date")).select(
        F.greatest("order_date", F.max("ship_date").over(earlier)).alias("start"), "ship_date"
    )
    of_orders = _changes(periods, *_between(F.col("start"), shipped, open_orders=F.lit(1)))

    per_day = of_lines.unionByName(of_orders).groupBy("day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    last_day = F.greatest(F.max("order_date"), F.max("ship_date"))
    days = spans.agg(F.sequence(F.min("order_date"), last_day).alias("days")).select(F.explode("days").alias("day"))
    so_far = Window.orderBy("day")
    return days.join(per_day, "day", "left").select("day", *[
        F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items()
    ])
