"""The sales summary, kept current from changed orders alone.

Beside the summary stands what each order adds to it, as signed rows: a change takes back
what its orders added before and adds what they hold now. No sales line that stays the
same is read again. Known values are counted along with each sum, so that a sum becomes
NULL again when its last known value goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.config import write_once
from layerwise.plans.gold import order_month
from layerwise.plans.storage import Warehouse

GROUP = ("order_month", "country", "category")
SUMMARY, ORDER_CHANGES = "running_sales_summary", "order_changes"
START = "start of the running summary"

# Summed columns of the flat lines, with the type of their sum.
MEASURES = {"quantity": ("units", "bigint"), "revenue": ("revenue", "decimal(22,2)"), "margin": ("margin", "decimal(28,2)")}
COUNTS = ["lines", "orders", *(f"known_{name}" for name, _ in MEASURES.values())]
SUMS = {**dict.fromkeys(COUNTS, "bigint"), **dict(MEASURES.values())}


def order_shares(lines: DataFrame) -> DataFrame:
    """What each order adds to each group of the summary. Lines without an order number add no order."""
    shares = lines.groupBy("order_number", order_month().alias("order_month"), "country", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(c).alias(f"known_{name}") for c, (name, _) in MEASURES.items()],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(name) for c, (name, kind) in MEASURES.items()],
    )
    return shares.withColumn("orders", F.col("order_number").isNotNull().cast("bigint")).select("order_number", *GROUP, *SUMS)


def _added_up(shares: DataFrame, *keys: str) -> DataFrame:
    sums = shares.groupBy(*keys).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()])
    return sums.filter(F.col("lines") != 0)


def _publish(warehouse: Warehouse, change_id: str, shares: DataFrame, summary: DataFrame | None) -> None:
    """Store the signed rows of a change and the summary that includes them, both at once."""
    shares = write_once(shares, "order-changes")
    summary = shares if summary is None else summary.unionByName(shares.drop("order_number"))
    # With each file in order of the numbers, the rows of few orders are found in few of its pages,
    # and no row has to move for it.
    tables = {ORDER_CHANGES: shares.sortWithinPartitions("order_number"), SUMMARY: _added_up(summary, *GROUP)}
    warehouse.replace_all("gold", tables, refresh_id=change_id)


def start(warehouse: Warehouse, lines: DataFrame) -> None:
    """Summarise all flat sales lines, replacing any earlier summary."""
    _publish(warehouse, START, order_shares(lines), None)


def apply_change(warehouse: Warehouse, change_id: str, orders: DataFrame, lines: DataFrame | None = None) -> bool:
    """Replace the lines of the given ``orders`` by the flat ``lines``; without lines the orders are cancelled.

    Returns False, having changed nothing, if the change was applied before. A NULL order
    number names no order: such lines are only ever added. Lines keep the country and
    category they come with; ``start`` again after customers or products have changed.
    """
    if ("gold", SUMMARY) in warehouse.completed(change_id):
        return False
    numbers = write_once(orders.select("order_number").filter(F.col("order_number").isNotNull()).distinct(), "changed-orders")
    least, greatest = numbers.agg(F.min("order_number"), F.max("order_number")).first()
    held = warehouse.parts("gold", ORDER_CHANGES, first=START).filter(F.col("order_number").between(least, greatest))
    old = _added_up(held.join(numbers, "order_number", "left_semi"), "order_number", *GROUP)
    shares = old.select("order_number", *GROUP, *[(-F.col(name)).cast(kind).alias(name) for name, kind in SUMS.items()])
    if lines is not None:
        shares = shares.unionByName(order_shares(lines))
    _publish(warehouse, change_id, shares, warehouse.table("gold", SUMMARY))
    return True


def summary(warehouse: Warehouse) -> DataFrame:
    """The summary as kept now, with the columns and rules of ``gold.sales_summary``."""
    sums = [F.when(F.col(f"known_{name}") > 0, F.col(name)).alias(name) for name, _ in MEASURES.values()]
    return warehouse.table("gold", SUMMARY).select(*GROUP, "lines", "orders", *sums)
