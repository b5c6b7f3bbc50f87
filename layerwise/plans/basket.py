"""Market-basket analysis: product pairs bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Orders that must contain a pair before it is reported.
MIN_PAIR_ORDERS = 20


def product_pairs(sales: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Unordered pairs of product keys appearing together in at least ``min_orders`` orders.

    Baskets are distinct (order, product) rows. A pair cannot be in more orders
    than either product, so products in fewer than ``min_orders`` orders are
    dropped before the self-join (the a-priori rule). Pair counts combine
    partially right after the join, and adaptive execution splits an
    oversized order's partition across tasks.
    """
    baskets = sales.select("order_number", "product_key").filter(
        F.col("order_number").isNotNull() & F.col("product_key").isNotNull()
    ).distinct()
    # Support counts every order, also those whose lines name no product.
    orders = sales.agg(F.count_distinct("order_number").alias("_orders"))
    frequent = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_orders)
    kept = baskets.join(frequent.select("product_key"), "product_key", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col("a.order_number") == F.col("b.order_number")) & (F.col("a.product_key") < F.col("b.product_key")))
    counted = pairs.groupBy(F.col("a.product_key").alias("product_a"), F.col("b.product_key").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders")
    ).filter(F.col("orders") >= min_orders)
    return counted.join(F.broadcast(orders), on=F.lit(True), how="inner").select(
        "product_a", "product_b", "orders", (F.col("orders") / F.col("_orders")).alias("support")
    )
