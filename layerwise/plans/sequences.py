"""Products that customers take up one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.config import write_once

# A sequence counts from this many percent of all customers, and from this many customers.
MIN_PERCENT, MIN_CUSTOMERS = 3, 20


def purchase_sequences(sales: DataFrame, min_percent: int = MIN_PERCENT, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Sequences of two or more products that enough customers took up in that order.

    A customer takes up a product on the day of their first line with it, so each customer
    holds a sequence at most once, and one date tells where it ends. Frequent sequences
    grow by one product at a time, from the customers who hold them alone. Only pairs that
    are frequent themselves can extend a sequence, and only frequent products can form
    pairs: there are at most ``100 / min_percent`` times as many of these as products per
    customer, so one customer who buys everything stays affordable.
    """
    known = sales.select("customer_id", "product_key", "order_date").dropna()
    first = write_once(known.groupBy("customer_id", "product_key").agg(F.min("order_date").alias("day")), "uptake")
    everyone = first.agg(F.count_distinct("customer_id")).first()[0]
    enough = max(min_customers, -(-everyone * min_percent // 100))

    common = first.groupBy("product_key").count().filter(F.col("count") >= enough)
    uptake = write_once(first.join(common, "product_key", "left_semi"), "uptake")
    later = uptake.select("customer_id", F.col("product_key").alias("next"), F.col("day").alias("next_day"))
    held = uptake.select("customer_id", F.array("product_key").alias("products"), "day")
    found, follows = [], None
    while True:
        grown = held.join(later, "customer_id").filter("next_day > day")
        if follows is not None:
            grown = grown.withColumn("last", F.element_at("products", -1)).join(follows, ["last", "next"], "left_semi")
        grown = grown.select("customer_id", F.concat("products", F.array("next")).alias("products"), F.col("next_day").alias("day"))
        frequent = write_once(
            grown.groupBy("products").agg(F.count(F.lit(1)).alias("customers")).filter(F.col("customers") >= enough), "sequences"
        )
        found.append(frequent)
        if frequent.isEmpty():
            break
        if follows is None:
            follows = frequent.select(F.col("products")[0].alias("last"), F.col("products")[1].alias("next"))
        held = write_once(grown.join(frequent, "products", "left_semi"), "holders")
    sequences = found[0]
    for longer in found[1:]:
        sequences = sequences.union(longer)
    return sequences.withColumn("share", F.col("customers") / F.lit(everyone))
