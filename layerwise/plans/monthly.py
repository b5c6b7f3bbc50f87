"""Reports over sales stored by month: months with bad deliveries, and active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerwise.plans.gold import order_month, version_sold
from layerwise.plans.storage import Warehouse

# A month is bad from this many times the overall late share: three halves.
BAD_NUMERATOR, BAD_DENOMINATOR = 3, 2


def store_by_month(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Store typed sales lines with one folder per order month, and return them."""
    by_month = sales.withColumn("order_month", order_month())
    warehouse.replace("silver", "sales_by_month", by_month, partition_by="order_month")
    return warehouse.table("silver", "sales_by_month")


def bad_months(stored: DataFrame) -> DataFrame:
    """Order months whose share of late lines is at least 1.5 times that of all lines.

    Lines whose lateness is unknown don't count. Reads two columns of the stored lines;
    the window holds one row per calendar month.
    """
    exact = "decimal(18,0)"
    months = stored.filter(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        F.count("is_late").cast(exact).alias("known"), F.count_if("is_late").cast(exact).alias("late")
    )
    everything = Window.partitionBy()
    share = F.col("late") * F.sum("known").over(everything).cast(exact) * BAD_DENOMINATOR
    usual = F.col("known") * F.sum("late").over(everything).cast(exact) * BAD_NUMERATOR
    return months.select("order_month", "late", (share >= usual).alias("bad")).filter((F.col("late") > 0) & F.col("bad")).select("order_month")


def bad_month_earnings(stored: DataFrame, products: DataFrame) -> DataFrame:
    """What each product version earned in the bad months, whose folders alone are read.

    The list of months has at most one row per calendar month, so it is broadcast. Lines
    are summed per product key and day before they meet the product versions: a key with
    a large part of all lines costs no more than any other.
    """
    lines = stored.join(F.broadcast(bad_months(stored)), "order_month", "left_semi")
    priced = F.col("revenue").isNotNull() & F.col("quantity").isNotNull()
    days = lines.groupBy("order_month", "order_date", "product_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_late").alias("late_lines"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(priced, F.col("revenue"))).alias("priced_revenue"),
        F.sum(F.when(priced, F.col("quantity"))).alias("priced_units"),
    )
    margin = F.col("priced_revenue") - F.col("priced_units").cast("decimal(18,0)") * F.col("product_cost")
    return days.alias("s").join(products.alias("p"), version_sold(), "left").groupBy("order_month", "product_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("late_lines").alias("late_lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum(margin).cast("decimal(28,2)").alias("margin"),
    )


# Sketches of 2^14 registers: a standard error of 0.8% for any number of customers.
SKETCH_SIZE = 14
ACTIVE_MONTHS = 12


def monthly_buyers(flat: DataFrame) -> DataFrame:
    """One sketch of the customers of each order month, country and category."""
    known = flat.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return known.groupBy(order_month().alias("month"), "country", "category").agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers")
    )


def active_customers(buyers: DataFrame, months: int = ACTIVE_MONTHS) -> DataFrame:
    """Different customers of the last ``months`` months, for each month and mix of dimensions.

    Reads the monthly sketches alone. They merge without counting anybody twice, first over
    the dimensions left out, then over the months of each period.
    """
    latest = buyers.agg(F.max("month")).first()[0]
    kept = {"all": (), "country": ("country",), "category": ("category",), "both": ("country", "category")}
    levels = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"),
                 *[(F.col(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in ("country", "category")])
        for level, columns in kept.items()
    ]))
    keys = ("level", "country", "category")
    by_level = buyers.select("month", "buyers", levels.alias("kept")).groupBy("month", *[F.col(f"kept.{k}").alias(k) for k in keys]).agg(
        F.hll_union_agg("buyers").alias("buyers")
    )
    last_period = F.least(F.add_months("month", months - 1), F.lit(latest).cast("date"))
    periods = F.explode(F.sequence("month", last_period, F.expr("INTERVAL 1 MONTH")))
    return by_level.select(periods.alias("month"), *keys, "buyers").groupBy("month", *keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers")
    )
