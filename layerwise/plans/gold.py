"""Gold layer: star schema (dimensions and sales fact), the flat table and aggregates.

All functions are lazy DataFrame transforms over silver tables, so they can be
published as views that always read the current silver data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.operators.versions import valid_on, with_validity

SALES_MEASURE_COLUMNS = (
    "order_date", "ship_date", "due_date", "sales_amount", "quantity", "price",
    "days_to_ship", "is_late", "revenue",
)
CUSTOMER_ATTRIBUTES = ("customer_key", "full_name", "gender", "marital_status", "birth_date", "country")
PRODUCT_ATTRIBUTES = ("product_name", "product_line", "product_cost", "category", "subcategory")


def dim_customers(customers: DataFrame) -> DataFrame:
    """Silver customers plus a display name; ``customer_id`` stays the dimension key."""
    full_name = F.coalesce(F.concat_ws(" ", "first_name", "last_name"), F.lit(""))
    return customers.select(
        "customer_id", "customer_key", "first_name", "last_name", full_name.alias("full_name"),
        "gender", "marital_status", "birth_date", "country", "created_date",
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Silver products with the validity period of each version of a product key."""
    return with_validity(products, key="product_key", start="start_date", tiebreak="product_id")


def version_sold() -> Column:
    """Join condition between sales ``s`` and products ``p``: the version valid on the order date."""
    return (F.col("s.product_key") == F.col("p.product_key")) & valid_on(
        F.col("s.order_date"), F.col("p.valid_from"), F.col("p.valid_to"), F.col("p.is_current")
    )


def _resolve_versions(
    sales: DataFrame, products: DataFrame, attributes: tuple[str, ...], carried: tuple[str, ...] = ()
) -> DataFrame:
    """Left join each sales line to the product version valid on its order date.

    The equality on ``product_key`` lets Spark hash-partition or broadcast the
    product side by its own size estimate; the validity range is a residual
    condition on matching keys only, so no line multiplies. ``carried`` names further
    columns of ``sales`` to keep.
    """
    s = sales.alias("s")
    p = products.select("product_id", "product_key", "valid_from", "valid_to", "is_current", *attributes).alias("p")
    return s.join(p, version_sold(), "left").select(
        F.col("s.order_number"),
        F.col("s.product_key"),
        F.col("p.product_id"),
        F.col("s.customer_id"),
        *[F.col(f"s.{c}") for c in (*SALES_MEASURE_COLUMNS, *carried)],
        *[F.col(f"p.{c}") for c in attributes],
    )


def fact_sales(sales_derived: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Each typed sales line with the ``product_id`` valid on its order date."""
    return _resolve_versions(sales_derived, products_dim, ())


def sales_flat(sales_derived: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """One wide row per sales line with customer and product attributes and margin.

    Customers, the larger side, are joined first, while the lines are still narrow; product
    attributes ride along with the version join, so the product side is joined once.
    """
    cust = customers_dim.select("customer_id", *CUSTOMER_ATTRIBUTES)
    located = sales_derived.join(cust, "customer_id", "left")
    lines = _resolve_versions(located, products_dim, PRODUCT_ATTRIBUTES, CUSTOMER_ATTRIBUTES).alias("f")
    margin = (F.col("f.revenue") - F.col("f.quantity") * F.col("f.product_cost")).cast("decimal(18,2)")
    return lines.select(
        F.col("f.order_number"),
        F.col("f.product_key"),
        F.col("f.product_id"),
        F.col("f.customer_id"),
        *[F.col(f"f.{c}") for c in SALES_MEASURE_COLUMNS],
        *[F.col(f"f.{c}") for c in CUSTOMER_ATTRIBUTES],
        *[F.col(f"f.{c}") for c in PRODUCT_ATTRIBUTES],
        margin.alias("margin"),
    )


def sales_measures(with_margin: bool = True) -> list:
    """The standard measures over flat sales lines."""
    measures = [
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ]
    if with_margin:
        measures.append(F.sum("margin").cast("decimal(28,2)").alias("margin"))
    return measures


def order_month(c: str = "order_date"):
    return F.trunc(F.col(c), "month")


def sales_summary(flat: DataFrame) -> DataFrame:
    """Lines, orders, units, revenue and margin by order month, country and category."""
    return flat.groupBy(order_month().alias("order_month"), "country", "category").agg(*sales_measures())


def customer_report(flat: DataFrame) -> DataFrame:
    """One row per customer id seen in the sales, with volume, value and order dates."""
    return flat.groupBy("customer_id").agg(
        F.max("full_name").alias("full_name"),
        F.max("country").alias("country"),
        *sales_measures(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def product_report(flat: DataFrame) -> DataFrame:
    """One row per product version sold, with volume, value and order dates."""
    return flat.groupBy("product_id").agg(
        F.max("product_key").alias("product_key"),
        F.max("product_name").alias("product_name"),
        F.max("category").alias("category"),
        *sales_measures(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).withColumn(
        # Lines without a resolved version carry no product attributes.
        "product_key", F.when(F.col("product_id").isNotNull(), F.col("product_key"))
    ).select(
        "product_id", "product_key", "product_name", "category", "lines", "orders", "units",
        "revenue", "margin", "first_order_date", "last_order_date",
    )


def sales_rollup(flat: DataFrame) -> DataFrame:
    """Revenue and units by year, country and category with subtotals and a grand total."""
    rolled = flat.rollup(F.year("order_date").alias("order_year"), "country", "category").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    # grouping_id sets one bit per rolled-up column: 0, 1, 3, 7 for 3, 2, 1, 0 kept.
    level = (F.lit(3) - F.bit_count("_gid")).cast("int")
    return rolled.select(
        level.alias("grouping_level"), F.col("order_year").cast("int").alias("order_year"),
        "country", "category", "lines", "units", "revenue",
    )
