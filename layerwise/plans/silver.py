"""Silver layer: typed customer, product and sales tables built from the raw extracts.

Joins compare raw key text exactly, as the sources deliver it; only then are
values cast. Customer and product loads are strict: a value that does not parse
fails the load. Sales typing is lenient: unparseable values become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.functions import (
    empty_to_null,
    normalize_customer_id,
    normalize_product_key,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_int,
    standardize_gender,
    standardize_marital_status,
    strict,
    trim_spaces,
)
from layerwise.functions.keys import DEMOGRAPHICS_PREFIX, LOCATIONS_PREFIX
from layerwise.operators.cleanse import best_row
from layerwise.operators.integrity import require_unique


def _typed(parsed: Column, raw: Column, what: str, strict_casts: bool) -> Column:
    return strict(parsed, raw, what) if strict_casts else parsed


def join_customer_sources(crm: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with their ERP demographics and location rows (left joins on raw id text).

    Both joins use the CRM id as their key, so the two exchanges share one hash
    partitioning of the CRM side. Neither side is forced into a broadcast: the
    ERP tables grow with the CRM table.
    """
    c, e, loc = crm.alias("c"), demographics.alias("e"), locations.alias("l")
    return (
        c.join(e, F.col("c.cst_id") == F.col("e.cid"), "left")
        .join(loc, F.col("c.cst_id") == F.col("l.cid"), "left")
        .select(
            *[F.col(f"c.{n}") for n in crm.columns],
            F.col("e.cid").alias("demographics_cid"),
            F.col("e.bdate"),
            F.col("l.cid").alias("locations_cid"),
            F.col("l.cntry"),
        )
    )


def customers_from_joined(joined: DataFrame, strict_casts: bool = True) -> DataFrame:
    """Project joined customer rows to the silver customer layout."""
    return joined.select(
        _typed(parse_int("cst_id"), F.col("cst_id"), "customer id", strict_casts).alias("customer_id"),
        F.col("cst_key").alias("customer_key"),
        trim_spaces("cst_firstname").alias("first_name"),
        trim_spaces("cst_lastname").alias("last_name"),
        standardize_gender("cst_gndr").alias("gender"),
        standardize_marital_status("cst_marital_status").alias("marital_status"),
        _typed(parse_date(empty_to_null("bdate")), empty_to_null("bdate"), "birth date", strict_casts).alias("birth_date"),
        F.col("cntry").alias("country"),
        _typed(parse_date("cst_create_date"), F.col("cst_create_date"), "customer create date", strict_casts).alias("created_date"),
    )


def build_customers(crm: DataFrame, demographics: DataFrame, locations: DataFrame, strict_casts: bool = True) -> DataFrame:
    """The silver customer table, one row per CRM row; lazy, not yet key-checked."""
    return customers_from_joined(join_customer_sources(crm, demographics, locations), strict_casts)


def join_product_sources(crm: DataFrame, categories: DataFrame) -> DataFrame:
    """CRM product versions with their ERP category row (left join on the raw key text)."""
    p, e = crm.alias("p"), categories.alias("e")
    return p.join(e, F.col("p.prd_key") == F.col("e.id"), "left").select(
        *[F.col(f"p.{n}") for n in crm.columns],
        F.col("e.id").alias("category_id"),
        F.col("e.cat"),
        F.col("e.subcat"),
        F.col("e.maintenance"),
    )


def products_from_joined(joined: DataFrame, strict_casts: bool = True) -> DataFrame:
    """Project joined product rows to the silver product layout."""
    cost_text = empty_to_null("prd_cost")
    cost = _typed(parse_decimal(cost_text), cost_text, "product cost", strict_casts)
    return joined.select(
        _typed(parse_int("prd_id"), F.col("prd_id"), "product id", strict_casts).alias("product_id"),
        F.col("prd_key").alias("product_key"),
        trim_spaces("prd_nm").alias("product_name"),
        trim_spaces("prd_line").alias("product_line"),
        F.coalesce(cost, F.lit(0).cast("decimal(12,2)")).alias("product_cost"),
        trim_spaces("cat").alias("category"),
        trim_spaces("subcat").alias("subcategory"),
        parse_flag("maintenance").alias("maintenance_flag"),
        _typed(parse_date("prd_start_dt"), F.col("prd_start_dt"), "product start date", strict_casts).alias("start_date"),
        _typed(parse_date("prd_end_dt"), F.col("prd_end_dt"), "product end date", strict_casts).alias("end_date"),
    )


def build_products(crm: DataFrame, categories: DataFrame, strict_casts: bool = True) -> DataFrame:
    """The silver product table, one row per CRM product row; lazy, not yet key-checked."""
    return products_from_joined(join_product_sources(crm, categories), strict_casts)


def match_customers(crm: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers from cleansed CRM rows, with ERP rows matched on normalised ids.

    Of several ERP rows for one id, the one with the greatest values counts. A birth date
    that does not parse becomes NULL.
    """
    born = best_row(demographics.withColumn("_id", normalize_customer_id("cid", DEMOGRAPHICS_PREFIX)),
                    ["_id"], [F.col("bdate"), F.col("gen")], ["bdate"])
    lives = best_row(locations.withColumn("_id", normalize_customer_id("cid", LOCATIONS_PREFIX)),
                     ["_id"], [F.col("cntry")], ["cntry"])
    keyed = crm.withColumn("_id", normalize_customer_id("cst_id"))
    return customers_from_joined(keyed.join(born, "_id", "left").join(lives, "_id", "left"), strict_casts=False)


def match_products(crm: DataFrame, categories: DataFrame) -> DataFrame:
    """Silver products from cleansed CRM rows, with the category of the normalised key."""
    values = ["cat", "subcat", "maintenance"]
    category = best_row(categories.withColumn("_key", normalize_product_key("id")), ["_key"], [F.col(c) for c in values], values)
    keyed = crm.withColumn("_key", normalize_product_key("prd_key"))
    return products_from_joined(keyed.join(category, "_key", "left"), strict_casts=False)


def load_customers(crm: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Strict customer build, checked: fails on a bad cast or a NULL or repeated id."""
    return require_unique(build_customers(crm, demographics, locations), "customer_id", "silver customers")


def load_products(crm: DataFrame, categories: DataFrame) -> DataFrame:
    """Strict product build, checked: fails on a bad cast or a NULL or repeated id."""
    return require_unique(build_products(crm, categories), "product_id", "silver products")


def sales_columns() -> list[Column]:
    """The typed columns of a raw sales line; text that does not parse becomes NULL."""
    return [
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_key"),
        parse_int("sls_cust_id").alias("customer_id"),
        parse_date("sls_order_dt").alias("order_date"),
        parse_date("sls_ship_dt").alias("ship_date"),
        parse_date("sls_due_dt").alias("due_date"),
        parse_decimal("sls_sales").alias("sales_amount"),
        parse_int("sls_quantity").alias("quantity"),
        parse_decimal("sls_price").alias("price"),
    ]


def build_sales(raw_sales: DataFrame) -> DataFrame:
    """Typed sales lines, one per raw line."""
    return raw_sales.select(*sales_columns())


def with_derived_columns(sales: DataFrame) -> DataFrame:
    """Add days to ship, the late flag and revenue to typed sales lines."""
    computed = (F.col("quantity") * F.col("price")).try_cast("decimal(12,2)")
    return sales.select(
        "*",
        F.datediff("ship_date", "order_date").alias("days_to_ship"),
        (F.col("ship_date") > F.col("due_date")).alias("is_late"),
        F.coalesce(F.col("sales_amount"), computed).alias("revenue"),
    )


def build_sales_derived(raw_sales: DataFrame) -> DataFrame:
    return with_derived_columns(build_sales(raw_sales))


def left_join_raw(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """An enrichment join on exact raw key text: every left row, with each matching right row.

    A repeated right key fans the left row out; a NULL key never matches.
    """
    a, b = left.alias("a"), right.alias("b")
    return a.join(b, F.col(f"a.{left_key}") == F.col(f"b.{right_key}"), "left").select(
        *[F.col(f"a.{c}") for c in left.columns], *[F.col(f"b.{c}") for c in right.columns]
    )
